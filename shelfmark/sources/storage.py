"""Shared storage: working directories, reliable checkpoints and Hadoop file system utilities."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Spark writes this marker last, after all of a table's files are committed.
SUCCESS_MARKER = "_SUCCESS"

# Matches the output of a completed or interrupted Spark write.
_SPARK_OUTPUT_GLOB = "{part-*,_SUCCESS,_temporary,__magic*,.*.crc}"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without separate executors."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A single-machine session without the setting gets a temporary folder. A cluster without it is
    an error, because a temporary folder would exist on one machine only.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfmark-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory so that concurrent runs do not collide."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return df.checkpoint()


def store(df: DataFrame, prefix: str, *partition_cols: str) -> DataFrame:
    """Materialize ``df`` as a new Parquet table in the shared directory and read it back.

    Unlike a checkpoint, the table is compressed and supports column and partition pruning.
    """
    spark = df.sparkSession
    path = new_shared_path(spark, prefix)
    df.write.partitionBy(*partition_cols).parquet(path)
    stored_df = spark.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_cols else stored_df


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, with the scheme and host Spark would use."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a path or glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def count_paths(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a path or glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or [])


def require_path(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if no file or directory matches ``path``."""
    if not count_paths(spark, path):
        raise FileNotFoundError(f"Nothing to read at {path}")


def require_safe_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` exists and contains anything other than Spark output.

    Spark's overwrite mode clears any directory, so this guards against a mistyped path.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    spark_outputs = fs.globStatus(hadoop_path.suffix(f"/{_SPARK_OUTPUT_GLOB}")) or []
    if len(fs.listStatus(hadoop_path)) > len(spark_outputs):
        raise FileExistsError(
            f"{path} holds files that Spark did not write; not replacing them."
        )


def require_disjoint_paths(spark: SparkSession, source: str, destination: str) -> None:
    """Raise ``ValueError`` if the paths are equal or one is nested in the other."""
    resolved_paths = [
        _resolve_hadoop_path(spark, path) for path in (source, destination)
    ]
    outer, inner = sorted(
        f"{fs.makeQualified(path).toString()}/" for fs, path in resolved_paths
    )
    if inner.startswith(outer):
        raise ValueError(f"The destination {destination} overlaps the source {source}.")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory. Glob patterns are not expanded."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has a success marker. Without one, the output may be partial."""
    fs, marker_path = _resolve_hadoop_path(spark, f"{path}/{SUCCESS_MARKER}")
    return fs.exists(marker_path)
