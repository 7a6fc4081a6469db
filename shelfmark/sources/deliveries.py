"""Validate, unpack, read and ingest CSV deliveries of labelled articles.

A delivery has the header ``,title,summary,documents,categoria``; its first field is an index.
"""

import logging
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_remove,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    row_number,
    size,
    split,
    transform,
)

from shelfmark.columns import ARTICLE_FIELDS
from shelfmark.operators.bounds import broadcast_if_small
from shelfmark.sources.csv_files import (
    MAX_FIELDS,
    MIXED_LINE_ENDING_OPTIONS,
    coalesce_by_size,
    strip_trailing_cr,
)
from shelfmark.sources.named_csv import read_by_header
from shelfmark.sources.storage import (
    count_paths,
    is_write_complete,
    is_folder,
    require_disjoint_paths,
    require_path,
)
from shelfmark.sources.tables import ARTICLE_SCHEMA, file_stream, spread, write_table

log = logging.getLogger(__name__)

RECORD_FIELDS = ("source_index", *ARTICLE_FIELDS)
LANDED_SCHEMA = f"file_id bigint, source_index string, {ARTICLE_SCHEMA}"

# The index column is unnamed to match the header. Otherwise Spark logs a mismatch for every file.
_FILE_SCHEMA = f"`` string, {ARTICLE_SCHEMA}"

# The file ID comes from the partition directory (file_id=7/...) or file name suffix (dump_7.csv).
_FILE_ID = r"(?<=/file_id=)-?\d+(?=/[^/]*$)|(?:(?<=/)-)?\d+(?=\.csv$)"

# Unpacked deliveries are partitioned by bundle, and Spark numbers each bundle's files from 0. A
# lookup table maps (bundle, position) to file_id; its underscore prefix hides it from file readers.
_FILES_PER_BUNDLE = 1_000
_PLACE = r"/bundle=(\d+)/part-[^/]*\.c(\d+)\.txt$"
_PLACES_TABLE = "_unpacked/places"

# Without Hadoop's native library, each data or checksum file created on a mounted disk spawns a
# process. RawLocalFileSystem skips the checksum files; other file systems are unaffected.
_FILE_PER_ROW = {
    "maxRecordsPerFile": 1,
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,\n]*+)'
_FILLED_QUOTED_FIELD = r'"(?<![^,\n]")(?:[^"]++|"")++"'
_EXPECTED_HEADER = (
    rf"\A[\r\n]*+{_FIELD}"
    + "".join(f',(?:{name}|"{name}")' for name in ARTICLE_FIELDS)
    + r"(?:\r?\n|\z)"
)

# Match masked records with fewer than five fields, more than five, and fields 2-5 all non-empty.
_SHORT_RECORD = r"\A(?!(?:[^,]*+,){4})"
_LONG_RECORD = r"\A(?:[^,]*+,){5}"
_COMPLETE_RECORD = r'\A[^,]*+(?:,(?!""(?:,|\z))[^,]++){4}'


def _mask_quoted_fields() -> Column:
    """Split ``content`` into records, masking quoted fields so only delimiter commas remain."""
    masked = regexp_replace("content", _FILLED_QUOTED_FIELD, "x")
    return array_remove(split(masked, r"\r?\n"), "")


def compute_max_fields(files_df: DataFrame) -> int:
    """Return the ``max_fields`` needed to parse every record in the files' ``content``."""
    comma_counts = transform(
        _mask_quoted_fields(), lambda line: regexp_count(line, lit(","))
    )
    large_files_df = files_df.filter(octet_length("content") >= MAX_FIELDS)
    [[max_field_count]] = large_files_df.agg(
        F.max(array_max(comma_counts)) + 1
    ).collect()
    return max(max_field_count or 0, MAX_FIELDS)


def validate_deliveries(files_df: DataFrame) -> DataFrame:
    """Validate each (``file_id``, ``content``) header and count short, long and complete records.

    The counts use the raw text because the CSV reader silently pads short records and truncates
    long ones.
    """
    masked_df = files_df.select(
        "file_id",
        col("content").rlike(_EXPECTED_HEADER).alias("header_ok"),
        F.filter(_mask_quoted_fields(), lambda _, index: index > 0).alias("lines"),
    )

    def count_matching(pattern: str) -> Column:
        return size(F.filter("lines", lambda line: line.rlike(pattern))).cast("bigint")

    return masked_df.select(
        "file_id",
        "header_ok",
        size("lines").cast("bigint").alias("records"),
        count_matching(_SHORT_RECORD).alias("short_records"),
        count_matching(_LONG_RECORD).alias("long_records"),
        count_matching(_COMPLETE_RECORD).alias("complete_records"),
    )


def unpack_deliveries(files_df: DataFrame, output_dir: str) -> str:
    """Write one file per (``file_id``, ``content``) row to a new ``output_dir``; return its path.

    Files are grouped into shared subdirectories because Spark commits and lists subdirectories
    sequentially. The file count is verified afterwards, since writing to a directory that is not
    shared by all executors would silently lose files.
    """
    expected_count = files_df.count()
    contents_df = spread(files_df.select("file_id", "content"))
    num_bundles = max(
        contents_df.rdd.getNumPartitions(),
        math.ceil(expected_count / _FILES_PER_BUNDLE),
    )
    bundled_df = contents_df.withColumn("bundle", pmod(F.hash("file_id"), num_bundles))
    sorted_df = bundled_df.repartitionById(num_bundles, "bundle").sortWithinPartitions(
        "bundle", "file_id"
    )
    sorted_df.drop("file_id").write.options(**_FILE_PER_ROW).partitionBy("bundle").text(
        output_dir
    )
    actual_count = count_paths(files_df.sparkSession, f"{output_dir}/bundle=*/part-*")
    if actual_count != expected_count:
        raise OSError(
            f"{expected_count} deliveries were unpacked, but {output_dir} holds {actual_count}."
        )
    position = row_number().over(Window.partitionBy("bundle").orderBy("file_id")) - 1
    lookup_df = bundled_df.select("bundle", position.alias("position"), "file_id")
    lookup_df.write.parquet(f"{output_dir}/{_PLACES_TABLE}")
    return output_dir


def _with_file_ids(df: DataFrame, source: str) -> DataFrame:
    """Replace ``file`` with a leading ``file_id`` from the lookup table, or else from the path."""
    spark = df.sparkSession
    data_cols = df.drop("file").columns
    file_id = regexp_extract("file", _FILE_ID, 0).try_cast("bigint")
    if is_folder(spark, source) and is_write_complete(
        spark, lookup_path := f"{source}/{_PLACES_TABLE}"
    ):
        lookup_df = spark.read.schema(
            "bundle int, position int, file_id bigint"
        ).parquet(lookup_path)
        join_keys = {
            name: regexp_extract("file", _PLACE, group).try_cast("int")
            for group, name in enumerate(("bundle", "position"), start=1)
        }
        df = df.withColumns(join_keys).join(
            broadcast_if_small(lookup_df), list(join_keys), "left"
        )
        file_id = coalesce("file_id", file_id)
    return df.select(file_id.alias("file_id"), *data_cols)


def _select_record_fields(df: DataFrame, *leading_cols: Column) -> DataFrame:
    return df.toDF(*RECORD_FIELDS).select(
        *leading_cols, *strip_trailing_cr(RECORD_FIELDS)
    )


def read_deliveries(
    spark: SparkSession, source: str, *, max_fields: int = MAX_FIELDS
) -> DataFrame:
    """Read the CSV records at ``source``, adding a ``file_id`` derived from each file's path.

    Fields are mapped by position. Empty and missing fields are null, and extra fields are dropped.
    ``max_fields`` must cover the widest record; see :func:`compute_max_fields`.
    """
    require_path(spark, source)
    reader = spark.read.schema(_FILE_SCHEMA).options(
        **MIXED_LINE_ENDING_OPTIONS, maxColumns=max_fields
    )
    records_df = _select_record_fields(
        reader.csv(source), col("_metadata.file_path").alias("file")
    )
    return _with_file_ids(coalesce_by_size(records_df), source)


def stream_deliveries(
    spark: SparkSession,
    source_dir: str,
    *,
    files_per_batch: int = 10_000,
    max_fields: int = MAX_FIELDS,
) -> DataFrame:
    """Stream records from existing and newly arriving CSV files in ``source_dir``."""
    reader = file_stream(spark, _FILE_SCHEMA, files_per_batch)
    return _select_record_fields(
        reader.options(**MIXED_LINE_ENDING_OPTIONS, maxColumns=max_fields).csv(
            source_dir
        )
    )


def ingest_deliveries(
    spark: SparkSession,
    source: str,
    destination: str,
    *,
    force: bool = False,
    by_header: bool = False,
    max_fields: int = MAX_FIELDS,
) -> DataFrame:
    """Ingest the CSV files at ``source`` into a raw Parquet table and return that table.

    A completed load is reused without checking the source, unless ``force`` is set. An interrupted
    load is rerun. With ``by_header``, fields are mapped using each file's header and
    ``source_index`` is null.
    """
    if not force and is_write_complete(spark, destination):
        log.info("Reusing the finished load at %s", destination)
        return spark.read.schema(LANDED_SCHEMA).parquet(destination)
    require_disjoint_paths(spark, source, destination)
    if by_header:
        parsed_df = read_by_header(spark, source, max_fields=max_fields).records
        null_index = lit(None).cast("string").alias("source_index")
        records_df = parsed_df.select("file", null_index, *ARTICLE_FIELDS)
        return write_table(_with_file_ids(records_df, source), destination)
    return write_table(
        read_deliveries(spark, source, max_fields=max_fields), destination
    )
