"""Base class for streaming tables, which keep their data and checkpoint in one directory."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfmark.sources.storage import is_local_mode

# State grows with the corpus, so keep it on disk in RocksDB instead of on the executor heap.
# Cap file listing at 64 tasks per micro-batch instead of running one task per file.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


@contextmanager
def _use_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply streaming defaults to unset session config keys, and unset them again on exit."""
    defaults = dict(_STREAM_DEFAULTS)
    if is_local_mode(spark):
        # Each shuffle partition has a state store; the default of 200 is too many for local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamingTable(ABC):
    """A persistent table maintained by a streaming query.

    Spark checkpoints each micro-batch's offsets in ``<base_dir>/progress`` and replays an
    incomplete batch on restart. Writes are idempotent by batch ID: a replay overwrites the earlier
    attempt, so no rows are lost or duplicated.

    No watermark is used: late data is always processed, and duplicates are detected regardless of
    when the original arrived.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark = spark
        self.folder = base_dir

    @abstractmethod
    def changes(self, source_df: DataFrame) -> DataFrame:
        """Transform the ``source_df`` stream into a stream of new or updated rows."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of :meth:`changes`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last completed micro-batch."""

    def start(
        self, source_df: DataFrame, *, every: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.changes(source_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
        )
        with _use_stream_defaults(self.spark):
            return writer.start()

    def catch_up(self, source_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the table."""
        with _use_stream_defaults(self.spark):
            self.start(source_df).awaitTermination()
        return self.read()
