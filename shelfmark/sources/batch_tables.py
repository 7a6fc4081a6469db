"""Parquet tables partitioned by batch ID, for jobs that need idempotent writes.

Each batch is a ``batch=<id>`` partition that becomes visible only once its write is committed. A
failed write therefore exposes no partial data, and the retry reuses the same batch ID.
Earlier batches are never modified. Concurrent writers are not supported.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by

from shelfmark.sources.storage import SUCCESS_MARKER, find_paths

BATCH = "batch"


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table with a fixed schema, partitioned by batch ID."""

    spark: SparkSession
    path: str
    schema: str

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = find_paths(self.spark, f"{self.path}/{BATCH}=*/{SUCCESS_MARKER}")
        return sorted(
            int(re.findall(rf"/{BATCH}=(\d+)/", marker)[-1]) for marker in markers
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the given batch, overwriting any previous attempt."""
        df.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")

    def append(self, df: DataFrame) -> int:
        """Write ``df`` as the batch after the last committed one and return its ID."""
        batch_id = max(self.batches(), default=-1) + 1
        self.write(df, batch_id)
        return batch_id

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (default: all committed), including the ``batch`` column."""
        batch_ids = self.batches() if batch_ids is None else batch_ids
        reader = self.spark.read.schema(f"{self.schema}, {BATCH} bigint")
        if batch_ids:
            reader = reader.option("basePath", self.path)
        return reader.parquet(
            *[f"{self.path}/{BATCH}={batch_id}" for batch_id in batch_ids]
        )

    def read_last(self) -> DataFrame:
        """Read the latest committed batch, for tables where each batch is a full snapshot."""
        return self.read(self.batches()[-1:]).drop(BATCH)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, updated by writing only the changed rows.

    Reads return the latest row per key. Every ``fold_every`` updates are compacted into a new base
    snapshot, after which earlier snapshots and updates are no longer read.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    fold_every: int = 24

    def _bases(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.path}/bases", self.schema)

    def _updates(self, base_ids: Sequence[int]) -> BatchTable:
        """Return the table of updates written since the latest snapshot in ``base_ids``."""
        first_batch_id = max(base_ids, default=-1) + 1
        return BatchTable(
            self.spark, f"{self.path}/updates-from-{first_batch_id}", self.schema
        )

    def write(self, changed_rows: DataFrame, batch_id: int) -> None:
        """Upsert ``changed_rows`` by key. Rewriting the same batch is idempotent."""
        base_ids = self._bases().batches()
        updates = self._updates(base_ids)
        updates.write(changed_rows, batch_id)
        if batch_id not in base_ids and len(updates.batches()) >= self.fold_every:
            self._bases().write(self.read(), batch_id)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        base_ids = self._bases().batches()[-1:]
        updates = self._updates(base_ids)
        update_ids = updates.batches()
        df = updates.read(update_ids)
        if base_ids:
            df = df.unionByName(self._bases().read(base_ids))
        if len(base_ids) + len(update_ids) <= 1:
            return df.drop(BATCH)
        columns = df.drop(BATCH).columns
        latest_values = [
            max_by(name, BATCH).alias(name) for name in columns if name not in self.keys
        ]
        return df.groupBy(*self.keys).agg(*latest_values).select(*columns)
