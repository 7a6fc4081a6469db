"""A versioned raw corpus with editorial revisions: edits, category changes, inserts and deletes."""

import math
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from shelfmark.columns import ARTICLE_FIELDS, ID
from shelfmark.functions.hashing import fingerprint
from shelfmark.operators.bounds import broadcast_if_small
from shelfmark.operators.ranking import top_per_group
from shelfmark.sources.batch_tables import BATCH, BatchTable
from shelfmark.sources.tables import SCHEMAS

_SCHEMA = f"{SCHEMAS['article_revisions']}, fingerprint binary"

_STALE_REVISION_CONDITION = f"new.{ID} = old.{ID} AND (new.edited_at, new.revision_id) <= (old.edited_at, old.revision_id)"


def _with_fingerprint(df: DataFrame) -> DataFrame:
    return df.withColumn("fingerprint", fingerprint(*ARTICLE_FIELDS))


def get_latest_revisions(revisions_df: DataFrame) -> DataFrame:
    """Return the latest revision of each row, breaking ties by the highest ``revision_id``."""
    order_by = [desc("edited_at"), desc("revision_id")]
    return top_per_group(revisions_df, [ID], order_by, 1).drop("rank")


def split_revision_batches(
    revisions_df: DataFrame, num_batches: int
) -> list[DataFrame]:
    """Split all revisions into at most ``num_batches`` contiguous ``revision_id`` ranges."""
    min_id, max_id = revisions_df.agg(
        F.min("revision_id"), F.max("revision_id")
    ).first()
    if min_id is None:
        return []
    boundaries = sorted(
        {
            min_id + (max_id + 1 - min_id) * i // num_batches
            for i in range(num_batches + 1)
        }
    )
    revision_id = col("revision_id")
    return [
        revisions_df.filter(revision_id.between(start, end - 1))
        for start, end in pairwise(boundaries)
    ]


class RevisedCorpus:
    """A merge-on-read corpus that applies revisions without rewriting existing data.

    Each merge creates a version holding only revisions newer than those stored for the same row.
    Deletes are kept as tombstones, so a late-arriving older revision cannot restore a deleted row.
    Each row has an article ``fingerprint`` for detecting duplicates without reading the text.
    The corpus is compacted after ``compact_every`` merges to keep reads fast.
    """

    def __init__(
        self, spark: SparkSession, path: str, *, compact_every: int = 16
    ) -> None:
        self._compact_every = compact_every
        self._bases = BatchTable(spark, f"{path}/bases", _SCHEMA)
        self._merges = BatchTable(spark, f"{path}/merges", _SCHEMA)

    def _parts(self, version: int | None = None) -> tuple[int, list[int]]:
        """Return the base and later merge versions that make up ``version`` (default: latest)."""
        max_version = math.inf if version is None else version
        base_version = max(
            (v for v in self._bases.batches() if v <= max_version), default=None
        )
        if base_version is None:
            raise FileNotFoundError(f"No corpus has been loaded at {self._bases.path}")
        return base_version, [
            v for v in self._merges.batches() if base_version < v <= max_version
        ]

    def version(self) -> int:
        """Return the latest version: 0 after the initial load, incremented by each merge."""
        base_version, merge_versions = self._parts()
        return max(merge_versions, default=base_version)

    def load(self, articles_df: DataFrame) -> None:
        """Write the initial corpus snapshot, unless already loaded."""
        if not self._bases.batches():
            self._bases.write(
                _with_fingerprint(articles_df.select(ID, *ARTICLE_FIELDS)), 0
            )

    def merge(self, revisions_df: DataFrame) -> int:
        """Apply revisions, which may be out of order or replayed, and return the new version."""
        base_version, merge_versions = self._parts()
        version = max(merge_versions, default=base_version) + 1
        latest_df = get_latest_revisions(revisions_df)
        if version > 1:
            existing_df = self._merges.read(merge_versions)
            if base_version > 0:
                existing_df = existing_df.union(self._bases.read([base_version]))
            latest_df = latest_df.alias("new").join(
                existing_df.alias("old"), expr(_STALE_REVISION_CONDITION), "left_anti"
            )
        self._merges.write(_with_fingerprint(latest_df), version)
        if len(merge_versions) + 1 >= self._compact_every:
            self.compact()
        return version

    def _with_deletions(self, version: int | None = None) -> DataFrame:
        base_version, merge_versions = self._parts(version)
        snapshot_df = self._bases.read([base_version])
        if merge_versions:
            revisions_df = self._merges.read(merge_versions)
            unchanged_df = snapshot_df.join(
                broadcast_if_small(revisions_df.select(ID)), ID, "left_anti"
            )
            snapshot_df = unchanged_df.unionByName(get_latest_revisions(revisions_df))
        return snapshot_df.drop(BATCH)

    def read(self, version: int | None = None) -> DataFrame:
        """Read ``version`` (default: latest). ``revision_id`` is null for unrevised rows."""
        active_df = self._with_deletions(version).filter("is_deleted IS NOT TRUE")
        return active_df.select(ID, *ARTICLE_FIELDS, "revision_id", "fingerprint")

    def compact(self) -> None:
        """Write the latest version as a full snapshot so that reads can skip earlier merges."""
        _, merge_versions = self._parts()
        if merge_versions:
            self._bases.write(self._with_deletions(), merge_versions[-1])

    def changes(self, old_version: int, new_version: int) -> DataFrame:
        """Return pre-images (``sign`` -1) and post-images (+1) of rows revised between versions."""
        revisions_df = self._merges.read(range(old_version + 1, new_version + 1))
        before_df = self.read(old_version).join(
            broadcast_if_small(revisions_df.select(ID)), ID, "left_semi"
        )
        after_df = (
            get_latest_revisions(revisions_df)
            .filter("NOT is_deleted")
            .select(*before_df.columns)
        )
        return before_df.withColumn("sign", lit(-1)).union(
            after_df.withColumn("sign", lit(1))
        )
