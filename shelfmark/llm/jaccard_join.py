"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Convert each document to a set of weighted tokens (:mod:`shelfmark.llm.shingles`). Filter out
   documents whose total overlap with all others is too small to meet the threshold.
2. Collapse documents with the same size and tokens, such as duplicates, into an equivalence class.
3. Apply prefix filtering. Tokens are ordered globally by the number of classes that contain them.
   Two similar sets must share one of their rarest tokens, so each set is assigned to the group of
   every such token. The group key is the smallest node id among the classes containing the token,
   so most of a set's tokens map to the same group.
4. Split groups into blocks of bounded size. Each task builds a prefix tree from one block and
   probes it with another (:mod:`shelfmark.llm.prefix_tree`).
5. Emit link counts and spanning edges from each task (:mod:`shelfmark.llm.components`).

No link is lost to sampling or caps. Shingles are compared by 64-bit hash.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfmark.llm.arrays import RaggedArray, is_run_start
from shelfmark.llm.components import (
    LINK_STATS_SCHEMA,
    LinkAccumulator,
    connected_components,
    linked_classes,
)
from shelfmark.llm.frames import (
    content_hash,
    unique_column_name,
    join_aggregate,
    with_lookup,
    coerce_text,
)
from shelfmark.llm.prefix_tree import PrefixTree
from shelfmark.llm.shingles import find_shared_shingles
from shelfmark.operators.bounds import join_lookup
from shelfmark.sources.storage import store

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 75
SETS_PER_BLOCK = 512

# A set with more tokens than this counts as proportionally more sets when sizing blocks.
_TOKENS_PER_SET = 512


def _find_candidates(tokens: DataFrame, percent: int) -> DataFrame:
    """Return documents with enough overlap for a link, with their ``tokens`` and class ``key``."""
    return (
        tokens.groupBy("row", "doc_id", "n_shingles")
        .agg(
            sort_array(collect_list(struct("token", "weight"))).alias("tokens"),
            F.sum("weight").alias("shared"),
        )
        .filter(100 * col("shared") >= percent * col("n_shingles"))
        .withColumn("key", content_hash("n_shingles", "tokens"))
    )


def _classes(candidates: DataFrame, percent: int) -> DataFrame:
    # The intersection of two documents in a class is exactly their ``shared`` shingles.
    is_similar = 100 * col("shared") >= percent * (
        2 * col("n_shingles") - col("shared")
    )
    return (
        candidates.groupBy("key", "n_shingles", "shared", "tokens")
        .agg(
            F.min("row").alias("node"),
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
        )
        .withColumn("inner_links", when(is_similar, col("copies") - 1).otherwise(0))
    )


def _build_ordered_sets(classes: DataFrame, percent: int) -> DataFrame:
    """Return each class's tokens, most frequent first, and the ``groups`` of its rarest tokens."""
    class_tokens = classes.select("node", "n_shingles", "copies", inline("tokens"))
    token_counts = class_tokens.groupBy("token").agg(
        count("*").alias("frequency"), F.min("node").alias("group")
    )
    # A token can be the rarest one shared by two similar sets only if the cumulative weight up to
    # and including it meets the threshold.
    window = Window.partitionBy("node").orderBy(desc("frequency"), desc("token"))
    is_rare = 100 * F.sum("weight").over(window) >= percent * col("n_shingles")
    return (
        join_aggregate(class_tokens, token_counts.filter(col("frequency") > 1), "token")
        .withColumn("group", when(is_rare, col("group")))
        .groupBy("node", "n_shingles", "copies")
        .agg(
            collect_list(struct("frequency", "token", "weight")).alias("tokens"),
            sort_array(collect_set("group")).alias("groups"),
        )
        .filter(size("groups") > 0)
        .withColumn("tokens", sort_array("tokens", asc=False))
    )


def _count_blocks(group_members: DataFrame, block_sets: int) -> DataFrame:
    """Return ``n_blocks`` and ``n_loose`` for each group that needs comparisons.

    The first ``n_loose`` blocks contain the sets flagged ``loose``. The remaining sets are already
    known to be connected and need not be compared with each other.
    """
    block_fraction = greatest(size("tokens") / _TOKENS_PER_SET, lit(1.0)) / block_sets

    def count_blocks_where(condition: Column) -> Column:
        return ceil(F.sum(when(condition, block_fraction).otherwise(0)))

    n_loose = count_blocks_where(col("loose"))
    n_connected = count_blocks_where(~col("loose"))
    counts = group_members.groupBy("group").agg(
        count("*").alias("n_sets"),
        n_loose.alias("n_loose"),
        (n_loose + n_connected).alias("n_blocks"),
    )
    return store(
        counts.filter("n_sets > 1 AND n_loose > 0").drop("n_sets"), "jaccard-groups"
    )


def _replicate_to_block_pairs(
    group_members: DataFrame, block_counts: DataFrame, n_trees: Column
) -> DataFrame:
    """Replicate each set per block pair, pairing the first ``n_trees`` blocks with every block."""
    node_hash = xxhash64("node")
    n_loose = col("n_loose")
    n_blocks = col("n_blocks")
    block = when(col("loose"), pmod(node_hash, n_loose))
    n_partners = when(col("block") < n_trees, n_blocks).otherwise(n_trees)
    return (
        join_lookup(group_members, block_counts, ["group"])
        .withColumn(
            "block", block.otherwise(n_loose + pmod(node_hash, n_blocks - n_loose))
        )
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .select(
            "group",
            least("block", "partner").alias("tree_block"),
            greatest("block", "partner").alias("probe_block"),
            F.slice("groups", 1, col("place")).alias("earlier_groups"),
            *("block", "node", "n_shingles", "copies"),
            *("tokens.frequency", "tokens.token", "tokens.weight"),
        )
    )


def _index_tokens(sets: pa.Table) -> tuple[RaggedArray, np.ndarray]:
    """Return the sets as zero-based token ids in global order, and the weight of each id."""
    tokens, frequencies, weights = (
        RaggedArray.of_lists(sets[name]) for name in ("token", "frequency", "weight")
    )
    order = np.lexsort((tokens.values, frequencies.values))[::-1]
    is_new = is_run_start(tokens.values[order])
    token_ids = np.empty(len(order), np.int64)
    token_ids[order] = np.cumsum(is_new) - 1
    return RaggedArray(token_ids, tokens.offsets), weights.values[order[is_new]]


def _owned_pairs_mask(sets: pa.Table) -> np.ndarray:
    """Return a mask of the pairs this task owns. A pair belongs to its first common group."""
    blocks = np.asarray(sets["block"])
    in_tree, in_probe = (
        blocks == sets[side][0].as_py() for side in ("tree_block", "probe_block")
    )
    mask = np.outer(in_tree, in_probe)
    earlier = RaggedArray.of_lists(sets["earlier_groups"])
    order = np.argsort(earlier.values)
    for members in np.split(
        earlier.owners[order], np.flatnonzero(is_run_start(earlier.values[order]))
    ):
        mask[np.ix_(members, members)] = False
    return np.triu(mask, 1) if np.array_equal(in_tree, in_probe) else mask


def _join_blocks(sets: pa.Table, percent: int) -> pa.Table:
    accumulator = LinkAccumulator(np.asarray(sets["node"]), np.asarray(sets["copies"]))
    owned_pairs = _owned_pairs_mask(sets)
    build_rows = np.flatnonzero(owned_pairs.any(axis=1))
    probe_rows = np.flatnonzero(owned_pairs.any(axis=0))
    if len(build_rows):
        (tokens, weights), sizes = _index_tokens(sets), np.asarray(sets["n_shingles"])
        tree = PrefixTree(tokens.take(build_rows), sizes[build_rows], weights)
        is_similar = tree.similar(tokens.take(probe_rows), sizes[probe_rows], percent)
        left, right = np.nonzero(
            is_similar & owned_pairs[np.ix_(build_rows, probe_rows)]
        )
        accumulator.add(build_rows[left], probe_rows[right])
    return pa.table(accumulator.findings())


def _compare_block_pairs(replicated_sets: DataFrame, percent: int) -> DataFrame:
    block_pairs = replicated_sets.groupBy("group", "tree_block", "probe_block")
    link_stats = block_pairs.applyInArrow(
        lambda sets: _join_blocks(sets, percent), LINK_STATS_SCHEMA
    )
    return store(link_stats, "jaccard-findings")


def _find_all_links(
    group_members: DataFrame, percent: int, block_sets: int
) -> DataFrame:
    """Return link statistics that count every link exactly once."""
    block_counts = _count_blocks(group_members, block_sets)
    return _compare_block_pairs(
        _replicate_to_block_pairs(group_members, block_counts, col("n_blocks")), percent
    )


def _find_spanning_links(
    group_members: DataFrame, percent: int, block_sets: int
) -> DataFrame:
    """Find a subset of links that preserves the connected components.

    The first pass compares each group's first block with all of its blocks, which connects most of
    a near-duplicate cluster. The second compares only the sets still outside the group's largest
    component with all others. This takes roughly linear time for a very large cluster.
    """
    block_counts = _count_blocks(group_members, block_sets)
    initial_links = _compare_block_pairs(
        _replicate_to_block_pairs(group_members, block_counts, lit(1)), percent
    )
    multi_block_groups = block_counts.filter("n_blocks > 1").select("group")
    if multi_block_groups.isEmpty():
        return initial_links

    group_members = join_lookup(
        group_members.drop("loose"), multi_block_groups, ["group"]
    )
    node_roots = group_members.select("group", "node").join(
        connected_components(initial_links), "node", "left"
    )
    node_roots = store(
        node_roots.withColumn("root", coalesce("root", "node")), "jaccard-roots"
    )
    sizes = node_roots.groupBy("group", "root").count()
    largest = sizes.groupBy("group").agg(
        F.max(struct("count", "root"))["root"].alias("largest")
    )
    with_largest = join_lookup(node_roots, store(largest, "jaccard-largest"), ["group"])
    loose_flags = with_largest.select(
        "group", "node", (col("root") != col("largest")).alias("loose")
    )
    group_members = store(
        group_members.join(loose_flags, ["group", "node"]), "jaccard-rest"
    )
    remaining = _replicate_to_block_pairs(
        group_members, _count_blocks(group_members, block_sets), col("n_loose")
    )
    return initial_links.union(_compare_block_pairs(remaining, percent))


def _assign_components(
    documents: DataFrame,
    find_links: Callable[[DataFrame, int, int], DataFrame],
    shingle_words: int,
    percent: int,
    block_sets: int,
) -> DataFrame:
    """Return every row, with ``n_links``, ``component_id`` and ``root`` set for linked rows."""
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100.")
    shared = find_shared_shingles(documents, shingle_words)
    candidates = store(_find_candidates(shared.tokens, percent), "jaccard-candidates")
    classes = store(_classes(candidates, percent), "jaccard-classes")
    sets = store(_build_ordered_sets(classes, percent), "jaccard-sets")
    group_members = sets.select("*", posexplode("groups").alias("place", "group"))
    link_stats = find_links(
        group_members.withColumn("loose", lit(True)), percent, block_sets
    )
    linked = candidates.select("row", "key").join(
        linked_classes(classes, link_stats), "key"
    )
    return shared.documents.join(linked.drop("key"), "row", "left")


def find_similar_documents(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = MIN_JACCARD_PERCENT,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    The full ``text`` is split into words on ASCII whitespace, with A-Z lowercased. A text with
    fewer than ``shingle_words`` words forms a single shingle. The result has one row per input
    row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component)
    and ``n_links`` (the number of other rows linked directly). ``block_sets`` bounds per-task
    memory and does not affect the result.

    A null or blank text has no shingles and no links. Each row is a separate document, so duplicate
    rows link to each other, and rows that share an id are compared by their own texts.
    ``component_id`` is null only if every id in the component is null. Other columns are ignored,
    and empty input produces an empty result.
    """
    return _assign_components(
        documents, _find_all_links, shingle_words, percent, block_sets
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _find_duplicate_keys(components: DataFrame) -> DataFrame:
    """Return the ``key`` (id, text hash) of rows to drop. ``wins`` marks keys that keep one row."""
    linked = components.filter(col("root").isNotNull())
    key = struct("doc_id", "text_hash").alias("key")
    counts = store(linked.groupBy(key, "root").count(), "near-duplicates")
    sort_key = struct(col("key.doc_id").isNull(), "key")
    canonical_keys = counts.groupBy("root").agg(min_by("key", sort_key).alias("winner"))
    flagged = join_aggregate(counts, canonical_keys, "root").withColumn(
        "wins", expr("key = winner")
    )
    return flagged.filter(~col("wins") | (col("count") > 1)).select("key", "wins")


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = MIN_JACCARD_PERCENT,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Keep the row with the smallest id in each component of :func:`find_similar_documents`.

    Links are not counted here, so documents that are already connected need not be compared.

    Ties on id are broken by text hash, and rows with the same id and text are deduplicated. All
    unlinked rows are kept, including those without words. All columns pass through unchanged.
    """
    components = _assign_components(
        documents, _find_spanning_links, shingle_words, percent, block_sets
    )
    duplicate_keys = store(_find_duplicate_keys(components), "surplus-documents")
    key = struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(coerce_text()).alias("text_hash"),
    )

    def deduplicate_matches(df: DataFrame, match: Column) -> DataFrame:
        key_col = unique_column_name(df)
        keyed = df.filter(match.isNotNull()).withColumn(key_col, match["key"])
        return keyed.dropDuplicates([key_col]).drop(key_col)

    unmatched = with_lookup(
        documents, key, duplicate_keys, lambda df, match: df.filter(match.isNull())
    )
    repeated_canonical_keys = duplicate_keys.filter("wins")
    if repeated_canonical_keys.isEmpty():
        return unmatched
    return unmatched.union(
        with_lookup(documents, key, repeated_canonical_keys, deduplicate_matches)
    )
