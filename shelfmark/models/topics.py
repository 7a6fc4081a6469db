"""Unsupervised topic discovery across the corpus.

Articles are vectorised with feature hashing, so there is no vocabulary cutoff. Tokens that occur
almost everywhere or in only one article are down-weighted. Randomly initialised k-means with few
centroids tends to split some topics and conflate others, so the corpus is first over-clustered.
The clusters are then merged into topics and refined with a second k-means run.
"""

import numpy as np
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    isnotnull,
    lit,
    log,
    min_by,
    size,
    sort_array,
    struct,
)

from shelfmark.columns import CATEGORY, ID, TEXT
from shelfmark.functions.text import words
from shelfmark.models import kmeans
from shelfmark.models.features import TOKENS, unpack_sparse_vector
from shelfmark.operators.bounds import join_lookup
from shelfmark.operators.ranking import top_per_group
from shelfmark.operators.sampling import SEED
from shelfmark.operators.stop_words import StopWords, filter_token_arrays
from shelfmark.sources.storage import materialize, new_shared_path, store

_CLUSTERS_PER_TOPIC = 4
_CONVERGENCE_TOLERANCE = 0.01
_MAX_ITERATIONS = 100

# Merge two clusters when their ratio of inter- to intra-cluster similarity reaches this value.
_MERGE_SIMILARITY_THRESHOLD = 0.6

# Smaller clusters are dropped and their articles are reassigned to the nearest topic.
_MIN_CLUSTER_SIZE = 4

# Prevents a zero vector when each of an article's tokens is in all other articles or in none.
_MIN_WEIGHT = 0.01


def _vectors(tokenized: DataFrame, n_features: int) -> DataFrame:
    hasher = HashingTF(
        numFeatures=n_features, binary=True, inputCol=TOKENS, outputCol="present"
    )
    hashed = hasher.transform(tokenized)
    idf_model = IDF(inputCol="present").fit(hashed)
    idf = idf_model.idf.toArray()
    doc_freq = np.maximum((idf_model.numDocs + 1) / np.exp(idf) - 1, 1)
    term_weights = idf * np.log(doc_freq) + _MIN_WEIGHT
    scaler = ElementwiseProduct(
        scalingVec=term_weights, inputCol="present", outputCol="weights"
    )
    vectors = scaler.transform(hashed).select(
        ID, CATEGORY, lit(0), *unpack_sparse_vector("weights")
    )
    renamed = vectors.toDF(
        ID, CATEGORY, "category_index", "term_indices", "term_counts"
    )
    return store(renamed, "vectors")


def _compute_cluster_affinities(
    sums: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the inter- to intra-cluster similarity ratio and Ward's cost for each cluster pair.

    Vectors are centred on the corpus mean so that features shared by all articles do not count.
    """
    centroids = sums / sizes[:, None]
    centred = centroids - sums.sum(axis=0) / sizes.sum()
    inter_sim = centred @ centred.T
    # Exclude each article's self-similarity from the intra-cluster similarity.
    n_pairs = sizes * (sizes - 1)
    intra_sums = n_pairs * inter_sim.diagonal() - sizes * (
        1 - (centroids**2).sum(axis=1)
    )
    intra_sim = np.add.outer(intra_sums, intra_sums) / np.maximum(
        np.add.outer(n_pairs, n_pairs), 1
    )
    squared_distances = (
        np.add.outer(inter_sim.diagonal(), inter_sim.diagonal()) - 2 * inter_sim
    )
    ward_costs = squared_distances / np.add.outer(1 / sizes, 1 / sizes)
    return inter_sim / np.where(intra_sim > 1e-9, intra_sim, 1), ward_costs


def _merge_clusters(
    centroids: np.ndarray, sizes: np.ndarray, topics: int
) -> np.ndarray:
    """Merge clusters into at most ``topics`` clusters and return their centroids, largest first.

    Pairs that meet the similarity threshold are always merged. Otherwise, the pair with the lowest
    Ward's cost is merged while too many clusters remain.
    """
    meets_min_size = sizes >= min(_MIN_CLUSTER_SIZE, sizes.max())
    sums, sizes = (centroids * sizes[:, None])[meets_min_size], sizes[meets_min_size]
    while len(sizes) > 1:
        left, right = np.triu_indices(len(sizes), 1)
        # Round so that floating-point summation order does not affect tie-breaking.
        affinity, cost = (
            matrix[left, right].round(9)
            for matrix in _compute_cluster_affinities(sums, sizes)
        )
        if affinity.max() < _MERGE_SIMILARITY_THRESHOLD and len(sizes) <= topics:
            break
        pair = (
            affinity.argmax()
            if affinity.max() >= _MERGE_SIMILARITY_THRESHOLD
            else cost.argmin()
        )
        sums[left[pair]] += sums[right[pair]]
        sizes[left[pair]] += sizes[right[pair]]
        sums, sizes = np.delete(sums, right[pair], axis=0), np.delete(
            sizes, right[pair]
        )
    return (sums / sizes[:, None])[np.argsort(-sizes, kind="stable")]


def _assign_topics(
    tokenized: DataFrame, topics: int, n_features: int, seed: int
) -> DataFrame:
    """Return the id and ``topic`` of each article with at least one token."""
    spark = tokenized.sparkSession
    non_empty = tokenized.filter(size(TOKENS) > 0)
    if non_empty.isEmpty():
        return non_empty.select(ID, lit(0).alias("topic"))
    vectors = _vectors(non_empty, n_features)
    initial_centroids = kmeans.seed_centres(
        vectors, (1, _CLUSTERS_PER_TOPIC * topics, n_features), seed
    )
    fine_clusters = kmeans.fit_kmeans(
        vectors,
        initial_centroids,
        _CONVERGENCE_TOLERANCE,
        _MAX_ITERATIONS,
        by_cosine=True,
    )
    merged_centroids = _merge_clusters(
        fine_clusters.means[0], fine_clusters.sizes[0], topics
    )[None]
    topic_clusters = kmeans.fit_kmeans(
        vectors,
        merged_centroids,
        _CONVERGENCE_TOLERANCE / 10,
        _MAX_ITERATIONS,
        by_cosine=True,
    )
    kmeans.write_cluster_assignments(
        vectors, topic_clusters, path := new_shared_path(spark, "topics")
    )
    return (
        spark.read.schema(kmeans.PLACED_SCHEMA)
        .parquet(path)
        .selectExpr(ID, "slot AS topic")
    )


def _top_tokens(articles: DataFrame, topic_sizes: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most over-represented tokens per ``topic``, relative to the corpus."""
    topic_tokens = articles.select(
        "topic", explode(array_distinct(TOKENS)).alias("token")
    )
    counts = join_lookup(
        topic_tokens.groupBy("topic", "token").count(), topic_sizes, ["topic"]
    )
    topic_freq = col("count") / col("size")
    corpus_freq = F.sum("count").over(Window.partitionBy("token")) / col("corpus_size")
    scored = counts.withColumn(
        "score", topic_freq * log(topic_freq / corpus_freq)
    ).filter("score > 0")
    top_tokens = top_per_group(scored, ["topic"], [desc("score"), "token"], k)
    ranked_tokens = sort_array(collect_list(struct("rank", "token")))["token"]
    return top_tokens.groupBy("topic").agg(ranked_tokens.alias("top_tokens"))


def find_topics(
    articles: DataFrame,
    stop_words: StopWords,
    *,
    topics: int = 15,
    n_features: int = 2**15,
    top_k: int = 10,
    min_contamination_share: float = 0.1,
    min_contamination_count: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Cluster clean articles into at most ``topics`` topics. Return one row per topic and category.

    ``share_of_category`` is the fraction of the category's articles assigned to the topic, and
    ``share_of_topic`` is the fraction of the topic's articles in the category. ``main_category`` is
    the topic's most frequent category. A topic ``contaminates`` any other category in which it has
    at least ``min_contamination_count`` articles and a ``share_of_category`` of at least
    ``min_contamination_share``. Articles with no tokens are counted under a null topic.
    """
    article_words = articles.select(ID, CATEGORY, words(TEXT).alias("words"))
    tokenized = filter_token_arrays(article_words, stop_words, "words", TOKENS).drop(
        "words"
    )
    tokenized = store(tokenized, "tokens")
    assigned = tokenized.join(
        _assign_topics(tokenized, topics, n_features, seed), ID, "left"
    )
    topic_category_counts = materialize(
        assigned.groupBy("topic", CATEGORY).agg(F.count("*").alias("articles"))
    )

    count = col("articles")
    topic_sizes = topic_category_counts.groupBy("topic").agg(F.sum(count).alias("size"))
    topic_sizes = topic_sizes.filter("topic IS NOT NULL")
    topic_sizes = topic_sizes.withColumn(
        "corpus_size", F.sum("size").over(Window.partitionBy())
    )
    category_window = Window.partitionBy(CATEGORY)
    topic_window = Window.partitionBy("topic")
    shares = topic_category_counts.join(
        _top_tokens(assigned, topic_sizes, top_k), "topic", "left"
    ).select(
        "topic",
        coalesce("top_tokens", array()).alias("top_tokens"),
        min_by(CATEGORY, struct(-count, CATEGORY))
        .over(topic_window)
        .alias("main_category"),
        CATEGORY,
        "articles",
        (count / F.sum(count).over(category_window)).alias("share_of_category"),
        (count / F.sum(count).over(topic_window)).alias("share_of_topic"),
    )
    is_other_category = isnotnull("topic") & (col(CATEGORY) != col("main_category"))
    meets_thresholds = (col("share_of_category") >= min_contamination_share) & (
        count >= min_contamination_count
    )
    return shares.withColumn("contaminates", is_other_category & meets_thresholds)
