"""Per-category subtopic clustering with k-means on L2-normalised term counts.

Spark ML would need one fit per category. Instead, categories are batched so that each batch's
centroids fit in memory and its categories share each pass. Vectors are partitioned on disk by batch.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, isnotnull, row_number, size

from shelfmark.columns import CATEGORY, ID
from shelfmark.models import kmeans
from shelfmark.models.features import COUNTS, unpack_sparse_vector
from shelfmark.operators.bounds import join_lookup
from shelfmark.operators.sampling import SEED
from shelfmark.sources.storage import materialize, new_shared_path, store

MAX_CENTROID_CELLS = 4_000_000


def store_by_category_batch(
    vectors: DataFrame, batch_size: int
) -> tuple[DataFrame, int]:
    """Write vectors partitioned by batch (``turn``) and return them with the category count.

    ``category_index`` is the category's position within its batch.
    """
    position = row_number().over(Window.orderBy(CATEGORY)) - 1
    category_positions = materialize(
        vectors.select(CATEGORY).distinct().withColumn("place", position)
    )
    indexed = join_lookup(vectors, category_positions, [CATEGORY]).select(
        ID,
        CATEGORY,
        (col("place") % batch_size).alias("category_index"),
        "term_indices",
        "term_counts",
        floor(col("place") / batch_size).alias("turn"),
    )
    sorted_vectors = indexed.sortWithinPartitions("turn", "category_index")
    return store(sorted_vectors, "vectors-by-turn", "turn"), category_positions.count()


def cluster_subtopics(
    counts: DataFrame,
    vocab_size: int,
    *,
    k: int = 3,
    tolerance: float = 0.01,
    max_iterations: int = 100,
    seed: int = SEED,
    centre_cells: int = MAX_CENTROID_CELLS,
) -> DataFrame:
    """Assign each article a ``subtopic`` within its category and a ``distance`` to the centroid.

    ``counts`` holds the id, category and a term count vector of length ``vocab_size``. Each
    category gets ``k`` subtopics, capped at its number of distinct vectors. Subtopics are numbered
    from 1 by descending size, then by minimum id. Articles with no terms get nulls.

    At convergence, at most a ``tolerance`` fraction of a category's articles are closer to another
    subtopic's centroid. ``centre_cells`` limits the number of centroid elements per batch and does
    not affect the result.
    """
    spark, (indices, values) = counts.sparkSession, unpack_sparse_vector(COUNTS)
    unpacked = counts.select(
        ID, CATEGORY, indices.alias("term_indices"), values.alias("term_counts")
    )
    articles = store(unpacked, "vectors")
    is_clusterable = (size("term_indices") > 0) & isnotnull(CATEGORY)
    unassigned = articles.filter(~is_clusterable).selectExpr(
        ID, CATEGORY, "int(NULL) AS subtopic", "double(NULL) AS distance"
    )
    batch_size = max(1, centre_cells // (k * max(vocab_size, 1)))
    vectors, n_categories = store_by_category_batch(
        articles.filter(is_clusterable), batch_size
    )
    if not n_categories:
        return unassigned

    path = new_shared_path(spark, "subtopics")
    for batch_index, offset in enumerate(range(0, n_categories, batch_size)):
        batch = vectors.filter(col("turn") == batch_index).drop("turn")
        initial_centroids = kmeans.seed_centres(
            batch, (min(batch_size, n_categories - offset), k, vocab_size), seed
        )
        kmeans.write_cluster_assignments(
            batch,
            kmeans.fit_kmeans(batch, initial_centroids, tolerance, max_iterations),
            path,
        )
    assignments = spark.read.schema(kmeans.PLACED_SCHEMA).parquet(path)

    size_window = Window.partitionBy(CATEGORY).orderBy(desc("members"), "least_id")
    subtopic_ids = (
        assignments.groupBy(CATEGORY, "slot")
        .agg(count("*").alias("members"), F.min(ID).alias("least_id"))
        .select(CATEGORY, "slot", row_number().over(size_window).alias("subtopic"))
    )
    assigned = join_lookup(assignments, materialize(subtopic_ids), [CATEGORY, "slot"])
    return assigned.select(*unassigned.columns).unionByName(unassigned)
