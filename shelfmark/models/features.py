"""Feature extraction for articles: content, label indexing, vocabulary, term counts and scaling.

Spark ML's ``CountVectorizer`` breaks ties at the vocabulary cutoff by partition order, so two fits
can select different terms. The vocabulary is therefore selected here, breaking ties by ascending
token, and then passed to the standard ``CountVectorizerModel``.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.feature import (
    CountVectorizerModel,
    StandardScaler,
    StandardScalerModel,
    VectorSlicer,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    posexplode,
    row_number,
    unwrap_udt,
)

from shelfmark.columns import CATEGORY, CONTENT, SUMMARY, TEXT, TITLE
from shelfmark.functions.text import concat_fields, normalize, tokenize
from shelfmark.operators.ranking import top_overall
from shelfmark.operators.stop_words import StopWords, remove_stop_words
from shelfmark.operators.tokens import Tokenizer, explode_tokens

VOCAB_SIZE = 10_000

TOKENS = "tokens"
COUNTS = "counts"
SCALED = "scaled_counts"

# Spark ML needs at least one feature. This term never matches, as tokens contain no whitespace.
_PLACEHOLDER_TERM = " "


def assemble_content(
    articles: DataFrame, fields: Sequence[str] = (SUMMARY, TEXT)
) -> DataFrame:
    """Concatenate ``fields`` into ``content``, then drop them and the title. Keep other columns."""
    return articles.withColumn(CONTENT, concat_fields(*fields)).drop(TITLE, *fields)


def prepare_submissions(submissions: DataFrame) -> DataFrame:
    """Normalise unlabelled articles as in training and add ``content``, keeping all rows."""
    normalized = submissions.withColumn(TEXT, normalize(TEXT))
    return normalized.withColumn(CONTENT, concat_fields(SUMMARY, TEXT))


def index_labels(examples: DataFrame, *, label_col: str = CATEGORY) -> DataFrame:
    """Assign each class a zero-based ``label``, ordered by descending frequency, then by name."""
    class_counts = examples.groupBy(col(label_col).alias(CATEGORY)).agg(
        count("*").alias("documents_cnt")
    )
    rank = row_number().over(Window.orderBy(desc("documents_cnt"), CATEGORY))
    return class_counts.select((rank - 1).alias("label"), CATEGORY, "documents_cnt")


def _select_top_terms(
    token_counts: DataFrame, stop_words: StopWords, size: int
) -> DataFrame:
    candidates = remove_stop_words(token_counts, stop_words)
    terms = top_overall(candidates, [desc("occurrences"), "token"], size)
    return terms.select((col("rank") - 1).alias("term_index"), *token_counts.columns)


def build_vocabulary_table(
    examples: DataFrame, stop_words: StopWords, *, size: int = VOCAB_SIZE
) -> DataFrame:
    """Return the ``size`` most frequent ``content`` tokens with term and document frequencies."""
    # Emit each article's distinct tokens and then all its tokens to get both counts in one pass.
    token_counts = (
        examples.select(tokenize(CONTENT).alias("uses"))
        .select(
            posexplode(array(array_distinct("uses"), "uses")).alias("repeats", TOKENS)
        )
        .select("repeats", explode(TOKENS).alias("token"))
        .groupBy("token")
        .agg(
            F.sum("repeats").alias("occurrences"),
            expr("sum(1 - repeats)").alias("article_count"),
        )
    )
    return _select_top_terms(token_counts, stop_words, size)


def learn_vocabulary(
    examples: DataFrame,
    stop_words: StopWords,
    *,
    size: int = VOCAB_SIZE,
    text_col: str = CONTENT,
    split: Tokenizer = tokenize,
) -> list[str]:
    """Return up to ``size`` of the most frequent tokens in index order, excluding stop words."""
    tokens = explode_tokens(examples, text_col=text_col, split=split)
    token_counts = tokens.groupBy("token").agg(count("*").alias("occurrences"))
    return select_vocabulary(token_counts, stop_words, size)


def select_vocabulary(
    token_counts: DataFrame, stop_words: StopWords, size: int
) -> list[str]:
    """Like :func:`learn_vocabulary`, but use precomputed ``occurrences`` per ``token``."""
    return [
        row.token
        for row in sorted(_select_top_terms(token_counts, stop_words, size).collect())
    ]


def build_count_vectorizer(
    spark: SparkSession, vocabulary: Sequence[str]
) -> CountVectorizerModel:
    """Build the stage that converts ``tokens`` to a sparse ``counts`` vector without a shuffle."""
    # CountVectorizerModel.from_vocabulary makes one JVM call per term, which takes longer than
    # learning the vocabulary of a small corpus. Pass all terms in a single string instead.
    joined_terms = "\n".join(vocabulary or [_PLACEHOLDER_TERM])
    java_terms = spark._jvm.java.util.regex.Pattern.compile("\n").split(
        joined_terms, -1
    )
    java_model = spark._jvm.org.apache.spark.ml.feature.CountVectorizerModel(java_terms)
    return CountVectorizerModel(java_model).setInputCol(TOKENS).setOutputCol(COUNTS)


def get_vocabulary(vectorizer: CountVectorizerModel) -> list[str]:
    """Return the vocabulary that was passed to :func:`build_count_vectorizer`."""
    return [term for term in vectorizer.vocabulary if term != _PLACEHOLDER_TERM]


def _strip_term_metadata(counts: DataFrame, n_terms: int) -> DataFrame:
    """Drop Spark ML's per-term metadata, which would otherwise be serialised with every task."""
    return counts.withMetadata(COUNTS, {"ml_attr": {"num_attrs": max(n_terms, 1)}})


def count_terms(
    examples: DataFrame,
    vocabulary: Sequence[str],
    *,
    text_col: str = CONTENT,
    split: Tokenizer = tokenize,
) -> DataFrame:
    """Replace ``text_col`` with ``counts``, a sparse vector of its term counts."""
    tokenized = examples.withColumn(TOKENS, split(text_col))
    vectorized = build_count_vectorizer(examples.sparkSession, vocabulary).transform(
        tokenized
    )
    return _strip_term_metadata(vectorized, len(vocabulary)).drop(text_col, TOKENS)


def truncate_count_vectors(counts: DataFrame, n_terms: int) -> DataFrame:
    """Truncate the ``counts`` vectors to the first ``n_terms`` terms, the most frequent ones."""
    slicer = VectorSlicer(
        inputCol="_all_counts", outputCol=COUNTS, indices=list(range(n_terms))
    )
    sliced = slicer.transform(counts.withColumnRenamed(COUNTS, "_all_counts"))
    return _strip_term_metadata(sliced, n_terms).drop("_all_counts")


def fit_scaler(counts: DataFrame) -> StandardScalerModel:
    """Fit a scaler to each term's sample standard deviation. Skip centring to preserve sparsity."""
    return StandardScaler(inputCol=COUNTS, outputCol=SCALED, withMean=False).fit(counts)


def unpack_sparse_vector(vector_col: str) -> tuple[Column, Column]:
    """Return the ascending indices and the values of a sparse vector column as two arrays."""
    vector_struct = unwrap_udt(vector_col)
    return vector_struct["indices"], vector_struct["values"]


def compute_term_stats(counts: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Compute each term's ``mean_count`` and ``std_dev`` over all rows, including zero counts."""
    means, std_devs = [], []
    if vocabulary:
        scaler = fit_scaler(counts)
        means = scaler.mean.toArray()
        std_devs = scaler.std.toArray()
    columns = {
        "term_index": pa.array(range(len(vocabulary)), pa.int32()),
        "token": pa.array(vocabulary, pa.string()),
        "mean_count": pa.array(means, pa.float64()),
        "std_dev": pa.array(std_devs, pa.float64()),
    }
    return counts.sparkSession.createDataFrame(pa.table(columns))


def scale_term_counts(counts: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Explode each vector to one row per term present, dividing counts by the standard deviation.

    ``counts`` is evaluated twice, so it should derive from a materialised table.
    """
    scaled = counts.withColumn(SCALED, col(COUNTS))
    if vocabulary:
        scaled = fit_scaler(counts).transform(counts)
    entries = inline(arrays_zip(*unpack_sparse_vector(SCALED))).alias(
        "term_index", "scaled_count"
    )
    return scaled.select(*counts.drop(COUNTS).columns, entries)
