"""End-to-end analysis pipeline that reads CSV deliveries and writes report tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, length

from shelfmark.columns import CATEGORY, TEXT
from shelfmark.concurrency import map_concurrently
from shelfmark.models.features import assemble_content
from shelfmark.models.inspection import influential_tokens
from shelfmark.models.training import TrainingSet
from shelfmark.operators import evaluation, sizes, tokens
from shelfmark.operators.cleaning import ensure_row_id, store_clean_corpus
from shelfmark.operators.sampling import assign_split, get_train_test_sets
from shelfmark.operators.stop_words import StopWords
from shelfmark.sources.csv_files import MAX_FIELDS
from shelfmark.sources.deliveries import ingest_deliveries
from shelfmark.sources.storage import materialize
from shelfmark.sources.tables import write_table

Reports = dict[str, DataFrame]


def build_profile_reports(
    articles: DataFrame, stop_words: StopWords | None = None
) -> Reports:
    """Compute per-category counts, text length statistics and word clouds of a stored clean corpus.

    The reports are small and eagerly materialized, so querying them never rescans the corpus.
    """
    length_aggs = sizes.length_aggregates(length(TEXT))
    ranked_tokens = tokens.rank_tokens(tokens.count_tokens(articles, stop_words))
    queries = {
        "sizes": articles.groupBy(CATEGORY).agg(
            count("*").alias("documents_cnt"), *length_aggs
        ),
        "clouds": tokens.add_cloud_weights(ranked_tokens),
    }
    results = map_concurrently(
        articles.sparkSession, lambda name: materialize(queries[name]), queries
    )
    counts = results["sizes"].select(CATEGORY, "documents_cnt")
    return {
        "category_counts": counts.orderBy(desc("documents_cnt"), CATEGORY),
        "length_stats": sizes.rank_by_length(results["sizes"].drop("documents_cnt")),
        "word_clouds": results["clouds"],
    }


def build_model_reports(
    articles: DataFrame, stop_words: StopWords | None = None
) -> Reports:
    """Train a model on a single split and return its metrics, confusion matrix and top tokens."""
    train, test = get_train_test_sets(assemble_content(assign_split(articles)))
    model = TrainingSet.learn(train, stop_words).fit()
    predictions = materialize(model.predict(test).select(CATEGORY, "predicted"))
    return {
        "metrics": evaluation.weighted_metrics(
            predictions, label_col=CATEGORY, prediction_col="predicted"
        ),
        "confusion": evaluation.confusion_by_name(predictions, articles),
        "influential_tokens": influential_tokens(
            model.term_table(articles.sparkSession)
        ),
    }


def run_analysis(
    spark: SparkSession,
    source: str,
    destination: str,
    *,
    profile_stop_words: StopWords | None = None,
    model_stop_words: StopWords | None = None,
    force_load: bool = False,
    by_header: bool = False,
    max_fields: int = MAX_FIELDS,
) -> Reports:
    """Ingest, clean, profile, train, evaluate and explain. Return the stored reports by name.

    Writes ``raw``, ``clean`` and one table per report under ``reports`` to ``destination``. A rerun
    reuses a completed ``raw`` table unless ``force_load`` is set, and overwrites the rest.
    ``by_header`` and ``max_fields`` are passed to :func:`ingest_deliveries`.
    """
    ingest_options = {
        "force": force_load,
        "by_header": by_header,
        "max_fields": max_fields,
    }
    raw = ingest_deliveries(spark, source, f"{destination}/raw", **ingest_options)
    articles, raw_count, clean_count = store_clean_corpus(
        ensure_row_id(raw), f"{destination}/clean"
    )
    row_counts = spark.sql(
        f"SELECT {raw_count}L AS raw_rows, {clean_count}L AS clean_rows"
    )
    reports = {
        "row_counts": row_counts,
        **build_profile_reports(articles, profile_stop_words),
        **build_model_reports(articles, model_stop_words),
    }

    def write_report(name: str) -> DataFrame:
        return write_table(reports[name], f"{destination}/reports/{name}")

    return map_concurrently(spark, write_report, reports)


def summarize_reports(reports: Reports) -> DataFrame:
    """Return one row per category with its count, average length, top token and test results."""
    lengths = reports["length_stats"].select(CATEGORY, "avg_documents_len")
    top_tokens = reports["word_clouds"].filter("token_rank = 1")
    by_actual = reports["confusion"].groupBy(col("actual").alias(CATEGORY))
    by_predicted = reports["confusion"].groupBy(col("predicted").alias(CATEGORY))
    test_counts = by_actual.agg(
        F.sum("cell_count").alias("test_rows"),
        expr("sum(if(actual = predicted, cell_count, 0))").alias("test_correct"),
    )
    return (
        reports["category_counts"]
        .join(lengths, CATEGORY)
        .join(
            top_tokens.select(CATEGORY, col("token").alias("top_token")),
            CATEGORY,
            "left",
        )
        .join(test_counts, CATEGORY)
        .join(by_predicted.agg(F.sum("cell_count").alias("predicted_rows")), CATEGORY)
    )
