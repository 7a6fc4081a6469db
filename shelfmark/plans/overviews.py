"""Multi-step jobs that return one summary row per category."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark import analysis
from shelfmark.operators.tokens import build_frequency_maps
from shelfmark.plans import inputs
from shelfmark.sources.catalog import register_views
from shelfmark.sources.storage import new_shared_path
from shelfmark.sources.tables import write_table


def explore_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each category's size, text lengths and tokens, and register the results as views.

    The views are ``clean_articles``, ``category_counts``, ``length_stats``, ``word_clouds`` and
    ``token_maps``.
    """
    articles = write_table(
        inputs.cleaned_corpus(spark, data_dir), new_shared_path(spark, "clean")
    )
    profiles = analysis.build_profile_reports(
        articles, inputs.profile_stop_list(spark, data_dir)
    )
    token_maps = build_frequency_maps(profiles["word_clouds"])
    register_views(clean_articles=articles, token_maps=token_maps, **profiles)
    return spark.sql("""
        SELECT categoria, documents_cnt, max_documents_len, min_documents_len, avg_documents_len,
               freqs
        FROM category_counts
        JOIN length_stats USING (categoria)
        LEFT JOIN token_maps USING (categoria)
        """)


def full_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the CSV deliveries, write the reports and return their summary."""
    source_dir, max_fields = inputs.prepare_delivery_folder(spark, data_dir)
    reports = analysis.run_analysis(
        spark,
        source_dir,
        new_shared_path(spark, "analysis"),
        max_fields=max_fields,
        profile_stop_words=inputs.profile_stop_list(spark, data_dir),
        model_stop_words=inputs.model_stop_list(spark, data_dir),
    )
    return analysis.summarize_reports(reports)
