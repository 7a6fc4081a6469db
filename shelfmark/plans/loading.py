"""Jobs that ingest CSV deliveries, export articles and publish them to the catalog."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.columns import ARTICLE_FIELDS, CATEGORY, ID, SUMMARY, TEXT, TITLE
from shelfmark.operators.cleaning import store_clean_corpus
from shelfmark.plans import inputs
from shelfmark.sources.catalog import publish_corpus
from shelfmark.sources.csv_files import write_csv
from shelfmark.sources.deliveries import validate_deliveries, ingest_deliveries
from shelfmark.sources.named_csv import read_by_header
from shelfmark.sources.storage import new_shared_path
from shelfmark.sources.tables import read_table


def validate_dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivery's header and count its short, long and complete records."""
    return validate_deliveries(read_table(spark, data_dir, "dump_files"))


def ingest_dump_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered CSV files into a raw table, one row per record."""
    source_dir, max_fields = inputs.prepare_delivery_folder(spark, data_dir)
    return ingest_deliveries(
        spark, source_dir, new_shared_path(spark, "raw"), max_fields=max_fields
    )


def dump_to_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered CSV files and write a clean corpus table in one pass."""
    records = inputs.delivered_records(spark, data_dir)
    return store_clean_corpus(records, new_shared_path(spark, "clean")).articles


def clean_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the deliveries plus corpus exports in two column orders, mapping columns by header."""
    source_dir, max_fields = inputs.prepare_delivery_folder(spark, data_dir)
    corpus = inputs.raw_corpus(spark, data_dir)
    for parity, columns in enumerate(
        [ARTICLE_FIELDS, (CATEGORY, TEXT, TITLE, SUMMARY)]
    ):
        export_df = corpus.filter(f"pmod({ID}, 2) = {parity}").select(*columns)
        write_csv(export_df, f"{source_dir}/export-{parity}")
    records = read_by_header(spark, source_dir, max_fields=max_fields).records.drop(
        "file"
    )
    return store_clean_corpus(
        records, new_shared_path(spark, "clean"), count_copies=True
    ).articles


def publish_corpus_table(
    spark: SparkSession, data_dir: str, *, name: str = "corpus"
) -> DataFrame:
    """Publish the raw corpus as a named catalog table, excluding its index column."""
    return publish_corpus(
        inputs.raw_corpus(spark, data_dir), name, path=new_shared_path(spark, "table")
    )


def export_corpus_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw corpus as multiline CSV and return the rows read back from the export."""
    return write_csv(
        inputs.raw_corpus(spark, data_dir).drop(ID), new_shared_path(spark, "export")
    )
