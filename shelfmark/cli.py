"""CLI, run with ``python -m shelfmark`` or ``spark-submit shelfmark/__main__.py``."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfmark import analysis, plans
from shelfmark.columns import ARTICLE_FIELDS, CATEGORY, CONTENT, SUMMARY, TEXT
from shelfmark.models.classifier import TextClassifier
from shelfmark.models.experiments import train_and_evaluate
from shelfmark.models.features import VOCAB_SIZE, prepare_submissions
from shelfmark.models.training import split_corpus
from shelfmark.operators import sampling, tokens
from shelfmark.operators.cleaning import store_clean_corpus
from shelfmark.operators.stop_words import profile_stop_words
from shelfmark.sources.catalog import publish_corpus
from shelfmark.sources.csv_files import MAX_FIELDS, write_csv
from shelfmark.sources.deliveries import (
    ingest_deliveries,
    read_deliveries,
    stream_deliveries,
)
from shelfmark.sources.named_csv import read_by_header
from shelfmark.sources.storage import find_paths, require_disjoint_paths
from shelfmark.sources.tables import read_parquet, write_table
from shelfmark.stores.clean_corpus import CleanCorpusStore
from shelfmark.stores.revised_corpus import RevisedCorpus
from shelfmark.streaming.corpus import StreamingCleanCorpus

Arguments = argparse.Namespace

_MAX_DISPLAY_ROWS = 50
_OUTPUT_HELP = "write Parquet here instead of showing the result"
_MAX_FIELDS_HELP = "room for the CSV record with the most fields"
_BY_POSITION_HELP = (
    "take index, title, summary, documents and categoria whatever the header says"
)


def _write_or_show(result: DataFrame, destination: str | None = None) -> None:
    if destination:
        write_table(result, destination)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=80)


def _read_source_table(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.destination:
        require_disjoint_paths(spark, args.source, args.destination)
    return read_parquet(spark, args.source)


def _read_csv_records(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.by_header:
        return read_by_header(
            spark, args.source, max_fields=args.max_fields
        ).records.drop("file")
    return read_deliveries(spark, args.source, max_fields=args.max_fields)


def _get_csv_options(args: Arguments) -> dict[str, int]:
    return {"by_header": args.by_header, "max_fields": args.max_fields}


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest CSV files into a raw Parquet table, unless it is already loaded."""
    ingest_deliveries(
        spark, args.source, args.destination, force=args.force, **_get_csv_options(args)
    )


def _clean(spark: SparkSession, args: Arguments) -> None:
    """Clean a raw Parquet table or CSV files and write the result as Parquet."""
    require_disjoint_paths(spark, args.source, args.destination)
    raw = (
        _read_csv_records(spark, args)
        if args.format == "csv"
        else read_parquet(spark, args.source)
    )
    store_clean_corpus(raw, args.destination)


def _export(spark: SparkSession, args: Arguments) -> None:
    """Write a Parquet table of articles as multi-line CSV."""
    write_csv(_read_source_table(spark, args).select(*ARTICLE_FIELDS), args.destination)


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Save a Parquet table of articles as a named catalog table."""
    publish_corpus(_read_source_table(spark, args), args.name, path=args.destination)


def _sample(spark: SparkSession, args: Arguments) -> None:
    """Write a sample of articles, balanced by category, as CSV."""
    sample = sampling.write_balanced_sample(
        spark,
        args.source,
        args.destination,
        rows_per_category=args.rows_per_category,
        seed=args.seed,
        source_format=args.format,
    )
    _write_or_show(sample.sizes)


def _top_tokens(spark: SparkSession, args: Arguments) -> None:
    """Find the most frequent tokens per category of a clean Parquet table."""
    stop_words = args.stop_words
    if stop_words is None:
        stop_words = profile_stop_words(args.language)
    token_maps = tokens.top_token_maps(
        _read_source_table(spark, args),
        top_k=args.top,
        min_count=args.min_count,
        stop_words=[*stop_words, *args.extra_stop_words],
        category_col=args.category_column,
        text_col=args.text_column,
    )
    _write_or_show(token_maps.orderBy(args.category_column), args.destination)


def _train(spark: SparkSession, args: Arguments) -> None:
    """Clean a raw Parquet table, train on 80% of it, save the model and show its test metrics."""
    if find_paths(spark, args.model):
        raise FileExistsError(
            f"{args.model} exists already; a model needs a new folder."
        )
    examples = split_corpus(read_parquet(spark, args.source), label_col=args.label)
    model, metrics = train_and_evaluate(
        examples, vocab_size=args.vocab_size, label_col=args.label
    )
    model.save(args.model)
    _write_or_show(metrics)


def _categorize(spark: SparkSession, args: Arguments) -> None:
    """Predict the category of each article in a Parquet table with a saved model."""
    articles = prepare_submissions(_read_source_table(spark, args))
    predictions = TextClassifier.load(args.model).categorize(articles)
    large_cols = (SUMMARY, TEXT, CONTENT, "raw_prediction", "probabilities")
    write_table(predictions.drop(*large_cols), args.destination)


def _analyze(spark: SparkSession, args: Arguments) -> None:
    """Run the full analysis on CSV deliveries and write all reports."""
    reports = analysis.run_analysis(
        spark,
        args.source,
        args.destination,
        force_load=args.force,
        **_get_csv_options(args),
    )
    _write_or_show(analysis.summarize_reports(reports).orderBy(CATEGORY))


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Incrementally load new articles from CSV deliveries into a clean corpus."""
    CleanCorpusStore(spark, args.store).merge(
        _read_csv_records(spark, args), args.origin
    )


def _revise(spark: SparkSession, args: Arguments) -> None:
    """Merge a Parquet table of revisions into a store initialised from the given articles."""
    corpus = RevisedCorpus(spark, args.store)
    corpus.load(read_parquet(spark, args.articles))
    corpus.merge(read_parquet(spark, args.revisions))


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Stream CSV files from a directory into a clean corpus, resuming from the last checkpoint."""
    corpus = StreamingCleanCorpus(spark, args.destination)
    records = stream_deliveries(spark, args.source, max_fields=args.max_fields)
    corpus.start(records, every=args.every).awaitTermination()


def _run(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in job on a data directory."""
    if args.destination:
        require_disjoint_paths(spark, args.data_dir, args.destination)
    options = {"model_dir": args.model_dir} if args.model_dir else {}
    _write_or_show(
        plans.discover_jobs()[args.job](spark, args.data_dir, **options),
        args.destination,
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfmark", description="Analyse labelled articles."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *arg_names: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__.replace("%", "%%"))
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name)
        return subparser

    ingest = add_command("ingest", _ingest, "source", "destination")
    ingest.add_argument("--force", action="store_true", help="replace a finished load")
    clean = add_command("clean", _clean, "source", "destination")
    clean.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    add_command("export", _export, "source", "destination")
    publish = add_command("publish", _publish, "source", "name")
    publish.add_argument(
        "--path", dest="destination", help="a folder instead of the warehouse"
    )

    sample = add_command("sample", _sample, "source", "destination")
    sample.add_argument(
        "--rows-per-category", type=int, default=sampling.ROWS_PER_CATEGORY
    )
    sample.add_argument("--seed", type=int, default=sampling.SEED)
    sample.add_argument("--format", choices=["parquet", "csv"], default="parquet")

    top = add_command("top-tokens", _top_tokens, "source")
    top.add_argument("--top", type=int, default=tokens.TOP_K)
    top.add_argument("--min-count", type=int, default=tokens.MIN_COUNT)
    top.add_argument("--language", default="english")
    top.add_argument(
        "--stop-words", nargs="*", help="use these instead of the default list"
    )
    top.add_argument("--extra-stop-words", nargs="*", default=[])
    top.add_argument("--category-column", default=CATEGORY)
    top.add_argument("--text-column", default=TEXT)
    top.add_argument("--output", dest="destination", help=_OUTPUT_HELP)

    train = add_command("train", _train, "source", "model")
    train.add_argument("--vocab-size", type=int, default=VOCAB_SIZE)
    train.add_argument("--label-column", dest="label", default=CATEGORY)
    add_command("categorize", _categorize, "model", "source", "destination")

    analyze = add_command("analyze", _analyze, "source", "destination")
    analyze.add_argument(
        "--force", action="store_true", help="load the CSV files again"
    )

    merge = add_command("merge", _merge, "source", "store")
    merge.add_argument(
        "--origin", default="dump", help="what to record as the articles' origin"
    )
    add_command("revise", _revise, "articles", "revisions", "store")
    watch = add_command("watch", _watch, "source", "destination")
    watch.add_argument(
        "--every", help='keep running at an interval such as "5 minutes"'
    )

    for command in (ingest, clean, analyze, merge, watch):
        command.add_argument(
            "--max-fields", type=int, default=MAX_FIELDS, help=_MAX_FIELDS_HELP
        )
    for command in (ingest, clean, analyze, merge):
        command.add_argument(
            "--by-position",
            dest="by_header",
            action="store_false",
            help=_BY_POSITION_HELP,
        )

    run = add_command("run", _run)
    run.add_argument(
        "job", choices=sorted(plans.discover_jobs()), metavar="job", help="%(choices)s"
    )
    run.add_argument("data_dir")
    run.add_argument(
        "--model-dir", help="where a job that registers or scores keeps the models"
    )
    run.add_argument("--output", dest="destination", help=_OUTPUT_HELP)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the Spark session configured by the launcher."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfmark").setLevel(logging.INFO)
    args.run(SparkSession.builder.appName("shelfmark").getOrCreate(), args)
