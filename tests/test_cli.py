"""End-to-end tests that chain CLI commands into typical workflows."""

import pytest

from shelfmark.cli import main
from shelfmark.stores.clean_corpus import CleanCorpusStore
from shelfmark.stores.revised_corpus import RevisedCorpus
from shelfmark.streaming.corpus import StreamingCleanCorpus
from tests.corpora import HEADER, make_themed_articles


def run(*args):
    main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def work(spark, tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("commands")
    lines = [",".join(map(str, row)) for row in make_themed_articles()]
    (work_dir / "in").mkdir()
    for filename in ("first.csv", "resent.csv"):
        (work_dir / "in" / filename).write_text("\n".join([HEADER, *lines]))
    run("ingest", work_dir / "in", work_dir / "raw")
    return work_dir


def test_clean_and_profile(spark, work):
    run("clean", work / "raw", work / "clean")
    run("top-tokens", work / "clean", "--top", 2, "--output", work / "top")
    assert spark.read.parquet(str(work / "clean")).count() == 240
    assert [
        len(row.freqs) for row in spark.read.parquet(str(work / "top")).collect()
    ] == [2] * 3


def test_export_sample_and_publish(spark, work):
    run("export", work / "raw", work / "csv")
    run(
        "sample",
        work / "csv",
        work / "sample",
        "--format",
        "csv",
        "--rows-per-category",
        5,
    )
    run("publish", work / "raw", "from_command")
    assert spark.read.csv(str(work / "sample"), header=True).count() == 15
    assert spark.table("from_command").columns == [
        "title",
        "summary",
        "documents",
        "categoria",
    ]


def test_sample_output_can_be_cleaned_and_analysed(spark, work, tmp_path):
    run("sample", work / "raw", tmp_path / "sample", "--rows-per-category", 20)
    run("clean", tmp_path / "sample", tmp_path / "clean", "--format", "csv")
    run("analyze", tmp_path / "sample", tmp_path / "analysis")
    for table in ("clean", "analysis/reports/category_counts"):
        categories = {
            row.categoria for row in spark.read.parquet(str(tmp_path / table)).collect()
        }
        assert categories == {"medicine", "pets", "research"}


def test_train_and_categorize(spark, work, capsys):
    run("train", work / "raw", work / "model", "--vocab-size", 30)
    assert "weighted_precision" in capsys.readouterr().out
    with pytest.raises(FileExistsError):
        run("train", work / "raw", work / "model")
    run("categorize", work / "model", work / "raw", work / "named")
    assert (
        spark.read.parquet(str(work / "named")).filter("predicted = categoria").count()
        == 480
    )


def test_analyze(work, capsys):
    run("analyze", work / "in", work / "analysis")
    assert "medicine" in capsys.readouterr().out


def test_merge_and_watch_are_idempotent(spark, work):
    for _ in range(2):
        run("merge", work / "in", work / "store")
        run("watch", work / "in", work / "live")
    assert CleanCorpusStore(spark, str(work / "store")).read().count() == 240
    assert StreamingCleanCorpus(spark, str(work / "live")).read().count() == 240


def test_revise(spark, odd_dir, tmp_path):
    run(
        "revise",
        f"{odd_dir}/articles.parquet",
        f"{odd_dir}/article_revisions.parquet",
        tmp_path,
    )
    assert (
        RevisedCorpus(spark, str(tmp_path)).read().filter("row_id = 501").count() == 1
    )


def test_run_job_by_name(spark, odd_dir, capsys):
    run("run", "category_counts", odd_dir)
    assert "under_half" in capsys.readouterr().out


def test_help_lists_commands(capsys):
    with pytest.raises(SystemExit):
        run("--help")
    assert "top-tokens" in capsys.readouterr().out
