"""Tests for CSV I/O, delivery ingestion, the catalog, batch tables and shared storage."""

import csv
import io
import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfmark import plans
from shelfmark.sources import deliveries, storage
from shelfmark.sources.batch_tables import BatchTable, KeyedTable
from shelfmark.sources.catalog import publish_corpus
from shelfmark.sources.csv_files import read_csv, write_csv
from shelfmark.sources.named_csv import read_by_header
from shelfmark.sources.tables import write_table
from tests.comparing import assert_same_rows, rows_of
from tests.corpora import HEADER, to_arrow, write_tables

# Synthetic fragments that commonly break CSV parsing.
TEXT_FRAGMENTS = [
    "a",
    " ",
    "\t",
    "\n",
    '"',
    ",",
    "\\",
    "#",
    "'",
    "\0",
    "é",
    "🌍",
    "\ufeff",
    "NA",
    "null",
]


def generate_random_text(rng, fragments=TEXT_FRAGMENTS):
    return "".join(rng.choices(fragments, k=rng.randrange(4)))


def generate_random_csv(rng):
    """Generate CSV text with blank lines, mixed line endings and varying field counts."""
    buffer = io.StringIO(newline="")
    records = [
        [generate_random_text(rng) for _ in range(rng.randrange(8))] for _ in range(12)
    ]
    for record in [*[[]] * rng.randrange(2), HEADER.split(","), *records]:
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_ending = rng.choice(["\n", "\r\n"])
        csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerow(record)
    return buffer.getvalue().rstrip("\r\n") if rng.random() < 0.5 else buffer.getvalue()


@pytest.fixture(scope="module")
def scrap_files():
    rng = random.Random(3)
    return [
        (file_id, "dump.csv", generate_random_csv(rng)) for file_id in range(-2, 28)
    ]


def parse_csv_records(content):
    return [
        record for record in csv.reader(io.StringIO(content, newline="")) if record
    ][1:]


def write_input_file(input_dir, *lines):
    input_dir.mkdir(exist_ok=True)
    (input_dir / "dump_7.csv").write_text("\n".join([HEADER, *lines]))
    return str(input_dir)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rng = random.Random(2)
    fragments = [*TEXT_FRAGMENTS, "\r", "\r\n"]
    rows = [
        tuple(generate_random_text(rng, fragments) for _ in range(3))
        for _ in range(5_000)
    ]
    rows.append((None, None, None))
    df = spark.createDataFrame(rows, "a string, b string, c string")
    expected = [tuple(value or None for value in row) for row in rows]
    write_csv(df.limit(7), str(tmp_path / "out"))
    assert_same_rows(write_csv(df, str(tmp_path / "out")), expected)
    result = read_by_header(spark, str(tmp_path / "out"), df.columns)
    assert_same_rows(result.records.drop("file"), expected)


def test_read_csv_uses_header_names_and_string_types(spark, tmp_path):
    df = read_csv(
        spark, write_input_file(tmp_path / "in", '1,NA,"two\nlines","say ""hi""",')
    )
    assert df.dtypes == [(name or "_c0", "string") for name in HEADER.split(",")]
    assert rows_of(df) == [("1", "NA", "two\nlines", 'say "hi"', None)]


def test_delivery_parsing_matches_csv_module(spark, tmp_path, scrap_files):
    files_df = spark.createDataFrame(to_arrow("dump_files", scrap_files))
    input_dir = deliveries.unpack_deliveries(files_df, str(tmp_path / "in"))
    expected = [
        (file_id, *[value or None for value in [*record, "", "", "", ""][:5]])
        for file_id, _, content in scrap_files
        for record in parse_csv_records(content)
    ]
    assert_same_rows(deliveries.read_deliveries(spark, input_dir), expected)
    by_header_df = read_by_header(spark, input_dir).records.drop("file")
    assert_same_rows(by_header_df, [record[2:] for record in expected])


def test_unpacking_limits_directory_count_and_preserves_file_ids(spark, tmp_path):
    rng = random.Random(4)
    file_ids = [rng.randrange(-(2**63), 2**63) for _ in range(400)]
    rows = [
        (n, "dump.csv", f"{HEADER}\n0,{n},s,d,c") for n in [*file_ids, *file_ids[:5]]
    ]
    files_df = spark.createDataFrame(to_arrow("dump_files", rows))
    input_dir = deliveries.unpack_deliveries(files_df, str(tmp_path / "in"))
    part_files = list(Path(input_dir).rglob("part-*.txt"))
    assert sorted(file.read_text() for file in part_files) == sorted(
        f"{row[2]}\n" for row in rows
    )
    assert (
        len({file.parent for file in part_files})
        <= spark.sparkContext.defaultParallelism
    )

    write_input_file(tmp_path / "in", "0,7,s,d,c")
    expected = [(n, str(n)) for n in [*file_ids, *file_ids[:5], 7]]
    for by_header in (False, True):
        destination = str(tmp_path / f"raw-{by_header}")
        raw_df = deliveries.ingest_deliveries(
            spark, input_dir, destination, by_header=by_header
        )
        assert_same_rows(raw_df.select("file_id", "title"), expected)


def test_unpacking_raises_on_missing_output_files(
    spark, tmp_path, monkeypatch, scrap_files
):
    # Simulate executors writing to their local disks instead of shared storage.
    monkeypatch.setattr(deliveries, "spread", lambda df: df.limit(1))
    files_df = spark.createDataFrame(to_arrow("dump_files", scrap_files))
    with pytest.raises(OSError, match="30 deliveries"):
        deliveries.unpack_deliveries(files_df, str(tmp_path / "in"))


@pytest.mark.parametrize(
    "job", ["ingest_dump_once", "stream_dump_ingest", "clean_csv_by_header"]
)
def test_loads_record_with_thousands_of_extra_fields(spark, tmp_path, job):
    content = f"{HEADER}\n1,wide,s,d,c{',x' * 21_000}\n2,plain,s,d,c"
    input_dir = write_tables(
        tmp_path, dump_files=[(1, "dump.csv", content)], articles=[]
    )
    assert rows_of(plans.discover_jobs()[job](spark, input_dir).select("title")) == [
        ("plain",),
        ("wide",),
    ]


def test_each_file_is_parsed_using_its_own_header(spark, tmp_path, caplog):
    files = {
        "indexed.csv": f"{HEADER}\r\n7,t1,s,d,c\r\n",
        "turned around.csv": '\ufeffCATEGORIA,"Documents",title,summary\nc,d,t2,"s\r"\nc,d\n',
        "lacking.csv": "title,categoria\nt3,c\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    records_df, rejected_df = read_by_header(spark, str(tmp_path))
    expected = [("t1", "s", "d", "c"), ("t2", "s\r", "d", "c"), (None, None, "d", "c")]
    assert_same_rows(records_df.drop("file"), expected)
    assert [row.lacks for row in rejected_df.collect()] == [["summary", "documents"]]
    assert "lacking.csv, whose header lacks summary, documents" in caplog.text


def test_validation_counts_match_csv_module(spark, scrap_files):
    def compute_expected_counts(records):
        return (
            len(records),
            sum(len(record) < 5 for record in records),
            sum(len(record) > 5 for record in records),
            sum(len(record) >= 5 and all(record[1:5]) for record in records),
        )

    files_df = spark.createDataFrame(to_arrow("dump_files", scrap_files))
    expected = [
        (file_id, True, *compute_expected_counts(parse_csv_records(text)))
        for file_id, _, text in scrap_files
    ]
    assert_same_rows(deliveries.validate_deliveries(files_df), expected)


def test_validation_handles_large_quoted_field(spark):
    content = f'{HEADER}\n1,t,s,"' + 'x,""\n' * 400_000 + '",c'
    files_df = spark.createDataFrame(to_arrow("dump_files", [(1, "dump.csv", content)]))
    assert rows_of(deliveries.validate_deliveries(files_df)) == [(1, True, 1, 0, 0, 1)]


def test_ingestion_compacts_small_files(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    (tmp_path / "in").mkdir()
    for n in range(12 * cores):
        (tmp_path / "in" / f"dump_{n}.csv").write_text(f"{HEADER}\n0,t{n},s,d,c")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    raw_df = deliveries.ingest_deliveries(
        session, f"{tmp_path}/in/*.csv", str(tmp_path / "raw")
    )
    assert_same_rows(
        raw_df.select("file_id", "title"), [(n, f"t{n}") for n in range(12 * cores)]
    )
    assert len(raw_df.inputFiles()) <= 4 * cores


def test_completed_ingestion_is_reused_unless_forced(spark, tmp_path):
    source = write_input_file(tmp_path / "in", "1,old,s,d,c")
    destination = str(tmp_path / "raw")
    initial_rows = [(7, "1", "old", "s", "d", "c")]
    assert (
        rows_of(deliveries.ingest_deliveries(spark, source, destination))
        == initial_rows
    )

    write_input_file(tmp_path / "in", "1,new,s,d,c")
    assert (
        rows_of(deliveries.ingest_deliveries(spark, source, destination))
        == initial_rows
    )
    assert (
        rows_of(deliveries.ingest_deliveries(spark, "nowhere://gone", destination))
        == initial_rows
    )
    reloaded_df = deliveries.ingest_deliveries(spark, source, destination, force=True)
    assert rows_of(reloaded_df) == [(7, "1", "new", "s", "d", "c")]


def test_forced_ingestion_from_missing_source_preserves_table(spark, tmp_path):
    destination = str(tmp_path / "raw")
    deliveries.ingest_deliveries(
        spark, write_input_file(tmp_path / "in", "1,t,s,d,c"), destination
    )
    with pytest.raises(FileNotFoundError):
        deliveries.ingest_deliveries(
            spark, str(tmp_path / "missing"), destination, force=True
        )
    assert spark.read.parquet(destination).count() == 1


def test_interrupted_ingestion_is_rerun(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    # Simulate a truncated file left by an interrupted write.
    (tmp_path / "raw" / "part-0.parquet").write_text("PAR1")
    source = write_input_file(tmp_path / "in", "1,t,s,d,c")
    assert (
        deliveries.ingest_deliveries(spark, source, str(tmp_path / "raw")).count() == 1
    )


@pytest.mark.parametrize("write", [write_csv, write_table])
@pytest.mark.parametrize("target", [".", "notes.txt"])
def test_writers_do_not_overwrite_non_spark_files(spark, tmp_path, write, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_ingestion_rejects_overlapping_source_and_destination(spark, tmp_path):
    source = write_input_file(tmp_path / "in", "1,t,s,d,c")
    storage.require_disjoint_paths(spark, source, f"{source}-landed")
    for destination in (source, str(tmp_path), f"file:{source}/landed"):
        with pytest.raises(ValueError, match="overlaps"):
            deliveries.ingest_deliveries(spark, source, destination)


def test_publish_corpus_is_idempotent(spark, articles):
    rows = [("t", None, "", "c")] * 2
    publish_corpus(articles(*rows), "published")
    publish_corpus(articles(*rows).drop("row_id"), "published")
    assert rows_of(spark.sql("SELECT * FROM published")) == rows


def test_uncommitted_batch_is_ignored_and_overwritten(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    assert table.read().count() == 0
    table.append(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.append(
            spark.range(4).selectExpr("if(id < 3, id, raise_error('stopped')) AS id")
        )
    assert table.batches() == [0]
    assert table.append(spark.range(5, 6)) == 1
    assert rows_of(table.read()) == [(0, 0), (1, 0), (5, 1)]


def test_keyed_table_keeps_latest_row_across_compactions(spark, tmp_path):
    schema = "key string, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], fold_every=2)
    expected = {}
    updates = [{"a": 1, "b": 1}, {"a": 2}, {"b": None, "c": 3}, {}, {"a": 5}]
    for batch_id in (0, 1, 1, 2, 3, 4):
        table.write(
            spark.createDataFrame(list(updates[batch_id].items()), schema), batch_id
        )
        expected |= updates[batch_id]
        assert_same_rows(table.read(), expected.items())
    assert not any("batch=0" in file for file in table.read().inputFiles())


def make_stub_session(master, conf):
    """Create a stub SparkSession, since a process can have only one real master."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_paths_are_unique_and_under_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    path = storage.new_shared_path(session, "job")
    assert path.startswith("hdfs:///shared/job-")
    assert path != storage.new_shared_path(session, "job")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(make_stub_session(master, {}))


def test_local_mode_reuses_one_temp_dir():
    session = make_stub_session("local[2]", {})
    assert storage.shared_folder(session) == storage.shared_folder(session)
    assert Path(storage.shared_folder(session)).is_dir()
