"""Small test datasets. All text, including the malformed text, is synthetic."""

import random
import re
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfmark.sources.tables import SCHEMAS

HEADER = ",title,summary,documents,categoria"

THEMES = {
    "medicine": [
        "ward nurse dose fever clinic".split(),
        "bone spine joint cast splint".split(),
    ],
    "research": [
        "trial sample cohort method lab".split(),
        "grant paper cite peer thesis".split(),
    ],
    "pets": [
        "cat kitten purr whisker litter".split(),
        "dog leash bark kennel puppy".split(),
    ],
}

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after a fixed UTC midnight."""
    return datetime(2025, 3, 3, tzinfo=UTC) + timedelta(hours=hours)


def to_arrow(table_name: str, rows: list[tuple]) -> pa.Table:
    """Convert rows to an Arrow table using the schema of ``table_name``."""
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, _TYPES[data_type]) for column, data_type in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write one Parquet file per table to ``data_dir`` and return the directory path."""
    for table_name, rows in tables.items():
        pq.write_table(to_arrow(table_name, rows), data_dir / f"{table_name}.parquet")
    return str(data_dir)


def add_file(data_dir: Path, table_name: str, rows: list[tuple]) -> None:
    """Append rows to a table in ``data_dir`` as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def reference_normalize(text: str) -> str:
    """Pure-Python reference implementation of the corpus text normalisation."""
    return re.sub(r"[^A-Za-z0-9 \t\n\x0b\f\r]", "", re.sub("<[^>]+>", "", text)).lower()


def make_themed_articles(per_theme: int = 40) -> list[tuple]:
    """Generate articles in three categories of two themes each. The title identifies the theme."""
    rng = random.Random(7)
    common_words = "the of and town year river people".split()
    rows = []
    for category, themes in THEMES.items():
        for theme in themes:
            for _ in range(per_theme):
                summary = " ".join(rng.choices(theme, k=3)).capitalize()
                text = " ".join(
                    rng.choices(theme, k=20) + rng.choices(common_words, k=8)
                )
                rows.append((1_000 + len(rows), theme[0], summary, text, category))
    return rows


def _edge_case_articles() -> list[tuple]:
    base_article = (
        "Hub",
        "The hub, again",
        "<p>The Hub of the  river</p> river town town",
    )
    rows = [
        *[(*base_article, "medicine")] * 12,
        (*base_article, "pets"),
        (*base_article, "Medicine"),
        ("Hub", "The hub, again", "the hub of the  RIVER river town town!", "medicine"),
        (
            "Hub",
            "The hub, again",
            "<b>the hub</b> of the  river river town town",
            "medicine",
        ),
        ("ab", "c", "shifted fields", "pets"),
        ("a", "bc", "shifted fields", "pets"),
        (None, "no title", "text", "pets"),
        (None, "no title", "text", "pets"),
        ("", "no title", "text", "pets"),
        ("no summary", None, "text", "only incomplete"),
        ("no text", "summary", None, "pets"),
        ("no category", "summary", "text", None),
        (None, None, None, None),
        ("", "", "", ""),
        ("NA", "null", "!!! ???", "sports "),
        (" padded ", " lead and trail ", " \t\n\x0b\f\r", "sports "),
        ("Emptied", "Ж É Ж é", "<br/>林石渡🌍", "🌍"),
        ("Wide", "ｗ ｗ", "Caffè naïve a\xa0b a b K1 don't don't dont", "ｗ"),
        (
            'Say "hi"',
            'a "b",\nc\\',
            "1 < 2 and 3 > 2 <> <a\nhref=x>b &amp; x < y\r\nz",
            "research",
        ),
        ("Long", "The city, city city,", "ward nurse cat " * 3_000, "research"),
        ("Stops", "The of", "the of and one two", "research"),
        ("Tie", "b a", "beta alpha beta alpha 1927 1927", "research"),
        ("Tie too", "b a", "beta alpha beta alpha 1928 1928", "research"),
    ]
    ids = [-5, 2**40, *range(len(rows) - 2)]
    return [(row_id, *row) for row_id, row in zip(ids, rows, strict=True)]


def _edge_case_deliveries() -> list[tuple]:
    base_csv = (
        f'{HEADER}\n1,Hub,"The hub, again",<p>The Hub of the  river</p> river town town,medicine\n'
        '2,"Say ""so""","two\nlines","back\\slash\\", pets \n\n'
        "3,short\n4,a,b,c,d,extra,more\n"
        '5,NA,null,"",pets\n,,,,\n \n#6,Hash,s,TEXT!,pets\n7,Hash,s,text,pets'
    )
    contents = [
        base_csv,
        base_csv,
        "",
        "<Error>Download failed</Error>",
        f"{HEADER}\r\n",
        f'{HEADER}\r\n8,Crlf,s,"x\ny",pets\r\n\r\n9,Crlf,s,t,"pets"\r\n10,cut,\r\n11,a,b,c,\r\n',
        f"\r\n\n{HEADER}\n12,Mixed,s,t,pets\r\n13,Mixed,s,u,pets\n",
        ',"title","summary","documents","categoria"\n"14","""","s",",","pets"\n""\n',
        "id,name,summary,documents,categoria\n15,Other header,s,t,pets\n",
        f"{HEADER},more\n16,Long header,s,t,pets\n",
    ]
    ids = [-3, 2**35, *range(len(contents) - 2)]
    return [
        (file_id, "dump.csv", text) for file_id, text in zip(ids, contents, strict=True)
    ]


def _edge_case_revisions() -> list[tuple]:
    def edit(
        revision_id: int,
        row_id: int,
        hours: float,
        text: str | None,
        category: str | None,
    ):
        return (
            revision_id,
            row_id,
            at(hours),
            False,
            "Edited",
            "summary",
            text,
            category,
        )

    def delete(revision_id: int, row_id: int, hours: float):
        return (revision_id, row_id, at(hours), True, None, None, None, None)

    return [
        edit(1, 0, 9, "one copy of many is edited", "pets"),
        delete(2, 10, 9),
        edit(3, 11, 5, "tie tie loses", "pets"),
        edit(4, 12, 1, "moved away", "pets"),
        delete(5, 13, 1),
        edit(6, 500, 1, "brand new article", "pets"),
        edit(7, 501, 1, "brand new article", "pets"),
        delete(8, 502, 1),
        edit(1, 0, 9, "one copy of many is edited", "pets"),
        edit(20, 0, 2, "late and older", "research"),
        edit(21, 10, 2, "late and older than a deletion", "research"),
        edit(22, 11, 5, "tie tie wins", "research"),
        edit(23, 12, 2, "moved back", "medicine"),
        edit(24, 13, 2, "restored", "pets"),
        edit(25, 14, 2, None, None),
        delete(26, 500, 2),
        (27, 503, at(3), False, "a", "bc", "shifted fields", "pets"),
    ]


def _edge_case_prediction_log() -> list[tuple]:
    rows = [
        *[(1, 0, 0, 0, at(1))] * 5,
        (1, 0, 0, 1, at(23.99)),
        (1, 1, 1, 0, at(24)),
        (1, 20, 1, 1, None),
        (1, 23, 0, 4, at(-600_000.5)),
        (1, 26, -1, 0, at(2)),
        (1, 999, 0, None, at(2)),
        (2, 0, 2, 2, at(3)),
        (2, 1, 0, 1, at(3)),
        (2, 1, None, 1, at(3)),
        (2, 29, 1, 1, at(50)),
        (7, 777, 0, 0, at(4)),
        (8, 0, None, None, at(4)),
    ]
    return [(prediction_id, *row) for prediction_id, row in enumerate(rows)]


def edge_case_tables() -> dict[str, list[tuple]]:
    """Return all tables with nulls, blanks, duplicates, ties, markup, Unicode and late data."""
    new_article = (1, at(1), "Ward", "The ward,", "<p>Nurse</p>  nurse ward")
    stop_lists = {
        "english": ["the", "The", "of", "and", "don't", "a"],
        "profile": ["one", "two", "", "one"],
        "custom": ["RIVER", "city"],
        "french": ["été"],
        "german": ["ÜBER"],
    }
    return {
        "articles": _edge_case_articles(),
        "dump_files": _edge_case_deliveries(),
        "article_revisions": _edge_case_revisions(),
        "prediction_log": _edge_case_prediction_log(),
        "new_articles": [
            new_article,
            (2, None, None, None, None),
            (3, at(2), "Blank", "", ""),
            (4, at(3), "No text", "Cat cat", None),
            (5, at(4), "Emptied", None, "!!!"),
            (6, at(5), "Unknown", "zzz", "the yyy yyy"),
            (7, at(6), "Long", None, "cat kitten " * 20_000),
            new_article,
        ],
        "model_classes": [
            (1, 0, "pets", 0.1),
            (1, 1, "medicine", -0.1),
            (3, 2, "research", 0.25),
            (3, 0, "medicine", -0.5),
            (3, 1, "pets", 0.25),
        ],
        "model_terms": [
            (1, "cat", 1.0, [1.0, -1.0]),
            (2, "nowhere", 1.0, []),
            (3, "", 2.0, [0.125, 0.0, 0.0]),
            (3, "the", 1.0, [0.5, 0.0, -0.5]),
            (3, "cat", 0.5, [-1.0, 2.0, -1.0]),
            (3, "nurse", 0.5, [2.0, -1.0, -1.0]),
            (3, "ward,", 1.0, [1.0]),
            (3, "river", 0.25, [None, 1.0, 0.0, 9.0]),
            (3, "town", 0.0, [5.0, 5.0, -5.0]),
            (3, "unused", 1.0, [None, None, None]),
        ],
        "stop_words": [
            (name, word) for name, words in stop_lists.items() for word in words
        ],
        "watch_terms": [
            ("place", "River"),
            ("place", "river"),
            ("place", "Town"),
            ("monument", "town"),
            ("ritual", None),
            ("ritual", ""),
            ("ritual", "river town"),
        ],
        "documents": [
            (1, "Été été the the one one l'eau l'eau", "fr"),
            (2, "Über über été été\x0bÉté", "de"),
            (3, "The the end. End.", "en"),
            (4, "The the end. End.", "en"),
            (5, "the the", "EN"),
            (6, None, "en"),
            (7, "word word", None),
        ],
        "pages": [
            (1, None),
            (2, ""),
            (3, "<script>var t=1;</script>Hi &amp; <a\nhref=x>É</a>"),
            (4, "<> <<b>> a < b"),
        ],
    }
