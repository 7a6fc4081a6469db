"""Read and write CSV with a header. Quoted fields may contain commas, newlines and doubled quotes.

Multi-line CSV is not splittable: record boundaries cannot be found mid-file, so each file is read
by a single task. Large corpora should be delivered as many files and converted to Parquet once.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from shelfmark.sources.storage import require_path, require_safe_overwrite

# Spark's parser preallocates this many fields per record and fails on records that exceed it.
MAX_FIELDS = 20_480

# Target input size per task. Each file counts as its size plus a small open cost.
_BYTES_PER_TASK = 32 * 2**20
_FILE_OPEN_COST_BYTES = 32 * 2**10

# The double quote is the only escape character. Backslashes and NULs are read literally.
READ_OPTIONS = {
    "header": True,
    "multiLine": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}

# Spark expects one line ending per file, but a delivery may mix LF and CRLF. With these options,
# records are split on LF and an empty CRLF line is skipped as a comment. See strip_trailing_cr().
MIXED_LINE_ENDING_OPTIONS = {
    **READ_OPTIONS,
    "lineSep": "\n",
    "comment": "\r",
    "recursiveFileLookup": True,
}

_WRITE_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def strip_trailing_cr(fields: Sequence[str]) -> list[Column]:
    """Return ``fields`` as columns, stripping a CRLF ending's CR from the last non-null field."""
    columns = []
    for position, name in enumerate(fields, start=1):
        is_last_field = "".join(
            f" AND {later_field} IS NULL" for later_field in fields[position:]
        )
        stripped_expr = f"nullif(left({name}, length({name}) - 1), '')"
        value_expr = (
            rf"if(endswith({name}, '\r'){is_last_field}, {stripped_expr}, {name})"
        )
        columns.append(expr(value_expr).alias(name))
    return columns


def coalesce_by_size(df: DataFrame) -> DataFrame:
    """Coalesce a CSV scan to a partition count based on its total input size.

    Spark assumes a 4 MB open cost per file, so every few small files produce a task and an output
    file. Coalesced partitions vary in size, so several are kept per core.
    """
    input_bytes = int(
        df._jdf.queryExecution().analyzed().collectLeaves().head().stats().sizeInBytes()
    )
    scan_cost_bytes = input_bytes + len(df._jdf.inputFiles()) * _FILE_OPEN_COST_BYTES
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(4 * cores, math.ceil(scan_cost_bytes / _BYTES_PER_TASK)))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    line_ending: str | None = None,
    max_fields: int = MAX_FIELDS,
) -> DataFrame:
    """Read a CSV file or folder. Empty fields become null and whitespace is preserved.

    If ``schema`` is omitted, column names come from the header and all columns are strings. If
    ``line_ending`` is omitted, it is detected from the first line of each file.
    """
    require_path(spark, path)
    return spark.read.csv(
        path, schema, lineSep=line_ending, maxColumns=max_fields, **READ_OPTIONS
    )


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV, overwriting any previous output, and return the data read back.

    All values round-trip unchanged, except that empty strings become null.
    """
    require_safe_overwrite(df.sparkSession, path)
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)
    return read_csv(
        df.sparkSession, path, df.schema, line_ending=_WRITE_OPTIONS["lineSep"]
    )
