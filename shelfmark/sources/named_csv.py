"""Read article CSV files, mapping columns by each file's own header.

Spark would apply one file's header to the whole directory. Instead, all files are read by position,
and each record's fields are then selected using the column positions in its file's header.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_position,
    bool_or,
    btrim,
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from shelfmark.columns import ARTICLE_FIELDS
from shelfmark.operators.bounds import join_lookup
from shelfmark.sources.csv_files import (
    MAX_FIELDS,
    MIXED_LINE_ENDING_OPTIONS,
    strip_trailing_cr,
)
from shelfmark.sources.storage import materialize, require_path

log = logging.getLogger(__name__)

_HEADER_FIELD_PATTERN = r'((?:"[^"]*+")++|[^,]*+),'


class CsvReadResult(NamedTuple):
    """Parsed ``records`` with their ``file``, and ``refused`` files with their missing columns."""

    records: DataFrame
    refused: DataFrame


def _read_header_layouts(
    spark: SparkSession, source: str, fields: Sequence[str]
) -> DataFrame:
    """Return each file's field positions, missing fields and whether to preserve trailing CRs."""
    lines_df = spark.read.text(source, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "place"
        ),
        col("value").alias("line"),
    )
    headers_df = lines_df.groupBy("file").agg(
        min_by("line", when(~col("line").isin("", "\r"), col("place"))).alias("header"),
        bool_or(col("line").contains('\r"')).alias("quotes_returns"),
    )
    header = coalesce("header", lit(""))
    normalized_header = lower(concat(btrim(header, lit("\r\ufeff")), lit(",")))
    column_names = transform(
        regexp_extract_all(normalized_header, lit(_HEADER_FIELD_PATTERN)),
        lambda name: btrim(name, lit('"')),
    )
    required_fields = lit(list(fields))
    return headers_df.withColumn("names", column_names).select(
        "file",
        transform(
            required_fields, lambda name: array_position("names", name) - 1
        ).alias("positions"),
        array_except(required_fields, "names").alias("lacks"),
        # After parsing, a value's own trailing CR is indistinguishable from one left by a CRLF.
        (col("quotes_returns") & ~header.endswith("\r")).alias("keeps_returns"),
    )


def read_by_header(
    spark: SparkSession,
    source: str,
    fields: Sequence[str] = ARTICLE_FIELDS,
    *,
    max_fields: int = MAX_FIELDS,
) -> CsvReadResult:
    """Read the lowercase ``fields`` from a CSV file or directory, ignoring header order and case.

    Other columns, such as an index, are ignored. Empty and missing values are null. Files whose
    header is missing a required field are skipped with a warning. ``max_fields`` must cover the
    widest record.
    """
    require_path(spark, source)
    layouts_df = materialize(_read_header_layouts(spark, source, fields))
    rejected_df = layouts_df.filter(size("lacks") > 0).select("file", "lacks")
    for file_path, missing_cols in rejected_df.toLocalIterator():
        log.warning(
            "Refusing %s, whose header lacks %s", file_path, ", ".join(missing_cols)
        )

    valid_layouts_df = layouts_df.filter(size("lacks") == 0).drop("lacks")
    [[max_position]] = valid_layouts_df.agg(F.max(array_max("positions"))).collect()
    positional_cols = [
        f"field{position}" for position in range((max_position or 0) + 1)
    ]
    reader = spark.read.schema(", ".join(f"{name} string" for name in positional_cols))
    raw_df = reader.options(**MIXED_LINE_ENDING_OPTIONS, maxColumns=max_fields).csv(
        source
    )
    with_path_df = raw_df.select(
        col("_metadata.file_path").alias("file"), *positional_cols
    )
    trimmed = array(*strip_trailing_cr(positional_cols))
    values = when(col("keeps_returns"), array(*positional_cols)).otherwise(trimmed)
    output_cols = [
        expr(f"values[int(positions[{i}])]").alias(name)
        for i, name in enumerate(fields)
    ]
    records_df = join_lookup(with_path_df, valid_layouts_df, ["file"]).withColumn(
        "values", values
    )
    return CsvReadResult(records_df.select("file", *output_cols), rejected_df)
