"""Stop word lists and stop word removal for token tables and token arrays."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    lower,
    posexplode,
    sort_array,
    struct,
)

from shelfmark.columns import ID
from shelfmark.operators.bounds import fits_broadcast, join_lookup

# Either a DataFrame with a ``word`` column or a sequence of strings. Case-insensitive.
StopWords = DataFrame | Sequence[str]

# Excluded from word clouds in addition to the language's stop words: spelled-out numbers,
# words common to every subject, and fragments of punctuation and URLs.
PROFILE_ADDITIONS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
    "ten",
    "eleven",
    "twelve",
    "thirteen",
    "fourteen",
    "fifteen",
    "sixteen",
    "seventeen",
    "eighteen",
    "nineteen",
    "twenty",
    "new",
    "also",
    "first",
    "second",
    "later",
    "’s",
    "“",
    "”",
    "—",
    "http",
    "https",
    "",
)


def language_stop_words(language: str = "english") -> list[str]:
    """Load Spark's default stop words by full language name. Requires an active session."""
    return StopWordsRemover.loadDefaultStopWords(language)


def profile_stop_words(
    language: str = "english", *, extra: Iterable[str] = ()
) -> list[str]:
    """Return word cloud stop words: the language defaults, ``PROFILE_ADDITIONS`` and ``extra``."""
    return list(
        dict.fromkeys([*language_stop_words(language), *PROFILE_ADDITIONS, *extra])
    )


def build_stop_word_table(
    spark: SparkSession, stop_words: StopWords, *scope: str
) -> DataFrame:
    """Convert stop words to a DataFrame of lowercase ``token`` values and any ``scope`` columns."""
    if not isinstance(stop_words, DataFrame):
        stop_words = spark.createDataFrame(
            pa.table({"word": pa.array(stop_words, pa.string())})
        )
    return stop_words.select(*scope, lower("word").alias("token"))


def remove_stop_words(
    tokens: DataFrame, stop_words: StopWords, *scope: str
) -> DataFrame:
    """Drop rows whose ``token`` is a stop word, using any ``scope`` columns as extra join keys.

    Call this on aggregated token counts, which have no hot keys. Spark pushes the join below the
    aggregation automatically when the list is small enough to broadcast.
    """
    stop_words_df = build_stop_word_table(tokens.sparkSession, stop_words, *scope)
    return tokens.join(stop_words_df, [*scope, "token"], "left_anti").select(
        *tokens.columns
    )


def filter_token_arrays(
    df: DataFrame,
    stop_words: StopWords,
    input_col: str,
    output_col: str,
    *,
    id_col: str = ID
) -> DataFrame:
    """Add ``output_col``: the lowercase tokens of ``input_col``, in order, without stop words.

    A list small enough to broadcast is applied directly to each row. A larger one is anti-joined
    with the exploded tokens, which are then regrouped by the unique ``id_col``.
    """
    stop_words_df = (
        build_stop_word_table(df.sparkSession, stop_words).dropna().distinct()
    )
    if fits_broadcast(stop_words_df):
        stop_word_list = [row.token for row in stop_words_df.collect()]
        remover = StopWordsRemover(
            inputCol=input_col, outputCol=output_col, caseSensitive=True
        )
        return remover.setStopWords(stop_word_list).transform(df)
    tokens = df.select(id_col, posexplode(input_col).alias("position", "token"))
    ordered_tokens = sort_array(collect_list(struct("position", "token")))["token"]
    grouped_tokens = join_lookup(tokens, stop_words_df, ["token"], "left_anti").groupBy(
        id_col
    )
    filtered = df.join(
        grouped_tokens.agg(ordered_tokens.alias(output_col)), id_col, "left"
    )
    return filtered.withColumn(output_col, coalesce(output_col, array()))
