"""Versioned storage and scoring for linear models persisted as two tables.

``model_classes`` holds each class's ``label``, name and ``intercept``. ``model_terms`` holds each
``token``, the ``std_dev`` its count is divided by, and its ``coefficients`` indexed by label. All
versions share these tables, keyed by ``model_id``. The highest id is the active version.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    flatten,
    lit,
    octet_length,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from shelfmark.columns import CATEGORY, CONTENT
from shelfmark.functions.text import tokenize
from shelfmark.models.classifier import TextClassifier
from shelfmark.operators.bounds import join_lookup
from shelfmark.operators.ranking import top_per_group
from shelfmark.sources.storage import count_paths
from shelfmark.sources.tables import read_table, table_path, write_table

log = logging.getLogger(__name__)

MODEL_ID = "model_id"

# The classes table determines the active version, so it is written last.
_TABLES = _TERMS, _CLASSES = "model_terms", "model_classes"

# Score classes in fixed-size blocks so the query plan does not grow with the number of classes.
_BLOCK = 16

# Sentinel token appended to each row so it joins to every block. It cannot collide with a real
# token, since those never contain whitespace.
_EVERY_BLOCK = " "


def get_latest_version(table: DataFrame) -> DataFrame:
    """Filter a model table to the rows with the highest ``model_id``."""
    return table.filter(col(MODEL_ID) == table.agg(F.max(MODEL_ID)).scalar())


def copy_models(spark: SparkSession, source_dir: str, target_dir: str) -> None:
    """Copy the model tables from ``source_dir`` unless ``target_dir`` already has them."""
    if not count_paths(spark, f"{table_path(target_dir, _CLASSES)}/*.parquet"):
        for name in _TABLES:
            write_table(
                read_table(spark, source_dir, name), table_path(target_dir, name)
            )


def add_model_version(
    spark: SparkSession, model_dir: str, model: TextClassifier
) -> int:
    """Append a classifier to the model tables in ``model_dir`` and return its ``model_id``.

    The new id exceeds every id in both tables, so orphaned terms from an interrupted run never
    become part of the new version.
    """
    tables = {name: read_table(spark, model_dir, name) for name in _TABLES}
    model_ids = tables[_TERMS].select(MODEL_ID).union(tables[_CLASSES].select(MODEL_ID))
    [[version]] = model_ids.agg(zeroifnull(F.max(MODEL_ID)) + 1).collect()
    for name, df in (
        (_TERMS, model.term_table(spark)),
        (_CLASSES, model.class_table(spark)),
    ):
        versioned = df.withColumn(MODEL_ID, lit(version).cast("bigint"))
        versioned.select(*tables[name].columns).write.parquet(
            table_path(model_dir, name), "append"
        )
    log.info("Stored model %d in %s", version, model_dir)
    return version


@dataclass(frozen=True)
class StoredModel:
    """The ``classes`` and ``terms`` of one model version. Neither is collected to the driver."""

    classes: DataFrame
    terms: DataFrame

    @classmethod
    def newest(cls, classes: DataFrame, terms: DataFrame) -> Self:
        """Return the latest model version.

        Missing coefficients and zero-variance terms do not contribute to its scores.
        """
        [[version]] = classes.agg(F.max(MODEL_ID)).collect()
        if version is None:
            raise ValueError("There is no stored model.")
        return cls(
            *(table.filter(col(MODEL_ID) == version) for table in (classes, terms))
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the latest model version from the tables in ``model_dir``."""
        return cls.newest(
            read_table(spark, model_dir, _CLASSES), read_table(spark, model_dir, _TERMS)
        )

    def _ranking(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return each row's classes as ``ranking``, sorted by descending score, then by label.

        Token weights are aggregated map-side, so only the per-row sums are shuffled.
        """
        blocks = self.classes.withColumn(
            "first", expr(f"label - pmod(label, {_BLOCK})")
        )
        classes_by_block = blocks.groupBy("first").agg(
            collect_list(struct("label", CATEGORY, "intercept")).alias("members")
        )
        block_starts = expr(
            f"explode(sequence(0, greatest(size(coefficients) - 1, 0), {_BLOCK}))"
        )
        block_coefs = F.slice("coefficients", col("first") + 1, _BLOCK)
        scaled_coefs = transform(block_coefs, lambda coef: try_divide(coef, "std_dev"))
        weights = (
            self.terms.withColumn("first", block_starts)
            .select("token", "first", scaled_coefs.alias("weights"))
            .union(blocks.select(lit(_EVERY_BLOCK), "first", array()))
        )
        has_content = octet_length(CONTENT) > 0
        tokens = array_append(coalesce(tokenize(CONTENT), array()), _EVERY_BLOCK)
        row_tokens = df.select(
            *keys, has_content.alias("has_content"), tokens.alias("tokens")
        )
        row_tokens = row_tokens.select(
            *keys, "has_content", explode_outer("tokens").alias("token")
        )
        sums_sql = ", ".join(
            f"zeroifnull(sum(get(weights, {offset})))" for offset in range(_BLOCK)
        )
        block_sums = (
            join_lookup(row_tokens, weights, ["token"])
            .groupBy(*keys, "has_content", "first")
            .agg(expr(f"array({sums_sql})").alias("sums"))
        )

        def score_class(class_info: Column) -> Column:
            score = (
                class_info["intercept"]
                + col("sums")[class_info["label"] - col("first")]
            )
            tiebreaker = -class_info["label"]
            return struct(
                score.alias("score"), tiebreaker.alias("tie"), class_info.alias("of")
            )

        ranking = sort_array(
            flatten(collect_list(transform("members", score_class))), asc=False
        )
        return (
            join_lookup(block_sums, classes_by_block, ["first"])
            .groupBy(*keys, "has_content")
            .agg(when(col("has_content"), ranking).alias("ranking"))
        )

    def score(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the ``prediction``, its class name and ``probability`` for each row's ``content``.

        ``keys`` must uniquely identify a row and are the only input columns retained. Ties resolve
        to the lowest label. Empty content yields nulls.
        """
        # Subtract the maximum score for a numerically stable softmax: each term stays in [0, 1].
        softmax_denominator = "aggregate(ranking, 0D, (sum, other) -> sum + exp(other.score - ranking[0].score))"
        return self._ranking(df, keys).selectExpr(
            *keys,
            "ranking[0].of.label AS prediction",
            f"ranking[0].of.{CATEGORY} AS predicted",
            f"1 / {softmax_denominator} AS probability",
        )

    def explain(self, df: DataFrame, keys: Sequence[str], top_k: int = 20) -> DataFrame:
        """Return each row's ``top_k`` tokens favouring the predicted class over the ``runner_up``.

        ``margin`` is the score difference between the two classes, and ``contribution`` is the
        amount a token's ``occurrences`` add to it. Only positive contributions are returned.
        ``df`` is read twice and should be persisted.
        """
        top_two = self._ranking(df, keys).filter(array_size("ranking") > 1)
        top_two = top_two.selectExpr(
            *keys, "get(ranking, 0) AS best", "get(ranking, 1) AS second"
        )
        token_counts = (
            df.select(*keys, explode(tokenize(CONTENT)).alias("token"))
            .groupBy(*keys, "token")
            .agg(count("*").alias("occurrences"))
        )
        best_coef, second_coef = (
            f"zeroifnull(get(coefficients, {c}.of.label))" for c in ("best", "second")
        )
        matched_tokens = join_lookup(token_counts, self.terms, ["token"])
        contributions = matched_tokens.join(top_two, list(keys)).selectExpr(
            *keys,
            f"best.of.{CATEGORY} AS predicted",
            f"second.of.{CATEGORY} AS runner_up",
            "best.score - second.score AS margin",
            "token",
            "occurrences",
            f"try_divide(occurrences * ({best_coef} - {second_coef}), std_dev) AS contribution",
        )
        order_by = [desc("contribution"), "token"]
        positive_contributions = contributions.filter("contribution > 0")
        top_tokens = top_per_group(
            positive_contributions, keys, order_by, top_k, "token_rank"
        )
        return top_tokens.select(
            *keys, "token_rank", *contributions.drop(*keys).columns
        )
