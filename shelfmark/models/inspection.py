"""Feature importance and vocabulary coverage for linear models.

The ``classes`` and ``terms`` tables follow the schemas in :mod:`shelfmark.models.stored`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    isnull,
    lit,
    min_by,
    negative,
    posexplode,
    struct,
    try_divide,
    zeroifnull,
)

from shelfmark.columns import CATEGORY, CONTENT
from shelfmark.functions.numbers import mean_absolute
from shelfmark.functions.text import tokenize, words
from shelfmark.models.stored import MODEL_ID
from shelfmark.operators.bounds import join_lookup
from shelfmark.operators.ranking import top_overall, top_per_group
from shelfmark.operators.stop_words import (
    StopWords,
    build_stop_word_table,
    remove_stop_words,
)
from shelfmark.operators.tokens import explode_tokens
from shelfmark.sources.storage import materialize

TOP_K = 20


def influential_tokens(
    terms: DataFrame, group_cols: Sequence[str] = (), *, top_k: int = TOP_K
) -> DataFrame:
    """Return the ``top_k`` tokens by ``weight``, their mean absolute coefficient across classes."""
    weighted = terms.select(
        *group_cols, "token", mean_absolute("coefficients").alias("weight")
    )
    ranked = top_per_group(
        weighted, group_cols, [desc("weight"), "token"], top_k, "token_rank"
    )
    return ranked.filter("weight IS NOT NULL").select(
        *group_cols, "token_rank", "token", "weight"
    )


def get_top_positive_tokens(
    classes: DataFrame, terms: DataFrame, *, top_k: int = TOP_K
) -> DataFrame:
    """Return the ``top_k`` tokens with the largest positive coefficients per model and class."""
    coefficients = terms.select(
        MODEL_ID, "token", posexplode("coefficients").alias("label", "coefficient")
    ).filter("coefficient > 0")
    class_keys = [MODEL_ID, "label"]
    order_by = [desc("coefficient"), "token"]
    ranked = top_per_group(coefficients, class_keys, order_by, top_k, "token_rank")
    return ranked.join(classes, class_keys).select(
        *class_keys, CATEGORY, "token_rank", "token", "coefficient"
    )


def find_dominant_categories(
    terms: DataFrame, examples: DataFrame, *, top_k: int = TOP_K
) -> DataFrame:
    """Find the category in which each of a single model's top tokens occurs most often."""
    top_tokens = materialize(influential_tokens(terms, top_k=top_k))
    token_counts = (
        explode_tokens(examples, CATEGORY, text_col=CONTENT, split=tokenize)
        .join(
            broadcast(top_tokens), "token", "left_semi"
        )  # Broadcasts at most top_k rows.
        .groupBy("token", CATEGORY)
        .agg(count("*").alias("uses"))
    )
    dominant_categories = token_counts.groupBy("token").agg(
        F.sum("uses").alias("occurrences"),
        min_by(CATEGORY, struct(negative("uses"), CATEGORY)).alias("main_category"),
        expr("max(uses) / sum(uses)").alias("main_share"),
    )
    return top_tokens.join(dominant_categories, "token", "left").select(
        "token_rank",
        "token",
        zeroifnull("occurrences").alias("occurrences"),
        "main_category",
        "main_share",
    )


def vocabulary_coverage(
    submissions: DataFrame, terms: DataFrame, stop_words: StopWords
) -> DataFrame:
    """For each model, count in-vocabulary content tokens and the submissions that have none.

    ``submissions`` has one row per ``submission_id``. Stop words and empty tokens are excluded.
    """
    stop_word_table = build_stop_word_table(
        submissions.sparkSession, stop_words
    ).withColumn("is_stop", lit(True))
    token_lookup = (
        terms.select("token", MODEL_ID)
        .unionByName(stop_word_table, allowMissingColumns=True)
        .groupBy("token")
        .agg(collect_set(MODEL_ID).alias("models"), bool_or("is_stop").alias("is_stop"))
    )
    tokens = submissions.select(
        "submission_id", explode_outer(words(CONTENT)).alias("token")
    )

    # In one pass, count each token under every matching model and under a null id for the totals.
    model_ids = expr(
        "array_append(if(counted AND models IS NOT NULL, models, array()), NULL)"
    )
    model_counts = materialize(
        join_lookup(tokens, materialize(token_lookup), ["token"], "left")
        .withColumn("counted", expr("token IS NOT NULL AND is_stop IS NULL"))
        .withColumn(MODEL_ID, explode(model_ids))
        .groupBy(MODEL_ID)
        .agg(
            count_if("counted").alias("tokens"),
            count_distinct("submission_id").alias("seen"),
        )
    )
    totals = model_counts.filter(isnull(MODEL_ID)).select("tokens", "seen").first()
    total_tokens, total_submissions = (
        lit(total).cast("bigint") for total in totals or (0, 0)
    )

    known_tokens = zeroifnull("tokens")
    per_model = terms.select(MODEL_ID).distinct().join(model_counts, MODEL_ID, "left")
    return per_model.select(
        MODEL_ID,
        total_tokens.alias("total_tokens"),
        known_tokens.alias("known_tokens"),
        try_divide(known_tokens, total_tokens).alias("coverage"),
        (total_submissions - zeroifnull("seen")).alias("blind_submissions"),
    )


def find_oov_tokens(
    df: DataFrame, terms: DataFrame, stop_words: StopWords, *, top_k: int = 50
) -> DataFrame:
    """Return the ``top_k`` most frequent out-of-vocabulary content tokens, excluding stop words."""
    tokens = explode_tokens(df, text_col=CONTENT)
    token_counts = tokens.groupBy("token").agg(count("*").alias("occurrences"))
    oov_tokens = remove_stop_words(token_counts, stop_words).join(
        terms, "token", "left_anti"
    )
    ranked = top_overall(
        oov_tokens, [desc("occurrences"), "token"], top_k, "token_rank"
    )
    return ranked.select("token_rank", "token", "occurrences")
