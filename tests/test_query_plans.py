"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest

from shelfmark import plans
from shelfmark.operators.bounds import join_lookup
from shelfmark.operators.ranking import top_per_group
from shelfmark.operators.sampling import get_train_test_sets
from shelfmark.plans import inputs
from tests.comparing import assert_same_rows

JOBS = plans.discover_jobs()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan()


@pytest.fixture
def plan(spark, odd_dir):
    return lambda name: get_executed_plan(JOBS[name](spark, odd_dir)).toString()


def shuffled_columns(node):
    """Return the names of all columns shuffled anywhere in the plan."""
    names = set()
    if node.nodeName() == "Exchange":
        names = set(re.findall(r"(\w+)#", node.output().toString()))
    children = node.children()
    return names.union(
        *[shuffled_columns(children.apply(i)) for i in range(children.size())]
    )


@pytest.mark.parametrize(
    "name",
    [
        "approx_distinct_articles",
        "approx_length_quantiles",
        "category_counts",
        "cleaning_funnel",
        "cross_filed_articles",
        "label_index",
        "length_spread_by_category",
        "length_stats_by_category",
        "longest_and_shortest_articles",
        "preview_clean_articles",
        "train_test_split",
        "word_stats_by_category",
    ],
)
def test_article_stats_jobs_do_not_shuffle_text_columns(spark, odd_dir, name):
    shuffled = shuffled_columns(
        get_executed_plan(JOBS[name](spark, odd_dir)).initialPlan()
    )
    assert "categoria" in shuffled
    assert not {"summary", "documents"} & shuffled


@pytest.mark.parametrize(
    "name", ["word_cloud_weights", "distinctive_tokens", "top_tokens_by_language"]
)
def test_tokens_are_partially_aggregated_and_limited_before_shuffle(plan, name):
    plan_text = plan(name)
    assert re.search(
        r"keys=\[\w+#\d+, token#\d+\], functions=\[partial_count", plan_text
    )
    assert re.search(r"WindowGroupLimit .*, 50, Partial", plan_text)


@pytest.mark.parametrize(
    "name",
    [
        "model_tokens",
        "off_topic_audit",
        "tag_watched_terms",
        "vocabulary",
        "model_input",
    ],
)
def test_text_is_normalized_once_without_python_udfs(spark, odd_dir, capsys, name):
    JOBS[name](spark, odd_dir).explain("formatted")
    plan_text = capsys.readouterr().out
    assert plan_text.count("<[^>]+>") == 1
    assert not re.search("EvalPython|MapInArrow|Cartesian|NestedLoop", plan_text)


def test_scans_push_down_null_filters_and_prune_columns(plan):
    assert "PushedFilters: [IsNotNull(title), IsNotNull(summary)" in plan(
        "category_counts"
    )
    assert "ReadSchema: struct<model_id:bigint,label:int,prediction:int>" in plan(
        "prediction_metrics"
    )


def test_split_examples_support_partition_and_column_pruning(spark, odd_dir):
    examples_df = inputs.split_examples(spark, odd_dir)
    _, test_df = get_train_test_sets(examples_df)
    assert re.search(
        r"PartitionFilters: \[.*split#\d+ = test", get_executed_plan(test_df).toString()
    )
    categories_plan = get_executed_plan(
        examples_df.select("categoria").distinct()
    ).toString()
    assert "ReadSchema: struct<categoria:string>" in categories_plan


def test_confusion_matrix_repartitions_by_label_before_explode(plan):
    assert re.search(
        r"Generate.*\n.*Exchange hashpartitioning\(label", plan("confusion_matrix")
    )


def test_small_lookup_uses_broadcast_join(spark):
    df = spark.range(9).selectExpr("id", "id % 3 AS key")
    lookup_df = spark.range(2).toDF("key")
    assert (
        "BroadcastHashJoin"
        in get_executed_plan(join_lookup(df, lookup_df, ["key"])).toString()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_uses_salted_join(spark, no_broadcast, how):
    df = spark.range(3_000).selectExpr(
        "id", "if(id < 1000, 0, nullif(id % 50, 7)) AS key"
    )
    lookup_df = spark.range(60).selectExpr("id % 30 AS key", "id AS value")
    joined_df = join_lookup(df, lookup_df, ["key"], how)
    assert "Broadcast" not in get_executed_plan(joined_df).toString()
    assert "_salt" in shuffled_columns(get_executed_plan(joined_df).initialPlan())
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))


def test_large_top_k_uses_two_stage_salted_ranking(spark):
    top_df = top_per_group(
        spark.range(5_000).selectExpr("0 AS key", "id"), ["key"], ["id"], 1_500
    )
    assert get_executed_plan(top_df).toString().count("Window [") == 2
    assert_same_rows(top_df, [(0, i, i + 1) for i in range(1_500)])
