import math
import random
from collections import defaultdict
from itertools import pairwise
from unittest import mock

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import desc, lit, spark_partition_id

from roadflow.scaling import quantiles, sieve
from roadflow.scaling.components import connected_components
from roadflow.scaling.crowds import assign_range_slices, split_skewed_groups
from roadflow.scaling.lookup import BROADCAST_ROWS_SETTING, Lookup, salted_join
from roadflow.scaling.ranking import (
    top_n_per_group,
    assign_sequential_ids,
    rank_in_groups,
    rank_globally,
)
from roadflow.sources.scratch import materialize
from tests.support import (
    assert_rows_equal,
    collect_sorted_column,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(scope="module")
def groups():
    """Return values by key: a hot key with distinct values, a hot key with ties, and groups of 1 to 9 values."""
    rng = random.Random(1)
    skewed_groups = {
        0: [rng.uniform(1, 90) for _ in range(400)],
        -1: [float(rng.randrange(3)) for _ in range(300)],
    }
    return skewed_groups | {
        size: [float(rng.randrange(9)) for _ in range(size)] for size in range(1, 10)
    }


def create_grouped_speeds_df(speeds_by_key):
    return create_df(
        "key int, speed double",
        [(key, speed) for key, speeds in speeds_by_key.items() for speed in speeds],
    )


@pytest.mark.usefixtures("either_scale")
def test_group_stats_are_exact(groups):
    stats_df = quantiles.compute_group_stats(
        create_grouped_speeds_df(groups),
        ["key"],
        "speed",
        n=quantiles.COUNT,
        mean=quantiles.MEAN,
        median=quantiles.MEDIAN,
        observed=quantiles.observed_quantile(0.75),
        interpolated=quantiles.interpolated_quantile(0.25),
    )
    assert_rows_equal(
        stats_df,
        [
            (
                key,
                len(v),
                np.mean(v),
                np.median(v),
                sorted(v)[math.ceil(0.75 * len(v)) - 1],
                np.percentile(v, 25),
            )
            for key, v in groups.items()
        ],
    )


@pytest.mark.usefixtures("either_scale")
def test_ranks_are_exact(groups):
    expected = [
        (key, value, rank, len(values))
        for key, values in groups.items()
        for rank, value in enumerate(sorted(values, reverse=True), 1)
    ]
    assert_rows_equal(
        rank_in_groups(create_grouped_speeds_df(groups), ["key"], [desc("speed")]),
        expected,
    )


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_group_handles_small_and_large_n(spark, count):
    df = spark.range(2002).selectExpr("id div 2000 AS key", "id")
    expected = [(0, 2000 - rank, rank) for rank in range(1, count + 1)] + [
        (1, 2001, 1),
        (1, 2000, 2),
    ]
    assert_rows_equal(top_n_per_group(df, ["key"], [desc("id")], count), expected)


@pytest.mark.usefixtures("at_scale")
def test_global_ranks_are_weighted_by_duplicate_count():
    df = create_df("name int, copies bigint", [(name, name) for name in range(1, 60)])
    assert_rows_equal(
        rank_globally(df, ["name"], "copies"),
        [(n, n, n * (n + 1) // 2) for n in range(1, 60)],
    )


def test_skew_split_isolates_only_the_hot_key(spark):
    df = spark.range(900_000).selectExpr("if(id % 3 = 0, -1, id % 1000) AS key")
    non_skewed_df, skewed_df = split_skewed_groups(df, ["key"])
    assert collect_sorted_rows(skewed_df.groupBy("key").count()) == [(-1, 300_000)]
    assert non_skewed_df.count() == 600_000
    assert split_skewed_groups(non_skewed_df, ["key"])[1] is None


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("kind", ["int", "bigint", "string"])
@pytest.mark.parametrize(("hot", "rare"), [("NULL", "-1"), ("-1", "NULL")])
def test_skew_split_preserves_hot_and_rare_null_keys(spark, kind, hot, rare):
    df = spark.range(3000).selectExpr(
        f"{kind}(CASE WHEN id % 3 = 0 THEN {hot} WHEN id = 1 THEN {rare} ELSE id END)"
    )
    non_skewed_df, skewed_df = split_skewed_groups(df.toDF("key"), ["key"])
    assert (non_skewed_df.count(), skewed_df.count()) == (2000, 1000)


@pytest.mark.usefixtures("at_scale")
def test_hot_integer_key_filter_is_pushed_down_to_file_scan(spark):
    _, skewed_df = split_skewed_groups(
        materialize(spark.range(3000).selectExpr("if(id < 1000, 7, id) AS key")),
        ["key"],
    )
    assert "EqualTo(key,7)" in get_physical_plan(skewed_df)


def test_hot_key_is_detected_in_highly_compressed_input(spark):
    assert (
        split_skewed_groups(
            materialize(spark.range(2_000_000).selectExpr("1 AS key")), ["key"]
        )[1]
        is not None
    )


@pytest.mark.usefixtures("at_scale")
def test_large_groups_are_skewed_only_if_they_would_fill_a_shuffle_partition(spark):
    df = spark.range(330_000).selectExpr("id % 11000 AS key")
    assert split_skewed_groups(df, ["key"])[1] is None
    with settings(spark, {"spark.sql.shuffle.partitions": "6000"}):
        non_skewed_df, skewed_df = split_skewed_groups(df, ["key"])
    assert (non_skewed_df.count(), skewed_df.count()) == (0, 330_000)


@pytest.mark.usefixtures("at_scale")
def test_range_slices_split_a_skewed_group_evenly(spark):
    sliced_df = assign_range_slices(
        spark.range(8000).withColumn("key", lit(1)), ["key", "id"]
    )
    assert (
        max(collect_sorted_column(sliced_df.groupBy("slice").count(), "count")) < 2000
    )


@pytest.mark.usefixtures("either_scale")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join(groups, how):
    df = create_grouped_speeds_df(groups)
    lookup_df = create_df(
        "key bigint, name string", [(0, "hot"), (3, "cold"), (99, "unused")]
    )
    assert collect_sorted_rows(
        Lookup(lookup_df, ["key"]).join(df, how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


@pytest.mark.usefixtures("at_scale")
def test_lookup_above_broadcast_threshold_uses_salted_join(groups):
    plan = get_physical_plan(
        Lookup(create_df("key int", [(0,)]), ["key"]).join(
            create_grouped_speeds_df(groups)
        )
    )
    assert "Broadcast" not in plan
    assert "salt" in plan


@pytest.mark.usefixtures("at_scale")
def test_salted_join_spreads_only_the_hot_key_across_partitions(spark):
    df = spark.range(0, 3000, 1, 32).selectExpr("if(id % 3 = 0, 0, id % 100) AS key")
    joined_df = salted_join(df, spark.range(100).selectExpr("id AS key"), ["key"])
    partitions_per_key = dict(
        collect_sorted_rows(
            joined_df.select("key", spark_partition_id())
            .distinct()
            .groupBy("key")
            .count()
        )
    )
    assert partitions_per_key.pop(0) > 4
    assert set(partitions_per_key.values()) == {1}


def test_ids_stay_sequential_when_task_retries_reorder_rows(spark):
    def reorder_and_fail_first_attempt(batches):
        for batch in batches:
            yield batch.take(np.random.default_rng().permutation(len(batch)))
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this failure is staged by the test")

    numbered_df, row_count = assign_sequential_ids(
        spark.range(0, 500, 1, 5).mapInArrow(
            reorder_and_fail_first_attempt, "id bigint"
        ),
        "number",
        11,
    )
    assert row_count == 500
    assert collect_sorted_column(numbered_df, "number") == list(range(11, 511))
    assert collect_sorted_column(numbered_df, "id") == list(range(500))


@pytest.mark.usefixtures("at_scale")
def test_ranks_are_stable_after_shuffle_output_loss(spark, groups):
    ranked_df = rank_in_groups(create_grouped_speeds_df(groups), ["key"], ["speed"])
    original_rows = collect_sorted_rows(ranked_df)
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted_rows(ranked_df) == original_rows


@pytest.mark.usefixtures("either_scale")
def test_connected_components_handles_long_chain_star_and_self_loop():
    chain_nodes = random.Random(2).sample(range(1000, 9000), 150)
    subgraphs = [
        list(pairwise(chain_nodes)),
        [(0, leaf) for leaf in range(1, 90)],
        [(-5, -5)],
        [(-1, -2)] * 2,
    ]
    rows = [
        (subgraph_id, *edge)
        for subgraph_id, subgraph in enumerate(subgraphs)
        for edge in subgraph
    ]
    edges_df = create_df("part int, source bigint, target bigint", rows)

    subgraph_ids_by_component = defaultdict(list)
    for subgraph_id, component in collect_sorted_rows(
        connected_components(edges_df), "part", "component"
    ):
        subgraph_ids_by_component[component].append(subgraph_id)
    assert sorted(subgraph_ids_by_component.values()) == [
        [subgraph_id] * len(subgraph) for subgraph_id, subgraph in enumerate(subgraphs)
    ]


def test_exploded_lookup_above_row_threshold_is_not_broadcast(spark):
    exploded_df = spark.range(1).selectExpr("explode(sequence(1L, 5000L)) AS id")
    with settings(
        spark,
        {BROADCAST_ROWS_SETTING: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        assert "Broadcast" not in get_physical_plan(
            Lookup(exploded_df, ["id"]).join(spark.range(9))
        )


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(
    ("how", "filter_bytes", "most_false_hits"),
    [
        ("inner", 10**6, 0.01),
        ("left", 10**6, 0.01),
        ("semi", 10**6, 0.01),
        ("anti", 10**6, 0.01),
        ("left", 1, 1.0),
    ],
)
def test_prefiltered_join_shuffles_only_matches_and_bounded_false_positives(
    spark, how, filter_bytes, most_false_hits
):
    df = spark.range(20_000).selectExpr(
        "nullif(id, 7) AS key", "id % 2 AS block", "string(id) AS words"
    )
    lookup_df = spark.range(-50, 1000).selectExpr(
        "int(id div 2 * 20) AS key", "0 AS block", "id AS partner"
    )
    with (
        settings(spark, {sieve.FILTER_BYTES_SETTING: str(filter_bytes)}),
        mock.patch.object(
            sieve, "salted_join", side_effect=salted_join
        ) as salted_join_spy,
    ):
        joined_df = sieve.prefiltered_join(df, lookup_df, ["key", "block"], how)
    expected_df = df.join(lookup_df, ["key", "block"], how)
    assert (joined_df.columns, collect_sorted_rows(joined_df)) == (
        expected_df.columns,
        collect_sorted_rows(expected_df),
    )
    assert salted_join_spy.call_args.args[0].count() <= 500 + most_false_hits * 20_000
