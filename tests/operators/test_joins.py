import itertools

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallyhouse.operators.joins import (
    natural_join,
    cross_join,
    skewed_lookup_join,
    tiled_join,
    join_children,
    semi_join,
    anti_join,
)
from tests.support import (
    collect_multiset,
    collect_dict,
    get_physical_plan,
    session_settings,
)

# Disable broadcast joins and lower the AQE thresholds so that a hot key in a small table triggers skew handling.
NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


@pytest.fixture
def parents(spark):
    return spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, None)], "key long, name string"
    )


@pytest.fixture
def children(spark):
    return spark.createDataFrame(
        [(1, 10), (1, 10), (1, 11), (3, 12), (9, 13), (None, 14)], "key long, child int"
    )


def test_skew_join_optimization_applies_between_aggregations(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 500) AS key", "md5(string(id)) AS v"
    )
    with session_settings(spark, NO_BROADCAST_SETTINGS):
        joined_df = skewed_lookup_join(
            skewed_df, skewed_df.groupBy("key").count(), "key"
        )
        joined_df = joined_df.groupBy("key").agg(F.max("v"), F.max("count"))
        assert len(joined_df.collect()) == 500
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(("keep_orphans", "how"), [(False, "left"), (True, "full")])
def test_join_children_matches_outer_join(parents, children, keep_orphans, how):
    expected_df = parents.join(children, "key", how)
    assert collect_multiset(
        join_children(parents, children, "key", keep_orphans), *expected_df.columns
    ) == collect_multiset(expected_df)


def test_semi_and_anti_joins_are_complementary(parents, children):
    assert collect_multiset(anti_join(children, parents, "key")) == collect_multiset(
        [(9, 13), (None, 14)]
    )
    assert collect_multiset(semi_join(parents, children, "key")) + collect_multiset(
        anti_join(parents, children, "key")
    ) == collect_multiset(parents)


def test_natural_join_requires_common_column(parents, children):
    assert collect_multiset(natural_join(parents, children)) == collect_multiset(
        parents.join(children, "key")
    )
    with pytest.raises(ValueError, match="no column"):
        natural_join(parents.select("name"), children)


def test_tiled_join_matches_inner_join_and_distributes_hot_key(spark):
    left_df = spark.range(600).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id % 50, 7)) AS key", "id DIV 2 AS a"
    )
    right_df = spark.range(450).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id % 70, 7)) AS key", "id AS b"
    )
    joined_df = tiled_join(left_df, right_df, "key", tile_rows=20)
    assert collect_multiset(joined_df) == collect_multiset(
        left_df.join(right_df, "key")
    )
    partition_sizes = collect_multiset(joined_df.select(spark_partition_id()))
    assert max(partition_sizes.values()) < 0.3 * partition_sizes.total()


def test_tiled_join_distributes_keys_just_below_tile_size(spark):
    df = spark.range(20 * 99, numPartitions=1).selectExpr("id % 20 AS key", "id")
    joined_df = tiled_join(
        df, df.withColumnRenamed("id", "other"), "key", tile_rows=100
    )
    partition_sizes = collect_dict(
        joined_df.groupBy(spark_partition_id().alias("task")).count(), "task", "count"
    )
    assert sum(partition_sizes.values()) == 20 * 99 * 99
    assert max(partition_sizes.values()) <= 4 * 99 * 99


@pytest.mark.parametrize("short_list_rows", [10, 1])
@pytest.mark.parametrize("choices", [[], ["x", None, "y"]])
def test_cross_join_returns_all_pairs_without_nested_loop_or_cartesian_plan(
    spark, choices, short_list_rows
):
    choices_df = spark.createDataFrame(
        [(choice,) for choice in choices], "choice string"
    )
    joined_df = cross_join(spark.range(4), choices_df, short_list_rows)
    assert collect_multiset(joined_df) == collect_multiset(
        itertools.product(range(4), choices)
    )
    assert "NestedLoop" not in get_physical_plan(joined_df)
    assert "Cartesian" not in get_physical_plan(joined_df)
