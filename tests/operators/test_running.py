import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number

from tallyhouse.operators import running
from tallyhouse.operators.running import (
    get_max_serial_key,
    add_running_totals,
    add_serial_key,
)
from tests.support import collect_multiset, collect_dict


@pytest.fixture
def rows(spark):
    """Return data with a hot key (a third of the rows), a null key, and timestamps that tie or differ by a microsecond."""
    return spark.range(6_000).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot \"я\"' WHEN id % 6 <> 1 THEN string(id % 700) END AS owner",
        "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(0, 0, 0, nullif(hash(id) % 9, 0) / 1e6) AS at",
        "CAST(hash(id, 1) % 1000 / 100 AS decimal(18,2)) AS amount",
    )


@pytest.mark.parametrize("group", [["owner"], []])
def test_running_totals_match_window_functions(rows, group):
    window = Window.partitionBy(lit(0) * col("id"), *group).orderBy("at", "id")
    expected_df = rows.select(
        "*", row_number().over(window), F.sum("amount").over(window)
    )
    assert collect_multiset(
        add_running_totals(
            rows, group, ["at", "id"], {"n": lit(1), "net": col("amount")}
        )
    ) == collect_multiset(expected_df)


def test_skewed_group_is_split_into_small_slices(rows):
    slice_sizes = collect_multiset(
        running._assign_slices(rows, ["owner"], ["at", "id"])[0], "owner", "_slice"
    )
    assert max(slice_sizes.values()) < 0.1 * slice_sizes.total()


def test_serial_keys_are_consecutive_regardless_of_partitioning(spark):
    keys = [-(2**63), *range(0, 10**12, 10**9), 2**63 - 1]
    df = spark.createDataFrame([(key,) for key in reversed(keys)], "key long")
    expected = {key: 3_000_000_001 + index for index, key in enumerate(keys)}
    for num_partitions in (1, 7):
        numbered_df = add_serial_key(
            df.repartition(num_partitions), "id", ["key"], after=3_000_000_000
        )
        assert collect_dict(numbered_df, "key", "id") == expected


def test_serial_keys_are_stable_after_shuffle_output_loss(spark, rows):
    numbered_df = add_serial_key(rows, "serial", ["at", "id"])
    expected = collect_multiset(numbered_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_multiset(numbered_df) == expected


def test_serial_key_handles_maximum_number_of_slice_boundaries(spark, monkeypatch):
    monkeypatch.setattr(running, "SLICE_ROWS", 1)
    numbered_df = add_serial_key(spark.range(4 * running.MAX_CUTS), "serial", ["id"])
    assert collect_multiset(numbered_df.selectExpr("serial - id")) == {
        (1,): 4 * running.MAX_CUTS
    }


@pytest.mark.parametrize("group", [["owner"], []])
def test_slices_stay_small_when_boundaries_exceed_collect_limit(
    rows, monkeypatch, group
):
    monkeypatch.setattr(running, "MAX_CUTS", 8)
    monkeypatch.setattr(running, "SLICE_ROWS", 20)
    assert (
        max(
            collect_multiset(
                running._assign_slices(rows, group, ["at", "id"])[0], *group, "_slice"
            ).values()
        )
        < 10 * 20
    )
    window = Window.partitionBy(lit(0) * col("id"), *group).orderBy("at", "id")
    numbered_df = add_running_totals(rows, group, ["at", "id"], {"n": lit(1)})
    assert collect_multiset(numbered_df) == collect_multiset(
        rows.select("*", row_number().over(window))
    )


def test_get_max_serial_key(spark):
    assert [
        get_max_serial_key(df, "id") for df in (None, spark.range(0), spark.range(5))
    ] == [0, 0, 4]
