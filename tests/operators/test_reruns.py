from tallyhouse.operators.reruns import filter_unprocessed_calls, deduplicate_calls
from tallyhouse.sources.scratch import materialize
from tests.support import collect_multiset, rows_moved, session_settings


def test_removes_only_exact_duplicates_regardless_of_key(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (2, "b"),
        (3, None),
        (3, None),
        (None, "a"),
        (None, "a"),
        (None, "b"),
    ]
    assert collect_multiset(
        deduplicate_calls(spark.createDataFrame(rows, "seq long, note string"))
    ) == collect_multiset(set(rows))


def test_removes_sparse_duplicates_without_shuffling_unique_calls(spark):
    calls_df = spark.range(20_000, numPartitions=2).selectExpr(
        "id AS seq", "sha2(string(id), 512) AS note"
    )
    calls_df = materialize(calls_df.union(calls_df.filter("seq < 10")))
    outcomes_df = materialize(spark.range(19_990, 40_000, numPartitions=2).toDF("seq"))
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}
    ), rows_moved(spark) as metrics:
        new_calls = deduplicate_calls(
            filter_unprocessed_calls(calls_df, outcomes_df)
        ).collect()
    assert sorted(call.seq for call in new_calls) == list(range(19_990))
    assert metrics["shuffled_bytes"] < sum(len(call.note) for call in new_calls) / 2
