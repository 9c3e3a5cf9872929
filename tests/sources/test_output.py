import random
from pathlib import Path

import pytest

from tallyhouse.errors import (
    ConcurrentWriteError,
    MissingTableError,
    SchemaMismatchError,
)
from tallyhouse.sources.keyed import TOMBSTONE_COLUMN, KeyedTable
from tallyhouse.sources.output import OutputFolder
from tests.support import collect_multiset, collect_dict, stopped_after_writing


def test_multi_table_publish_is_atomic(spark, output):
    with output.publish() as draft:
        draft.write_all(replace={"a": spark.range(1), "b": spark.range(1)})
        assert "a" not in output.current()
    with stopped_after_writing("b"), output.publish() as draft:
        draft.replace("a", spark.range(2))
        draft.replace("b", spark.range(2))
    assert [output.read(name).count() for name in "ab"] == [1, 1]


def test_previous_snapshot_stays_readable_after_next_publish(spark, output):
    with output.publish() as draft:
        draft.write_all(replace={"a": spark.range(1), "b": spark.range(5)})
    first_snapshot = output.current()
    with output.publish() as draft:
        draft.replace("a", spark.range(2))
        draft.drop("b")
        draft.drop("never_there")
    assert [
        first_snapshot.read("a").count(),
        first_snapshot.read("b").count(),
        output.read("a").count(),
    ] == [1, 5, 2]
    with pytest.raises(MissingTableError):
        output.read("b")


def test_append_matches_columns_by_name_and_rejects_schema_mismatch(spark, output):
    with output.publish() as draft:
        draft.replace(
            "t", spark.sql("SELECT 1 AS n, 'x' AS part"), partition_by=["part"]
        )
        assert collect_multiset(
            draft.append("t", spark.sql("SELECT 'y' AS part, 2 AS n"))
        ) == collect_multiset([(2, "y")])
        with pytest.raises(SchemaMismatchError):
            draft.append("t", spark.sql("SELECT 'z' AS part, 'three' AS n"))
    assert collect_multiset(output.read("t")) == collect_multiset([(1, "x"), (2, "y")])


def test_concurrent_writer_that_commits_second_fails(spark, output):
    with pytest.raises(ConcurrentWriteError), output.publish() as slow_draft:
        slow_draft.replace("t", spark.range(1))
        with output.publish() as fast_draft:
            fast_draft.replace("t", spark.range(2))
    assert output.read("t").count() == 2


def test_output_path_may_contain_spaces_and_glob_characters(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path / "close [q1] {a}"))
    for row_count in (2, 3):
        with folder.publish() as draft:
            draft.append("t", spark.range(row_count))
    assert folder.read("t").count() == 5
    assert len(list(Path(folder.path, "t").iterdir())) == 2


def test_keyed_table_upserts_match_reference_dict_across_compactions(spark, output):
    rng = random.Random(3)
    table = KeyedTable("t", ["key"], max_parts=3)
    expected = {}
    for step in range(7):
        changes = [
            (key, step, rng.random() < 0.3) for key in rng.sample([None, *range(6)], 4)
        ]
        with output.publish() as draft:
            table.upsert(
                draft,
                spark.createDataFrame(
                    changes, f"key int, value int, {TOMBSTONE_COLUMN} boolean"
                ),
            )
        for key, value, deleted in changes:
            expected[key] = value
            if deleted:
                del expected[key]
        assert collect_dict(table.read(output.current()), "key", "value") == expected
        assert len(output.current().tables["t"].parts) <= 3
