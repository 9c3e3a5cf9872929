"""Tests for updates, merges, cascading deletes, updatable views and materialized views."""

import random
from graphlib import CycleError

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.errors import ConstraintViolationError, MissingTableError
from tallyhouse.operators.deletes import DeleteCascade
from tallyhouse.operators.materialized import MaterializedView
from tallyhouse.operators.merges import apply_changes, validate_changes
from tallyhouse.operators.staging import STAGED_CHANGES, parse_staged_changes
from tallyhouse.operators.updates import add_column, delete_where, update_where
from tallyhouse.operators.views import View
from tallyhouse.schema import BIGINT, Field, ForeignKey, OnDelete, Table
from tallyhouse.sources.tables import read_table
from tests.support import collect_multiset, collect_dict, stopped_after_writing

POINTS = Table(
    "points",
    [Field("id", BIGINT), Field("x", BIGINT), Field("y", BIGINT)],
    primary_key=["id"],
)


@pytest.fixture
def points(spark):
    return spark.createDataFrame([(1, 1, 2), (2, 5, 6), (3, None, 7)], POINTS.schema)


def test_update_reads_original_values_and_skips_rows_with_null_predicate(points):
    swapped_df = update_where(points, col("x") < 5, {"x": col("y"), "y": col("x")})
    assert collect_multiset(swapped_df) == collect_multiset(
        [(1, 2, 1), (2, 5, 6), (3, None, 7)]
    )


def test_delete_keeps_rows_with_null_predicate(points):
    assert collect_multiset(
        delete_where(points, col("x") < 5), "id"
    ) == collect_multiset([(2,), (3,)])


def test_add_column_skips_existing_column_case_insensitively(points):
    result = add_column(add_column(points, "z", lit(1)), "Z", lit(2))
    assert collect_multiset(result.drop("id", "x", "y")) == collect_multiset([(1,)] * 3)


def test_merge_matches_sequential_change_log_replay(spark, inputs):
    rng = random.Random(11)
    initial_rows = {
        key: {"x": key, "y": key, "change": "unchanged"} for key in range(0, 60, 2)
    }
    expected = {key: dict(row) for key, row in initial_rows.items()}
    for _ in range(220):
        op, key = rng.choice(
            ["insert", "update", "update", "delete", "upsert"]
        ), rng.choice([0, *range(50)])
        values = {
            name: rng.choice([None, rng.randrange(99)])
            for name in rng.sample("xy", rng.randrange(3))
        }
        if rng.random() < 0.1:
            inputs.stage("points", rng.choice([{"id": key, "x": "?"}, values]), op=op)
            continue
        inputs.stage("points", {"id": key, **values}, op=op)
        if op == "insert" and key not in expected:
            expected[key] = {"x": None, "y": None, "change": "inserted"} | values
        elif op == "update" and key in expected:
            expected[key] |= values | {
                "change": expected[key]["change"].replace("unchanged", "updated")
            }
        elif op == "delete":
            expected.pop(key, None)

    target_df = spark.createDataFrame(
        [(key, key, key) for key in initial_rows], POINTS.schema
    )
    changes = parse_staged_changes(
        read_table(spark, inputs.path, STAGED_CHANGES), POINTS, ops=None
    )
    validated_df = validate_changes(
        changes, POINTS, target_df, ["insert", "update", "delete"]
    )
    assert collect_multiset(
        apply_changes(validated_df, POINTS, target_df)
    ) == collect_multiset((key, *row.values()) for key, row in expected.items())
    assert len(collect_multiset(validated_df, "outcome")) == 7


def test_view_update_affects_only_visible_data_and_enforces_check_option(points):
    view = View("small", POINTS, ["id", "x"], "x < 5", check_option=True)
    assert collect_dict(view.update(points, lit(True), {"x": lit(4)}), "id", "x") == {
        1: 4,
        2: 5,
        3: None,
    }
    for invalid_value in (5, None):
        with pytest.raises(ConstraintViolationError):
            view.update(points, lit(True), {"x": lit(invalid_value)})
    with pytest.raises(ValueError, match="no columns"):
        view.update(points, lit(True), {"y": lit(0)})


def test_materialized_view_changes_only_on_committed_refresh(spark, output, points):
    view = MaterializedView(output, "stored", ["id"])
    view.declare(points)
    with pytest.raises(MissingTableError):
        view.read()
    view.refresh(points)
    updated_df = spark.createDataFrame(
        [(2, 5, None), (3, None, 7), (4, 0, 0)], POINTS.schema
    )
    with stopped_after_writing("stored"):
        view.refresh(updated_df)
    for refresh in (view.refresh, view.refresh_changed):
        with pytest.raises(ConstraintViolationError):
            refresh(updated_df.union(updated_df))
    view.create(updated_df)
    assert collect_multiset(view.read()) == collect_multiset(points)

    assert collect_dict(view.refresh_changed(updated_df), "id", "change") == {
        1: "removed",
        2: "changed",
        4: "added",
    }
    assert collect_multiset(view.read()) == collect_multiset(updated_df)
    release_number = output.current().number
    assert view.refresh_changed(updated_df).isEmpty()
    assert output.current().number == release_number


def linked(name, parent=None, on_delete=OnDelete.RESTRICT):
    foreign_keys = [ForeignKey("parent", parent, "id", on_delete)] if parent else []
    return Table(
        name,
        [Field("id", BIGINT), Field("parent", BIGINT)],
        primary_key=["id"],
        foreign_keys=foreign_keys,
    )


SHELVES = linked("shelves")
BOOKS = linked("books", "shelves", OnDelete.CASCADE)
PAGES = linked("pages", "books", OnDelete.CASCADE)
NOTES = linked("notes", "books", OnDelete.SET_NULL)
LOANS = linked("loans", "books")


@pytest.fixture
def library(spark):
    rows_by_table = {
        SHELVES: [(1, None), (2, None), (3, None)],
        BOOKS: [(10, 1), (20, 2), (21, 2), (30, 3), (40, None)],
        PAGES: [(100, 10), (101, 10), (200, 21), (900, 99)],
        NOTES: [(1, 10), (2, 20), (3, None)],
        LOANS: [(1, 20), (2, None)],
    }
    return DeleteCascade(
        {
            table: spark.createDataFrame(rows, table.schema)
            for table, rows in rows_by_table.items()
        }
    )


def collect_delete_effects(cascade, table):
    return collect_dict(
        cascade.marked(table).filter("effect IS NOT NULL"), "id", "effect"
    )


def test_restrict_on_grandchild_aborts_entire_delete(library):
    with pytest.raises(ConstraintViolationError, match="'id': 2"):
        library.delete_where(SHELVES, col("id") < 3)
    assert collect_delete_effects(library, SHELVES) == {}


def test_skip_blocked_cascades_only_unblocked_rows(library):
    library.delete_where(SHELVES, col("id") < 3, skip_blocked=True)
    assert collect_delete_effects(library, SHELVES) == {1: "deleted", 2: "refused"}
    assert collect_delete_effects(library, BOOKS) == {10: "cascaded"}
    assert collect_delete_effects(library, PAGES) == {100: "cascaded", 101: "cascaded"}
    assert collect_multiset(library.remaining(NOTES)) == collect_multiset(
        [(1, None), (2, 20), (3, None)]
    )


def test_deleted_child_does_not_block_parent_delete(spark, library):
    library.delete_keys(
        LOANS, spark.createDataFrame([(1,), (1,), (None,), (77,)], "id long")
    )
    library.delete_where(BOOKS, col("parent") == 2)
    assert collect_delete_effects(library, BOOKS) == {20: "deleted", 21: "deleted"}


def test_rejects_circular_cascades(spark):
    with pytest.raises(CycleError):
        DeleteCascade({linked("tree", "tree", OnDelete.CASCADE): spark.range(0)})
