"""Deletes that enforce foreign key ON DELETE actions: RESTRICT, CASCADE and SET NULL."""

from __future__ import annotations

from collections.abc import Mapping
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, zeroifnull

from tallyhouse.functions.logic import is_true
from tallyhouse.operators.constraints import raise_on_violations
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.updates import delete_where, update_where
from tallyhouse.schema import ForeignKey, OnDelete, Table
from tallyhouse.sources.scratch import materialize

DELETED = "deleted"
CASCADED = "cascaded"
SET_NULL = "set_null"
REFUSED = "refused"


def _is_deleted() -> Column:
    return is_true(col("effect").isin(DELETED, CASCADED))


class DeleteCascade:
    """Applies a sequence of deletes to tables related by foreign keys.

    Rows are soft-deleted by recording an `effect` rather than dropped, so the updated tables and the audit trail
    come from the same joins: one per foreign key followed.
    Cascades can be arbitrarily deep but must not form a cycle.
    """

    def __init__(self, tables: Mapping[Table, DataFrame]) -> None:
        cascade_graph = {
            table.name: [
                key.parent
                for key in table.foreign_keys
                if key.on_delete is OnDelete.CASCADE
            ]
            for table in tables
        }
        TopologicalSorter(cascade_graph).prepare()
        no_effect = lit(None).cast("string")
        self._marked = {
            table: df.withColumn("effect", no_effect) for table, df in tables.items()
        }

    def marked(self, table: Table) -> DataFrame:
        """Return every original row with its `effect`: deleted, cascaded, set_null, refused, or null if unaffected."""
        return self._marked[table]

    def remaining(self, table: Table) -> DataFrame:
        """Return the table with all deletes so far applied."""
        return delete_where(self._marked[table], _is_deleted()).select(*table.columns)

    def delete_where(
        self, table: Table, condition: Column, skip_blocked: bool = False
    ) -> None:
        """Delete the rows where the condition is true.

        If a RESTRICT foreign key references any of them, or any row the delete would cascade to, raise
        `ConstraintViolationError` and change nothing. With `skip_blocked`, mark the blocked rows as refused and
        delete the rest.
        """
        self._delete(
            table,
            self._marked[table].withColumn("_hit", is_true(condition)),
            skip_blocked,
        )

    def delete_keys(
        self, table: Table, keys: DataFrame, skip_blocked: bool = False
    ) -> None:
        """Like `delete_where`, for rows whose primary key is in `keys`. Unmatched and duplicate keys are allowed."""
        unique_keys = keys.select(*table.primary_key).distinct()
        self._delete(table, self._with_hits(table, unique_keys), skip_blocked)

    def with_blockers(self, table: Table, df: DataFrame) -> DataFrame:
        """Add a `blockers` column counting the remaining rows that restrict deleting each row of `df`."""
        df = df.withColumn("blockers", lit(0).cast("long"))
        for child, key in self._blocking_children(table):
            child_df = self.remaining(child)
            if key.on_delete is OnDelete.RESTRICT:
                child_df = child_df.withColumn("blockers", lit(1))
            else:
                child_df = self.with_blockers(child, child_df)
            blocker_counts = (
                child_df.groupBy(key.column)
                .sum("blockers")
                .toDF(key.parent_column, "_more")
            )
            df = lookup_join(df, blocker_counts, key.parent_column)
            df = df.withColumn("blockers", col("blockers") + zeroifnull("_more")).drop(
                "_more"
            )
        return df

    def _children(self, table: Table) -> list[tuple[Table, ForeignKey]]:
        return [
            (child, key)
            for child in self._marked
            for key in child.foreign_keys
            if key.parent == table.name
        ]

    def _blocking_children(self, table: Table) -> list[tuple[Table, ForeignKey]]:
        return [
            (child, key)
            for child, key in self._children(table)
            if key.on_delete is OnDelete.RESTRICT
            or (key.on_delete is OnDelete.CASCADE and self._blocking_children(child))
        ]

    def _with_hits(self, table: Table, unique_keys: DataFrame) -> DataFrame:
        # Materialize the keys so their size is known: a small set can be broadcast, which avoids shuffling the table.
        flagged_keys = materialize(unique_keys).withColumn("_hit", lit(True))
        joined_df = lookup_join(self._marked[table], flagged_keys, unique_keys.columns)
        return joined_df.withColumn("_hit", col("_hit").isNotNull())

    def _delete(self, table: Table, df: DataFrame, skip_blocked: bool) -> None:
        if self._blocking_children(table):
            key = list(table.primary_key)
            blocked_df = (
                self.with_blockers(table, df.filter("_hit"))
                .filter("blockers > 0")
                .select(*key, "blockers")
            )
            if skip_blocked:
                assignments = {"effect": lit(REFUSED), "_hit": lit(False)}
                df = update_where(
                    df.join(materialize(blocked_df), key, "left"),
                    isnotnull("blockers"),
                    assignments,
                )
            else:
                raise_on_violations(
                    blocked_df, f"rows to delete from {table.name} are still in use"
                )
        self._remove(table, df.drop("blockers"), DELETED)

    def _remove(self, table: Table, df: DataFrame, effect: str) -> None:
        is_affected = col("_hit") & ~_is_deleted()
        self._marked[table] = update_where(
            df, is_affected, {"effect": lit(effect)}
        ).drop("_hit")
        for child, key in self._children(table):
            if key.on_delete is OnDelete.RESTRICT:
                continue
            child_df = self._with_hits(
                child, df.filter(is_affected).select(key.parent_column).toDF(key.column)
            )
            if key.on_delete is OnDelete.CASCADE:
                self._remove(child, child_df, CASCADED)
            else:
                assignments = {key.column: lit(None), "effect": lit(SET_NULL)}
                self._marked[child] = update_where(
                    child_df, is_affected, assignments
                ).drop("_hit")
