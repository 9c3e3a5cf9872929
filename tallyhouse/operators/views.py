"""Temporary views, and updatable views that write through to a base table.

Views are registered in the Spark session, where `spark.sql` can query them. They filter query results but are not
a security boundary: anyone with access to the files can read every row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tallyhouse.functions.logic import is_true
from tallyhouse.operators.constraints import raise_on_violations
from tallyhouse.operators.inserts import judge_inserts
from tallyhouse.operators.updates import update_where
from tallyhouse.schema import Table


def publish_view(name: str, df: DataFrame) -> DataFrame:
    """Create or replace a temporary view and return a DataFrame that reads from it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def rename_view(spark: SparkSession, name: str, new_name: str) -> None:
    """Rename a view, replacing any existing view called `new_name`."""
    publish_view(new_name, spark.table(name))
    drop_view(spark, name)


def drop_view(spark: SparkSession, name: str) -> None:
    """Drop a view if it exists. DataFrames already derived from it remain valid."""
    spark.catalog.dropTempView(name)


@dataclass(frozen=True)
class View:
    """A projection of one base table, filtered by the Spark SQL predicate `where`.

    With `check_option`, rows written through the view must satisfy the predicate. Unlike a table's CHECK
    constraint, this check fails when the predicate is null.
    """

    name: str
    base: Table
    columns: Sequence[str]
    where: str = "true"
    check_option: bool = False

    @property
    def table(self) -> Table:
        """The table definition used for writes: the view's columns with the base table's primary key."""
        fields = [field for field in self.base.fields if field.name in self.columns]
        return Table(self.name, fields, self.base.primary_key)

    def select(self, base_df: DataFrame) -> DataFrame:
        return base_df.filter(self.where).select(*self.columns)

    def publish(self, base_df: DataFrame) -> DataFrame:
        return publish_view(self.name, self.select(base_df))

    def judge_inserts(self, typed_df: DataFrame, base_df: DataFrame) -> DataFrame:
        """Validate inserts and add their `outcome`. Keys are checked against all base rows, even filtered-out ones."""
        is_visible = expr(self.where) if self.check_option else None
        return judge_inserts(typed_df, self.table, base_df, visible=is_visible)

    def update(
        self, base_df: DataFrame, condition: Column, assignments: Mapping[str, Column]
    ) -> DataFrame:
        """Apply `assignments` to the view's rows that match `condition` and return the updated base table."""
        if unknown_cols := set(assignments) - set(self.columns):
            raise ValueError(f"{self.name} has no columns {sorted(unknown_cols)}")
        should_update = expr(self.where) & condition
        if self.check_option:
            updated_df = update_where(
                base_df.filter(should_update), lit(True), assignments
            )
            violations_df = updated_df.filter(~is_true(expr(self.where))).select(
                *self.columns
            )
            raise_on_violations(
                violations_df, f"the update would move rows out of {self.name}"
            )
        return update_where(base_df, should_update, assignments)
