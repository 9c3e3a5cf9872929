"""UPDATE, DELETE and ADD COLUMN operations. Each returns the resulting DataFrame without modifying its input."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tallyhouse.functions.logic import is_true


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update columns where the condition is true, preserving their types. All expressions use pre-update values."""
    return df.withColumns(
        {
            name: when(condition, value.cast(df.schema[name].dataType)).otherwise(
                col(name)
            )
            for name, value in assignments.items()
        }
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Delete the rows where the condition is true. Rows where it is null are kept."""
    return df.filter(~is_true(condition))


def add_column(df: DataFrame, name: str, backfill: Column) -> DataFrame:
    """Add a column and backfill the existing rows, unless the column already exists."""
    column_exists = name.lower() in (column.lower() for column in df.columns)
    return df if column_exists else df.withColumn(name, backfill)
