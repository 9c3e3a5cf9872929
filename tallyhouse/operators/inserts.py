"""Bulk inserts with the same outcomes as row-by-row inserts in `seq` order."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, lit, when

from tallyhouse.functions.literals import parse_literal
from tallyhouse.functions.logic import any_of, first_matching_label, is_true
from tallyhouse.operators.constraints import (
    get_check_violations,
    has_null,
    raise_on_violations,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.keys import find_key_conflicts
from tallyhouse.operators.running import get_max_serial_key, add_serial_key
from tallyhouse.schema import TEXT, Field, Table
from tallyhouse.sources.scratch import materialize

ACCEPTED = "accepted"


def prepare_insert(
    df: DataFrame,
    table: Table,
    stored: DataFrame | None = None,
    parents: Mapping[str, DataFrame] | None = None,
    visible: Column | None = None,
) -> DataFrame:
    """Validate a batch and return the rows to append, raising an error if any row is rejected.

    The batch has `seq` and any subset of the table's columns. The result has defaults and serial keys populated,
    so dependent writes can reference its keys.
    """
    validated = judge_inserts(
        conform_to_schema(df, table), table, stored, parents, visible
    )
    raise_on_rejected(validated, table.name)
    return get_accepted_rows(validated, table, stored)


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast columns to the table schema by name, default omitted ones, and set `readable` if all casts succeed."""
    fields = table.without_serial().fields
    cast_columns = {
        field.name: _cast_to_field_type(df, field)
        for field in fields
        if field.name in df.columns
    }
    defaults = {
        field.name: default_value(field)
        for field in fields
        if field.name not in cast_columns
    }
    is_readable = ~any_of(
        isnotnull(name) & value.isNull() for name, value in cast_columns.items()
    )
    return df.withColumns({"readable": is_readable, **cast_columns, **defaults})


def default_value(field: Field) -> Column:
    """Return the value for a column omitted from an insert: its default, or null."""
    return expr(field.default or "NULL").cast(field.stored_type)


def first_row_violation(table: Table) -> Column:
    """Return the first row-level constraint that a typed row violates, or null if there is none."""
    return first_matching_label(
        [
            ("unreadable", ~col("readable")),
            ("not_null", has_null(table.required)),
            (
                "check",
                any_of(is_violated for _, is_violated in get_check_violations(table)),
            ),
        ]
    )


def judge_inserts(
    df: DataFrame,
    table: Table,
    stored: DataFrame | None = None,
    parents: Mapping[str, DataFrame] | None = None,
    visible: Column | None = None,
) -> DataFrame:
    """Validate typed rows, which have a unique `seq` and a `readable` flag, and add each insert's `outcome`.

    The outcome is the first applicable of `unreadable`, `not_null`, `check`, `foreign_key`, `primary_key`, `unique`,
    `check_option` (the `visible` condition isn't true) and `accepted`. On a key conflict the `stored` row takes
    precedence, then the first accepted row; rejected rows don't reserve keys. `parents` maps table names to the
    tables referenced by foreign keys.
    """
    table = table.without_serial()
    columns = df.columns
    df = df.withColumns(
        {
            "_fault": first_row_violation(table),
            "_visible": lit(True) if visible is None else is_true(visible),
        }
    )
    for key in table.foreign_keys:
        parent_keys = (
            (parents or {})[key.parent]
            .select(key.parent_column, lit(True))
            .toDF(key.column, "_known")
        )
        fk_violation = when(isnotnull(key.column) & isnull("_known"), "foreign_key")
        df = (
            lookup_join(df, parent_keys, key.column)
            .withColumn("_fault", coalesce("_fault", fk_violation))
            .drop("_known")
        )
    df = materialize(df.drop("literals"))

    reason_columns = ["_fault"]
    if table.keys:
        # Conflicts are usually rare, so downstream reads of the result can broadcast them and avoid a shuffle.
        conflicts = materialize(
            find_key_conflicts(
                df.filter("_fault IS NULL"), table, stored, col("_visible")
            )
        )
        df = df.join(conflicts, "seq", "left")
        reason_columns.append("_clash")
    outcome = coalesce(
        *reason_columns, when(col("_visible"), ACCEPTED).otherwise("check_option")
    )
    return df.select(
        *(name for name in columns if name != "literals"), outcome.alias("outcome")
    )


def get_accepted_rows(
    validated: DataFrame, table: Table, stored: DataFrame | None = None
) -> DataFrame:
    """Return accepted rows with `seq` and all table columns. Serial keys continue from the maximum in `stored`."""
    accepted = validated.filter(col("outcome") == ACCEPTED)
    if table.serial:
        (key,) = table.primary_key
        accepted = add_serial_key(
            accepted.drop(key), key, ["seq"], after=get_max_serial_key(stored, key)
        )
    defaults = {
        field.name: default_value(field)
        for field in table.fields
        if field.name not in accepted.columns
    }
    return accepted.withColumns(defaults).select("seq", *table.columns)


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return rejected staged rows with their original payload and a `reason`, so they can be fixed and resubmitted."""
    rejected = validated.filter(col("outcome") != ACCEPTED)
    return rejected.selectExpr(
        "seq", "statement_id", "op", "target", "payload", "outcome AS reason"
    )


def raise_on_rejected(validated: DataFrame, target: str) -> None:
    """Raise `ConstraintViolationError` if any row was rejected."""
    rejected = validated.filter(col("outcome") != ACCEPTED).select("seq", "outcome")
    raise_on_violations(rejected, f"{target} rejects some rows")


def _cast_to_field_type(df: DataFrame, field: Field) -> Column:
    value = col(field.name)
    if TEXT in (df.schema[field.name].dataType, field.stored_type):
        return parse_literal(value.cast(TEXT), field.type)
    return value.try_cast(field.stored_type)
