"""Parse raw write statements into typed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    map_contains_key,
    map_from_arrays,
    when,
)

from tallyhouse.functions.jsontext import explode_object
from tallyhouse.functions.literals import parse_literal, literal_error_reason
from tallyhouse.schema import BIGINT, TEXT, TIMESTAMP, Field, Table

# One raw row of a write statement. `payload` is a JSON object mapping column names to literals.
# A row may be delivered more than once; rows with the same `seq` are duplicates.
STAGED_CHANGES = Table(
    "staged_changes",
    [
        Field("seq", BIGINT, required=True),
        Field("statement_id", BIGINT, required=True),
        Field("issued_at", TIMESTAMP, required=True),
        Field("op", TEXT, required=True),
        Field("target", TEXT, required=True),
        Field("payload", TEXT),
    ],
)

_RAW_COLUMNS = ("seq", "statement_id", "op", "target", "payload")


def get_quarantine_table_name(target: str) -> str:
    """Return the name of the quarantine table that holds a target's rejected staged rows."""
    return f"{target}_quarantine"


def parse_staged_changes(
    changes_df: DataFrame, table: Table, ops: Sequence[str] | None = ("insert",)
) -> DataFrame:
    """Deduplicate the table's staged rows with the given `ops` (all if `None`) and cast them to its schema.

    Besides the table's columns, the result has the raw staging columns, the payload parsed into the `literals` map,
    and `readable`, which is true only if every literal could be cast. An omitted column takes its default; an
    explicit null stays null.
    """
    fields = table.without_serial().fields
    typed_df = _extract_literals(changes_df, table, ops).withColumns(
        {field.name: _get_value_or_default(field) for field in fields}
    )
    all_parsed_sql = " AND ".join(
        f"(`_sent_{field.name}` IS NULL OR `{field.name}` IS NOT NULL)"
        for field in fields
    )
    is_readable = expr(f"literals IS NOT NULL AND {all_parsed_sql} AS readable")
    return typed_df.select(
        *_RAW_COLUMNS, "literals", *(field.name for field in fields), is_readable
    )


def find_literal_errors(changes_df: DataFrame, table: Table) -> DataFrame:
    """Return one row of `seq`, `column_name` and `kind` for each parse error in the staged inserts."""
    error_reasons = {
        field.name: literal_error_reason(_get_literal_column(field), field.type)
        for field in table.without_serial().fields
    }
    error_reasons["payload"] = when(col("literals").isNull(), "bad_literal")
    return (
        _extract_literals(changes_df, table, ["insert"])
        .select(
            "seq",
            explode(
                map_from_arrays(
                    lit(list(error_reasons)), array(*error_reasons.values())
                )
            ),
        )
        .toDF("seq", "column_name", "kind")
        .filter("kind IS NOT NULL")
    )


def payload_has_column(name: str) -> Column:
    """Check whether a parsed change's payload contains the column, even as an explicit null."""
    return map_contains_key("literals", name)


def _extract_literals(
    changes_df: DataFrame, table: Table, ops: Sequence[str] | None
) -> DataFrame:
    filtered_df = changes_df.filter(col("target") == table.name)
    if ops is not None:
        filtered_df = filtered_df.filter(col("op").isin(*ops))
    literals = explode_object(col("payload")).alias("literals")
    # Extract each literal only once, because a map lookup is a linear scan.
    literal_cols = {
        f"_sent_{name}": expr(f"literals['{name}']")
        for name in table.without_serial().columns
    }
    return (
        filtered_df.select(*_RAW_COLUMNS)
        .distinct()
        .select(*_RAW_COLUMNS, literals)
        .withColumns(literal_cols)
    )


def _get_literal_column(field: Field) -> Column:
    return col(f"_sent_{field.name}")


def _get_value_or_default(field: Field) -> Column:
    value = parse_literal(_get_literal_column(field), field.type)
    if field.default is None:
        return value
    return when(payload_has_column(field.name), value).otherwise(
        expr(field.default).cast(field.stored_type)
    )
