"""Find rows in stored tables that violate their declared constraints.

Unlike a database, which fails on the first violation, these checks report all of them in a fixed number of passes.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    expr,
    inline,
    isnull,
    lit,
    struct,
    to_json,
    zeroifnull,
)
from pyspark.sql.types import CharType, VarcharType

from tallyhouse.errors import ConstraintViolationError
from tallyhouse.functions.literals import literal_error_reason
from tallyhouse.functions.logic import (
    any_of,
    first_matching_label,
    is_true,
    matching_labels,
)
from tallyhouse.operators.joins import skewed_lookup_join
from tallyhouse.schema import ForeignKey, Table


def get_check_violations(table: Table) -> list[tuple[str, Column]]:
    """Return the name and violation condition of each check constraint. A check that evaluates to null passes."""
    return [(check.name, is_true(~expr(check.condition))) for check in table.checks]


def has_null(columns: Sequence[str]) -> Column:
    return any_of(isnull(name) for name in columns)


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the `key` values that are invalid as a primary key, with `kind` (`null_key` or `duplicate`) and count."""
    kind = first_matching_label(
        [("null_key", has_null(key)), ("duplicate", col("count") > 1)]
    )
    counts_df = df.groupBy(*key).count()
    return counts_df.select(
        *key, kind.alias("kind"), col("count").alias("row_count")
    ).filter("kind IS NOT NULL")


def find_subsequent_duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose fully non-null `key` appeared earlier in `seq` order, with its first occurrence `first_seq`."""
    non_null_df = df.filter(~has_null(key))
    duplicate_keys = non_null_df.groupBy(*key).agg(
        F.min("seq").alias("first_seq"), count("*").alias("_rows")
    )
    duplicate_keys = duplicate_keys.filter("_rows > 1").drop("_rows")
    return skewed_lookup_join(non_null_df, duplicate_keys, key, "inner").filter(
        "seq > first_seq"
    )


def find_orphans(
    child_df: DataFrame, key: ForeignKey, parent_df: DataFrame
) -> DataFrame:
    """Return the child rows whose non-null foreign key has no matching parent."""
    parent_keys = parent_df.select(col(key.parent_column).alias(key.column))
    return skewed_lookup_join(
        child_df.filter(col(key.column).isNotNull()),
        parent_keys,
        key.column,
        "left_anti",
    )


def violations(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one row per constraint violation: `table_name`, `row_key`, `kind` and `rule`.

    `row_key` is the primary key as a comma-separated string, or the whole row as JSON if the table has no primary
    key. Every parent table referenced by a foreign key must be in `tables`.
    """
    dfs_by_name = {table.name: df for table, df in tables.items()}
    violation_dfs = [
        part
        for table, df in tables.items()
        for part in _find_table_violations(table, df, dfs_by_name)
    ]
    return reduce(DataFrame.union, violation_dfs)


def count_violations(violations_df: DataFrame, tables: Iterable[Table]) -> DataFrame:
    """Count the `violations` of every declared rule, including zeros so that a clean result shows what was checked."""
    rules = []
    for table in tables:
        rules += [
            (table.name, kind, name) for kind, name, _ in _get_row_level_rules(table)
        ]
        rules += [(table.name, kind, key.name) for kind, key in table.keys]
        rules += [(table.name, "foreign_key", key.column) for key in table.foreign_keys]
    rule_columns = ["table_name", "kind", "rule"]
    rules_df = violations_df.sparkSession.createDataFrame(rules, rule_columns)
    counts_df = rules_df.join(
        violations_df.groupBy(*rule_columns).count(), rule_columns, "left"
    )
    return counts_df.select(*rule_columns, zeroifnull("count").alias("violations"))


def raise_on_violations(invalid_df: DataFrame, message: str) -> None:
    """Raise `ConstraintViolationError` with an example row if `invalid_df` is not empty."""
    if (example := invalid_df.first()) is not None:
        raise ConstraintViolationError(f"{message}, for example {example.asDict()}")


def _violation_label(kind: str, rule: str) -> Column:
    return struct(lit(kind).alias("kind"), lit(rule).alias("rule"))


def _get_row_level_rules(table: Table) -> list[tuple[str, str, Column]]:
    """Return the kind, name and violation condition of each rule that can be evaluated on a single row."""
    sized_fields = [
        field
        for field in table.fields
        if isinstance(field.type, VarcharType | CharType)
    ]
    return [
        *(("not_null", name, isnull(name)) for name in table.required),
        *(
            ("check", name, is_violated)
            for name, is_violated in get_check_violations(table)
        ),
        *(
            (
                "too_long",
                field.name,
                literal_error_reason(col(field.name), field.type).isNotNull(),
            )
            for field in sized_fields
        ),
    ]


def _find_table_violations(
    table: Table, df: DataFrame, dfs_by_name: Mapping[str, DataFrame]
) -> list[DataFrame]:
    row_key = (
        concat_ws(",", *table.primary_key)
        if table.primary_key
        else to_json(struct(*table.columns))
    )

    def to_violations(source_df: DataFrame, labels: Column) -> DataFrame:
        return source_df.select(
            lit(table.name).alias("table_name"),
            row_key.alias("row_key"),
            inline(labels),
        )

    row_rules = [
        (_violation_label(kind, name), is_violated)
        for kind, name, is_violated in _get_row_level_rules(table)
    ]
    violation_dfs = [to_violations(df, matching_labels(row_rules))] if row_rules else []
    for kind, key in table.keys:
        duplicate_keys = find_key_violations(df, key.columns).filter(
            "kind = 'duplicate'"
        )
        violation_dfs.append(
            to_violations(
                skewed_lookup_join(df, duplicate_keys, key.columns, "left_semi"),
                array(_violation_label(kind, key.name)),
            )
        )
    for key in table.foreign_keys:
        violation_dfs.append(
            to_violations(
                find_orphans(df, key, dfs_by_name[key.parent]),
                array(_violation_label("foreign_key", key.column)),
            )
        )
    return violation_dfs
