"""Merge an ordered change log of inserts, updates and deletes into a keyed table.

The log is not replayed row by row. Each key's final row is derived from three values that all support partial
aggregation: its last delete, its first insert after that delete, and the last value set for each column. This
scales to any number of changes per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from tallyhouse.functions.logic import first_matching_label
from tallyhouse.operators.constraints import has_null
from tallyhouse.operators.inserts import ACCEPTED
from tallyhouse.operators.joins import (
    lookup_join,
    skewed_lookup_join,
    semi_join,
    anti_join,
)
from tallyhouse.operators.running import add_running_totals
from tallyhouse.operators.staging import payload_has_column
from tallyhouse.schema import Table
from tallyhouse.sources.scratch import materialize, replace_materialized


def validate_changes(
    changes_df: DataFrame,
    table: Table,
    stored_df: DataFrame,
    allowed_ops: Sequence[str],
) -> DataFrame:
    """Add an `outcome` column with the result of applying each parsed change to `stored_df` in `seq` order.

    The outcome is the first match among `unreadable`, `op_not_allowed`, `not_null` (the key is missing),
    `superseded` (the key is deleted later), `primary_key` (an insert of a key that exists at that point),
    `no_such_row` (an update of a key that doesn't) and `accepted`. Only the primary key is enforced.
    """
    key_cols = list(table.primary_key)
    error_checks = [
        ("unreadable", ~col("readable")),
        ("op_not_allowed", ~col("op").isin(*allowed_ops)),
        ("not_null", has_null(key_cols)),
    ]
    changes_df = materialize(
        changes_df.withColumn("_fault", first_matching_label(error_checks))
    )
    valid_df = changes_df.filter("_fault IS NULL")

    if "delete" in allowed_ops:
        last_deletes_df = (
            valid_df.filter("op = 'delete'")
            .groupBy(*key_cols)
            .agg(F.max("seq").alias("_deleted_at"))
        )
        valid_df = skewed_lookup_join(valid_df, last_deletes_df, key_cols)
    else:
        valid_df = valid_df.withColumn("_deleted_at", lit(None).cast("long"))
    key_history_df = (
        valid_df.groupBy(*key_cols, "_deleted_at")
        .agg(
            expr(
                "min(seq) FILTER (WHERE op = 'insert' AND (seq < _deleted_at) IS NOT TRUE) AS _inserted_at"
            )
        )
        .join(
            semi_join(
                stored_df.select(*key_cols, lit(True).alias("_stored")),
                changes_df,
                key_cols,
            ),
            key_cols,
            "left",
        )
    )
    key_exists = expr("(_stored AND _deleted_at IS NULL OR seq > _inserted_at) IS TRUE")
    conflict_checks = [
        ("superseded", expr("seq < _deleted_at")),
        ("primary_key", (col("op") == "insert") & key_exists),
        ("no_such_row", (col("op") == "update") & ~key_exists),
    ]
    validated_df = skewed_lookup_join(changes_df, key_history_df, key_cols).withColumn(
        "outcome", coalesce("_fault", first_matching_label(conflict_checks, ACCEPTED))
    )
    return materialize(
        validated_df.drop("_fault", "_deleted_at", "_inserted_at", "_stored")
    )


def apply_changes(
    validated_df: DataFrame, table: Table, stored_df: DataFrame
) -> DataFrame:
    """Merge accepted changes into `stored_df`, labeling each row's `change` as inserted, updated or unchanged.

    An update sets only the columns in its payload. `stored_df` may have columns that `table` lacks, for example
    when writing through a view; those columns keep their values and are null in inserted rows.
    """
    key_cols = list(table.primary_key)
    value_cols = [name for name in table.columns if name not in key_cols]
    is_insert = col("op") == "insert"
    # Wrap values in a struct to distinguish an explicit null from a column that no change set.
    latest_value_aggs = [
        max_by(
            struct(name), when(is_insert | payload_has_column(name), col("seq"))
        ).alias(f"_set_{name}")
        for name in value_cols
    ]
    net_changes_df = (
        validated_df.filter(col("outcome") == ACCEPTED)
        .groupBy(*key_cols)
        .agg(
            bool_or(is_insert).alias("_inserted"),
            expr("bool_or(op = 'delete') AS _deleted"),
            *latest_value_aggs,
        )
    )

    inserted_df = net_changes_df.filter("_inserted").selectExpr(
        *key_cols,
        *(f"_set_{name}.{name}" for name in value_cols),
        "'inserted' AS change",
    )
    retained_df = (
        stored_df.join(net_changes_df, key_cols, "left")
        .filter("_deleted IS NOT TRUE")
        .withColumns(
            {
                name: expr(f"nvl2(_set_{name}, _set_{name}.{name}, {name})")
                for name in value_cols
            }
        )
        .select(
            *stored_df.columns, expr("nvl2(_deleted, 'updated', 'unchanged') AS change")
        )
    )
    return retained_df.unionByName(inserted_df, allowMissingColumns=True)


def build_row_versions(
    validated_df: DataFrame, table: Table, stored_df: DataFrame
) -> DataFrame:
    """Build each row's version history (SCD Type 2) from the accepted inserts and updates.

    `version` starts at 1, and `previous` holds the prior version as a struct. A version is valid from `from_seq`
    (null for a stored row) until `to_seq`, where the next one starts. No-op updates don't create a version. Values
    are forward-filled by numbering the changes that set them, which avoids sending all of a key's rows to one task.
    """
    key_cols = list(table.primary_key)
    value_cols = [name for name in table.columns if name not in key_cols]
    set_flags = {
        f"_sets_{name}": (col("op") == "insert") | payload_has_column(name)
        for name in value_cols
    }
    changes_df = (
        validated_df.filter(col("outcome") == ACCEPTED)
        .withColumns(set_flags)
        .select(*table.columns, "seq", *set_flags)
    )
    stored_df = stored_df.select(*table.columns)
    events_df = semi_join(stored_df, changes_df, key_cols).unionByName(
        changes_df, allowMissingColumns=True
    )
    events_df = materialize(events_df.fillna(True, list(set_flags)))

    set_counts = {
        f"_setter_{name}": col(f"_sets_{name}").cast("int") for name in value_cols
    }
    states_df = numbered_df = replace_materialized(
        events_df,
        add_running_totals(
            events_df, key_cols, ["seq"], {"_step": lit(1), **set_counts}
        ),
    )
    for name in value_cols:
        fill_values_df = numbered_df.filter(f"_sets_{name}").select(
            *key_cols, f"_setter_{name}", name
        )
        states_df = lookup_join(
            states_df.drop(name), fill_values_df, [*key_cols, f"_setter_{name}"]
        )
    states_df = replace_materialized(
        numbered_df,
        states_df.select(*key_cols, "seq", "_step", struct(*value_cols).alias("_row")),
    )

    previous_states_df = states_df.selectExpr(
        *key_cols, "_step + 1 AS _step", "_row AS previous"
    )
    version_starts_df = replace_materialized(
        states_df,
        lookup_join(states_df, previous_states_df, [*key_cols, "_step"]).filter(
            "NOT _row <=> previous"
        ),
    )
    versions_df = replace_materialized(
        version_starts_df,
        add_running_totals(version_starts_df, key_cols, ["seq"], {"version": lit(1)}),
    )
    version_ends_df = versions_df.selectExpr(
        *key_cols, "version - 1 AS version", "seq AS to_seq"
    )
    changed_df = lookup_join(
        versions_df, version_ends_df, [*key_cols, "version"]
    ).selectExpr(
        *key_cols,
        "int(version) AS version",
        "_row.*",
        "previous",
        "seq AS from_seq",
        "to_seq",
    )
    unchanged_df = anti_join(stored_df, changes_df, key_cols).withColumn(
        "version", lit(1)
    )
    return changed_df.unionByName(unchanged_df, allowMissingColumns=True)
