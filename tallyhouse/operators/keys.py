"""Resolve unique key conflicts for rows inserted in `seq` order. Only key columns are shuffled."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    collect_list,
    exists,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.logic import any_of, first_matching_label, is_true
from tallyhouse.operators.constraints import has_null
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import lookup_join, skewed_lookup_join, semi_join
from tallyhouse.operators.running import add_running_totals
from tallyhouse.schema import Table
from tallyhouse.sources.scratch import (
    materialize,
    materialize_step,
    replace_materialized,
)

# Maximum number of rows per conflict chain to resolve sequentially in one iteration.
CHAIN_ROWS = 4_000


def find_key_conflicts(
    df: DataFrame, table: Table, stored: DataFrame | None, can_reserve_keys: Column
) -> DataFrame:
    """Return the `seq` of each row with a key conflict, with the first violated constraint type as `_clash`.

    A key conflicts if it exists in `stored` or in an earlier row that reserved all of its keys. Rows for which
    `can_reserve_keys` is false are checked for conflicts but don't reserve any keys.
    """
    keys = {f"_taken_{index}": key.columns for index, (_, key) in enumerate(table.keys)}
    key_columns = dict.fromkeys(column for key in keys.values() for column in key)
    df = batch = df.select("seq", *key_columns, can_reserve_keys.alias("_can_hold"))
    if stored is None:
        df = df.withColumns(dict.fromkeys(keys, lit(False)))
    else:
        for flag_column, key in keys.items():
            # The semi-join can broadcast a small batch, so a large stored table is scanned but not shuffled.
            df = skewed_lookup_join(
                df,
                semi_join(
                    stored.select(*key, lit(True).alias(flag_column)), batch, key
                ),
                key,
            )
        df = materialize(df.fillna(False, list(keys)))

    contenders = df.filter(col("_can_hold") & ~any_of(map(col, keys))).select(
        "seq", *key_columns
    )
    winners = _resolve_key_winners(contenders, list(keys.values()))
    for flag_column, key in keys.items():
        df = skewed_lookup_join(
            df, winners.select(*key, col("seq").alias("_holder")), key
        )
        df = df.withColumn(flag_column, expr(f"{flag_column} OR _holder < seq")).drop(
            "_holder"
        )
    conflict_type = first_matching_label(
        (kind, col(flag_column)) for (kind, _), flag_column in zip(table.keys, keys)
    )
    return df.select("seq", conflict_type.alias("_clash")).filter("_clash IS NOT NULL")


def _min_seq_by_key(df: DataFrame, key: Sequence[str], name: str) -> DataFrame:
    return df.groupBy(*key).agg(F.min("seq").alias(name))


def _resolve_key_winners(
    contenders: DataFrame, keys: Sequence[Sequence[str]]
) -> DataFrame:
    """Return the `seq` and key columns of the rows that satisfy all unique constraints when inserted in order.

    With multiple keys, the first row for a key doesn't always win: it may conflict on another key, leaving this one
    available to a later row. Each iteration accepts the rows that are first on all their keys and drops the rows that
    conflict with them. This resolves any number of duplicates of one key at once, leaving only chains of rows linked
    by different keys. When an iteration fails to halve the remaining rows, the earliest `CHAIN_ROWS` rows of each
    chain are resolved sequentially.
    """
    if len(keys) == 1:
        return _min_seq_by_key(contenders, keys[0], "seq")
    contenders = contenders.filter(any_of(~has_null(key) for key in keys))
    winners = []
    remaining_count = math.inf
    is_stalled = False
    while remaining_count:
        winners.append(
            materialize_step(
                _resolve_conflict_chains if is_stalled else _filter_first_on_all_keys,
                contenders,
                keys,
            )
        )
        contenders = replace_materialized(
            contenders, _drop_conflicting_candidates(contenders, winners[-1], keys)
        )
        remaining_count, prev_remaining_count = contenders.count(), remaining_count
        is_stalled = remaining_count > prev_remaining_count / 2
    return reduce(DataFrame.unionByName, winners)


def _filter_first_on_all_keys(
    contenders: DataFrame, keys: Sequence[Sequence[str]]
) -> DataFrame:
    winners = contenders
    for key in keys:
        winners = skewed_lookup_join(
            winners, _min_seq_by_key(contenders, key, "_first"), key
        )
        winners = winners.filter("_first IS NULL OR _first = seq").drop("_first")
    return winners


def _drop_conflicting_candidates(
    contenders: DataFrame, winners: DataFrame, keys: Sequence[Sequence[str]]
) -> DataFrame:
    for key in keys:
        contenders = lookup_join(contenders, winners, key, "left_anti")
    return contenders


def _resolve_conflict_chains(
    contenders: DataFrame, keys: Sequence[Sequence[str]]
) -> DataFrame:
    """Return the winners among each chain's earliest rows. Chains share no keys, so they are resolved in parallel."""
    key_matches = (
        skewed_lookup_join(
            contenders, _min_seq_by_key(contenders, key, "target"), key, "inner"
        )
        for key in keys
    )
    edges = reduce(
        DataFrame.union,
        (matches.selectExpr("seq AS source", "target") for matches in key_matches),
    )
    with_chain_id = materialize(
        contenders.join(connected_components(edges).toDF("seq", "_chain"), "seq")
    )
    earliest = add_running_totals(
        with_chain_id, ["_chain"], ["seq"], {"_place": lit(1)}
    ).filter(col("_place") <= CHAIN_ROWS)

    def append_if_unique(accepted: Column, row: Column) -> Column:
        def conflicts_with(winner: Column) -> Column:
            return is_true(
                any_of(
                    reduce(operator.and_, (winner[name] == row[name] for name in key))
                    for key in keys
                )
            )

        return when(exists(accepted, conflicts_with), accepted).otherwise(
            array_append(accepted, row)
        )

    sorted_rows = sort_array(
        collect_list(struct(*with_chain_id.drop("_chain").columns))
    )
    chains = earliest.groupBy("_chain").agg(sorted_rows.alias("_rows"))
    return chains.select(
        inline(aggregate("_rows", F.slice("_rows", 1, 0), append_if_unique))
    )
