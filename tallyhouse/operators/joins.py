"""Joins that stay parallel under key skew.

Adaptive query execution (AQE) splits a skewed partition only on the preserved side of an outer join, never in a
full join, and only when both sides come directly from a shuffle. These helpers structure joins so AQE can split
them. None of them forces a broadcast; Spark chooses one when runtime statistics show that a side is small.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    expr,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

TILE_ROWS = 2_000
MAX_INLINE_ROWS = 1_000
# Maximum number of partitions supported by Spark's serialized shuffle.
_MAX_PARTITIONS = 1 << 24

JoinKeys = str | Sequence[str]


def _as_list(on: JoinKeys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _mask_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wrap `keys` in a no-op expression to hide the existing partitioning from the optimizer."""
    return df.withColumns({key: expr(f"greatest(`{key}`, `{key}`)") for key in keys})


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: JoinKeys, how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table with at most one row per key. Join key filters are pushed down to both sides."""
    return df.join(lookup_df, _as_list(on), how)


def skewed_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: JoinKeys, how: str = "left"
) -> DataFrame:
    """Perform a `lookup_join` on skewed keys before or after an aggregation.

    If `lookup_df` was just aggregated by the join key, or the next step groups by it, Spark would share one shuffle
    between those steps and send all rows of a hot key to one task. This gives the join its own shuffles, at the
    cost of blocking pushdown of later filters on the key.
    """
    keys = _as_list(on)
    return _mask_partitioning(
        df.join(_mask_partitioning(lookup_df, keys), keys, how), keys
    )


def semi_join(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows of `left` whose key exists in `right`, without duplicating them."""
    return skewed_lookup_join(
        left, right.select(*_as_list(on)).distinct(), on, "left_semi"
    ).select(*left.columns)


def anti_join(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows of `left` whose key doesn't exist in `right`. Null keys never match."""
    return skewed_lookup_join(
        left, right.select(*_as_list(on)).distinct(), on, "left_anti"
    ).select(*left.columns)


def join_children(
    parents: DataFrame, children: DataFrame, on: JoinKeys, keep_orphans: bool = False
) -> DataFrame:
    """Return one row per parent-child pair, plus one null-padded row per parent without children.

    Equivalent to `parents LEFT JOIN children`, or to a `FULL JOIN` with `keep_orphans`. Parents without children are
    computed separately so that the children of a skewed parent can be distributed across tasks.
    """
    matched = lookup_join(children, parents, on, "left" if keep_orphans else "inner")
    return matched.unionByName(
        anti_join(parents, children, on), allowMissingColumns=True
    )


def natural_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on all common columns. Raise `ValueError` if there are none, where SQL would return a Cartesian product."""
    common_columns = [name for name in left.columns if name in right.columns]
    if not common_columns:
        raise ValueError(f"no column to join on: {left.columns} and {right.columns}")
    return left.join(right, common_columns, how)


def tiled_join(
    left: DataFrame, right: DataFrame, on: JoinKeys, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a many-to-many inner join, salting keys with high fan-out.

    Spark sizes tasks by input bytes, but many-to-many keys can produce huge output from small input. The partition
    count is therefore based on the expected output, about `tile_rows` squared rows per task. Keys that exceed this are
    salted into bands of about `tile_rows` rows per side, and each pair of bands (a tile) is shuffled as its own key.
    """
    keys = _as_list(on)
    tagged_keys = left.select(*keys, lit(True).alias("_left")).union(
        right.select(*keys, lit(False))
    )
    key_sizes = (
        tagged_keys.dropna()
        .groupBy(*keys)
        .agg(
            expr(f"count_if(_left) / {tile_rows} AS _down"),
            expr(f"count_if(!_left) / {tile_rows} AS _across"),
        )
    )
    num_tiles, max_tiles_per_key = (
        key_sizes.selectExpr("sum(_down * _across)", "max(_down * _across)")
        .fillna(0)
        .first()
    )
    num_partitions = _compute_partition_count(left, num_tiles)
    if max_tiles_per_key <= 1:
        return left.repartition(num_partitions, *keys).join(
            right.repartition(num_partitions, *keys), keys
        )

    skewed_keys = key_sizes.filter("_down * _across > 1").selectExpr(
        *keys, "ceil(_down) AS _left_bands", "ceil(_across) AS _right_bands"
    )

    def add_band_counts(df: DataFrame) -> DataFrame:
        return skewed_lookup_join(df, skewed_keys, keys).fillna(
            1, ["_left_bands", "_right_bands"]
        )

    return _join_tiles(
        add_band_counts(left), add_band_counts(right), keys, num_partitions
    )


def cross_join(
    left: DataFrame, right: DataFrame, max_inline_rows: int = MAX_INLINE_ROWS
) -> DataFrame:
    """Return the Cartesian product of `left` and `right`, for results that require every combination.

    If `right` has at most `max_inline_rows` rows, it is sent to the tasks as a single array and `left` isn't shuffled.
    Otherwise the join is distributed across the cluster in tiles.
    """
    right_count = right.count()
    if right_count <= max_inline_rows:
        right_array = right.agg(collect_list(struct(*right.columns))).scalar()
        return left.withColumn("_choices", right_array).select(
            *left.columns, inline("_choices")
        )
    left_bands = left.count() // TILE_ROWS + 1
    right_bands = right_count // max_inline_rows + 1
    band_counts = {"_left_bands": lit(left_bands), "_right_bands": lit(right_bands)}
    num_partitions = _compute_partition_count(left, left_bands * right_bands)
    return _join_tiles(
        left.withColumns(band_counts),
        right.withColumns(band_counts),
        [],
        num_partitions,
    )


def _compute_partition_count(df: DataFrame, num_tiles: float) -> int:
    """Return an explicit partition count, which prevents AQE from coalescing partitions with small input."""
    return max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        min(math.ceil(num_tiles), _MAX_PARTITIONS),
    )


def _join_tiles(
    left: DataFrame, right: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Perform a salted join of inputs that have `_left_bands` and `_right_bands` columns.

    Each row is hashed to one band of its own side and replicated across all bands of the other side.
    """
    tile_keys = [*keys, "_left_band", "_right_band"]

    def partition_by_tile(df: DataFrame, side: str, other_side: str) -> DataFrame:
        data_columns = df.drop("_left_bands", "_right_bands").columns
        salted = df.select(
            *data_columns,
            pmod(xxhash64(*data_columns), f"_{side}_bands").alias(f"_{side}_band"),
            expr(
                f"explode(sequence(0L, _{other_side}_bands - 1)) AS _{other_side}_band"
            ),
        )
        return salted.repartition(num_partitions, *tile_keys)

    joined = partition_by_tile(left, "left", "right").join(
        partition_by_tile(right, "right", "left"), tile_keys
    )
    return joined.drop("_left_band", "_right_band")
