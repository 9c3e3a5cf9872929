"""Skew-resistant running totals and serial keys that avoid sending a whole group to one task.

A window function sorts each group in a single task, and global row numbering treats the table as one group. This
module instead range-partitions the sort order into slices at sampled boundaries. A window runs within each slice,
and the few groups that span a boundary add an offset from their earlier slices. The rows are shuffled once.

A row's slice depends only on its values, so results are deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    broadcast,
    col,
    collect_list,
    expr,
    from_json,
    get,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

# Sampled slices vary in size, so use several per partition to balance the load.
SLICES_PER_PARTITION = 6
SLICE_ROWS = 2_000_000
# Maximum number of boundaries collected to the driver. Any finer boundaries stay on the executors.
MAX_CUTS = 16_384

_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each entry in `totals` with its cumulative sum per group, including the current row.

    `order` is ascending and must be unique within a group, and the summed values must not be null. Null group keys
    form their own group. `df` is scanned several times, so materialize it if it is expensive to compute.
    """
    sliced_df, boundary_count = _assign_slices(df, group_cols, order)
    # A struct makes the join key null-safe.
    group_key = struct(*group_cols, isnull("_slice")).alias("_owner")

    preceding_slices_window = (
        Window.partitionBy("_owner")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        sliced_df.filter("_is_cut")
        .groupBy(group_key, "_slice")
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            "_owner",
            "_slice",
            *(
                F.sum(name).over(preceding_slices_window).alias(f"_before_{name}")
                for name in totals
            ),
        )
    )

    slice_window = (
        Window.partitionBy("_slice", *group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_sums_df = sliced_df.withColumns(
        {name: F.sum(value).over(slice_window) for name, value in totals.items()}
    )
    # `offsets_df` has at most two rows per boundary.
    return (
        partial_sums_df.withColumn("_owner", group_key)
        .join(
            broadcast(offsets_df) if boundary_count <= MAX_CUTS else offsets_df,
            ["_owner", "_slice"],
            "left",
        )
        .select(
            *df.columns,
            *(
                (col(name) + zeroifnull(f"_before_{name}")).alias(name)
                for name in totals
            ),
        )
    )


def add_serial_key(
    df: DataFrame, name: str, order: Sequence[str], after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at `after + 1`, sorted by `order`, which must be a unique key."""
    return add_running_totals(df, [], order, {name: lit(1)}).withColumn(
        name, col(name) + after
    )


def get_max_serial_key(stored: DataFrame | None, name: str) -> int:
    """Return the highest serial key in a table, or 0 if the table is empty or doesn't exist yet."""
    return 0 if stored is None else stored.agg(F.max(name)).first()[0] or 0


def _assign_slices(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return `df` with slice assignments, along with the number of boundaries.

    `_is_cut` flags rows whose group contains a boundary. Only those rows get a `_slice`, increasing in sort order.
    """
    keyed_df = df.withColumn(
        "_point", struct(xxhash64(lit(0), *group_cols).alias("_hash"), *order)
    )
    row_count = df.count()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_slices = min(
        max(SLICES_PER_PARTITION * num_partitions, row_count // SLICE_ROWS),
        max(row_count, 1),
    )

    samples = (
        keyed_df.filter(_is_sampled(row_count, min(target_slices, MAX_CUTS // 2)))
        .orderBy(xxhash64("_point"))
        .select(
            col("_point._hash").alias("hash"),
            to_json("_point", _MICROSECOND_TIMESTAMP_OPTIONS).alias("text"),
        )
        .take(MAX_CUTS)
    )
    boundaries_json = lit(f"[{','.join(sample.text for sample in samples)}]")
    boundaries = sort_array(
        from_json(
            boundaries_json,
            ArrayType(keyed_df.schema["_point"].dataType),
            _MICROSECOND_TIMESTAMP_OPTIONS,
        )
    )
    has_boundary = expr(
        f"_point._hash IN ({', '.join({f'{sample.hash}L' for sample in samples}) or 'NULL'})"
    )
    slice_id = _count_boundaries_up_to(col("_point"), boundaries, len(samples))
    boundary_count = len(samples)

    if target_slices > MAX_CUTS // 2:
        keyed_df = keyed_df.withColumn("_stretch", slice_id.cast("long"))
        fine_boundaries = keyed_df.filter(
            _is_sampled(row_count, target_slices)
        ).groupBy("_stretch")
        fine_boundaries = materialize(
            fine_boundaries.agg(sort_array(collect_list("_point")).alias("_cuts"))
        )
        max_fine_count, total_fine_count = (
            fine_boundaries.selectExpr("max(size(_cuts))", "sum(size(_cuts))")
            .fillna(0)
            .first()
        )
        keyed_df = lookup_join(keyed_df, fine_boundaries, "_stretch")
        has_boundary |= array_contains("_cuts._hash", col("_point._hash"))
        slice_id = col("_stretch") * (max_fine_count + 1) + _count_boundaries_up_to(
            col("_point"), col("_cuts"), max_fine_count
        )
        boundary_count += total_fine_count
    sliced_df = keyed_df.withColumns(
        {"_is_cut": has_boundary, "_slice": when(has_boundary, slice_id)}
    )
    return sliced_df.drop("_point", "_stretch", "_cuts"), boundary_count


def _is_sampled(row_count: int, sample_size: int) -> Column:
    return pmod(xxhash64("_point"), lit(max(row_count // sample_size, 1))) == 0


def _count_boundaries_up_to(
    sort_key: Column, boundaries: Column, boundary_count: int
) -> Column:
    """Count the sorted boundaries that are less than or equal to `sort_key`, using binary search.

    This is a single expression because one projection per step makes the optimizer's work grow exponentially.
    """
    steps = lit(
        [1 << power for power in reversed(range(max(boundary_count, 1).bit_length()))]
    )

    def binary_search(value: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(get(boundaries, index + step) <= value, index + step).otherwise(
                index
            )

        return aggregate(steps, lit(-1), advance) + 1

    # Bind the sort key as a lambda argument so it is evaluated once rather than at every step.
    return transform(array(sort_key), binary_search)[0]
