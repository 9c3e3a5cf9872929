"""Build a suffix array and LCP (longest common prefix) array over many sequences using only joins and windows.

Uses prefix doubling (Manber and Myers, 1993): suffixes are ranked by their first symbol, then by their first 2, 4,
8, ... symbols, each time using the rank pair of the prefix's two halves. A rank is the number of smaller suffixes,
so it is final once it is unique or the whole suffix has been compared, and that suffix needs no further ranking.
Equal pairs are aggregated before ranking to avoid skew: no task ever holds all suffixes with a given prefix.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    isnotnull,
    lead,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.documents import checkpoint_to_storage
from tallyhouse.operators.joins import skewed_lookup_join
from tallyhouse.sources.scratch import union_materialized, release

# Maximum number of ranks that a single task assigns together.
RANKS_PER_BUCKET = 1 << 21
_DIGIT_BITS = 3


class SuffixArray(NamedTuple):
    """A distributed suffix array with LCP lengths.

    `ranks` holds the `rank` of the suffix at each (`doc_id`, `at`). Equal suffixes have the same rank.
    `entries` has one row per `rank`, with its occurrence count (`copies`), its first occurrence by `doc_id` and
    `at`, its `length`, and `lcp`, the length of its longest common prefix with the previous entry.
    `band_width` is the bucket width that splits the ranks into ranges sized for a single task.
    """

    ranks: DataFrame
    entries: DataFrame
    band_width: int


def build_suffix_array(symbols_df: DataFrame, key_cols: Sequence[str]) -> SuffixArray:
    """Build the suffix array of sequences stored as one row per symbol.

    Each row has a `doc_id`, a position `at`, the remaining `length` of its sequence, and the symbol in `key_cols`.
    A document may contain multiple sequences. The symbol ordering is arbitrary but deterministic.
    """
    num_suffixes = symbols_df.count()
    num_buckets = max(
        num_suffixes // RANKS_PER_BUCKET + 1,
        int(symbols_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    bucket_width = num_suffixes // num_buckets + 1

    alphabet_df = symbols_df.groupBy(*key_cols).agg(count("*").alias("ties"))
    alphabet_df = with_running_sum(
        alphabet_df, "ties", [], pmod(xxhash64(*key_cols), lit(num_buckets)), key_cols
    )
    joined_df = skewed_lookup_join(symbols_df, alphabet_df, key_cols, "inner")
    levels = {
        1: checkpoint_to_storage(
            joined_df.selectExpr(
                "doc_id",
                "at",
                "length",
                "running_sum - ties AS rank",
                "ties",
                "1 AS depth",
            )
        )
    }
    while next_level_df := _double_prefix_ranks(
        levels[max(levels)], max(levels), bucket_width
    ):
        levels[2 * max(levels)] = next_level_df

    # Ranks never decrease. A rank first appears at the depth where its entry diverges from the previous entry.
    history_df = union_materialized(*levels.values())
    ranks_df = checkpoint_to_storage(
        history_df.groupBy("doc_id", "at", "length").agg(F.max("rank").alias("rank"))
    )
    first_occurrence = F.min(struct("doc_id", "at", "length")).alias("first")
    entries_df = (
        ranks_df.groupBy("rank")
        .agg(count("*").alias("copies"), first_occurrence)
        .select("rank", "copies", "first.*")
    )
    previous_df = entries_df.selectExpr(
        "rank + copies AS rank", "doc_id AS other_id", "at AS other_at"
    )
    divergence_df = history_df.groupBy("rank").agg(expr("min(depth) DIV 2 AS half"))
    adjacent_df = checkpoint_to_storage(
        entries_df.join(divergence_df, "rank").join(previous_df, "rank", "left")
    )
    entries_df = _with_lcp_lengths(adjacent_df, levels)
    release(adjacent_df, *levels.values())
    return SuffixArray(ranks_df.drop("length"), entries_df, bucket_width)


def with_running_sum(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    bucket: Column,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add a `running_sum` of `value_col` within each group, ordered by `bucket` and then `order_cols`.

    Each window partition covers one bucket of a group and starts with an offset row holding the total of the
    preceding buckets. The offset row sorts first because its `order_cols` are null, so they must be non-null in `df`.
    """
    bucketed_df = df.withColumn("band", bucket)
    partition_cols = [*group_cols, "band"]
    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        bucketed_df.groupBy(*partition_cols)
        .agg(F.sum(value_col).alias(value_col))
        .withColumn(value_col, F.sum(value_col).over(offset_window))
    )
    bucket_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    summed_df = bucketed_df.unionByName(
        offsets_df, allowMissingColumns=True
    ).withColumn("running_sum", F.sum(value_col).over(bucket_window))
    return summed_df.filter(isnotnull(order_cols[0])).drop("band")


def _double_prefix_ranks(
    level_df: DataFrame, depth: int, bucket_width: int
) -> DataFrame | None:
    """Refine ranks from `depth` to `2 * depth` symbols for sequences with unresolved ties, or return None if done."""
    sequence_window = Window.partitionBy("doc_id", col("at") + col("length"))
    is_unresolved = (col("ties") > 1) & (col("length") > depth)
    if level_df.filter(is_unresolved).isEmpty():
        return None
    second_half = when(
        is_unresolved, -lead("rank", depth).over(sequence_window.orderBy("at"))
    )
    paired_df = level_df.withColumns(
        {"second": second_half, "needed": bool_or(is_unresolved).over(sequence_window)}
    ).filter("needed")

    # Fully compared suffixes keep the lowest rank in their range, so the rest are ranked backwards from its end.
    pair_counts_df = paired_df.filter(is_unresolved).groupBy("rank", "second").count()
    cumulative_df = with_running_sum(
        pair_counts_df,
        "count",
        ["rank"],
        expr(f"second DIV {bucket_width}"),
        ["second"],
    )
    refined_df = skewed_lookup_join(
        paired_df, cumulative_df, ["rank", "second"]
    ).selectExpr(
        "doc_id",
        "at",
        "length",
        "coalesce(rank + ties - running_sum, rank) AS rank",
        "coalesce(count, ties) AS ties",
    )
    return checkpoint_to_storage(refined_df.withColumn("depth", lit(2 * depth)))


def _with_lcp_lengths(
    adjacent_df: DataFrame, levels: dict[int, DataFrame]
) -> DataFrame:
    """Add the `lcp` length of each pair of adjacent entries.

    The lower bound is `half`, half the depth at which the pair diverged. The remainder is computed one octal digit
    at a time, by counting the consecutive blocks (up to seven) of a lower level's depth for which both suffixes
    have the same rank at that level.
    """
    max_blocks = (1 << _DIGIT_BITS) - 1
    adjacent_df = adjacent_df.withColumn("lcp", col("half"))
    pending_df = adjacent_df.limit(0)
    for block_size in reversed(sorted(levels)[:-2:_DIGIT_BITS]):
        pending_df = pending_df.unionByName(
            adjacent_df.filter(
                col("half").between(block_size + 1, block_size << _DIGIT_BITS)
            )
        )
        probes_df = pending_df.selectExpr(
            "*",
            f"explode(sequence(0, least({max_blocks}, half DIV {block_size} - 1) - 1)) AS block",
            "stack(2, true, doc_id, at, false, other_id, other_at) AS (is_own, probe_id, start)",
        ).withColumn("probe_at", expr(f"start + lcp + block * {block_size}"))
        block_ranks_df = levels[block_size].filter(
            f"length >= {block_size} AND ties > 1"
        )
        block_ranks_df = block_ranks_df.selectExpr(
            "doc_id AS probe_id", "at AS probe_at", "rank AS name"
        )
        match_template = "max(IF(block = {0} AND is_own, name, NULL)) = max(IF(block = {0} AND NOT is_own, name, NULL))"
        when_clauses = " ".join(
            f"WHEN ({match_template.format(block)}) IS NOT TRUE THEN {block}"
            for block in range(max_blocks)
        )
        pending_df = (
            probes_df.join(block_ranks_df, ["probe_id", "probe_at"], "left")
            .groupBy(adjacent_df.columns)
            .agg(expr(f"CASE {when_clauses} ELSE {max_blocks} END AS digit"))
            .withColumn("lcp", col("lcp") + col("digit") * block_size)
            .drop("digit")
        )
    return checkpoint_to_storage(
        adjacent_df.filter("half < 2")
        .unionByName(pending_df)
        .drop("half", "other_id", "other_at")
    )
