"""Approve or reject ordered requests against an account balance and a daily limit.

A running sum can't do this, because a rejected request must not consume the balance or the limit. Requests are
therefore replayed sequentially, in slices of at most `slice_rows` requests regardless of sender skew.

A request has a unique `seq`, a `sender`, a `day`, a `receiver` and these `decimal(38,2)` amounts:

- `debit`, `credit` and `spend`: the amounts debited from the sender, credited to the receiver and counted
  against the daily limit.
- `funds_slack` and `limit_slack`: the most that earlier requests may have used of the balance and of the limit
  for this request to be granted. Null means unlimited.

The settlement functions add a `verdict` column. They scan their input several times, so pass a materialized table.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when, zeroifnull

from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import lookup_join, skewed_lookup_join, semi_join
from tallyhouse.operators.running import add_running_totals
from tallyhouse.operators.updates import update_where
from tallyhouse.sources.layout import cluster_by_range
from tallyhouse.sources.scratch import (
    materialize,
    materialize_step,
    release,
    replace_materialized,
)

GRANTED, OVER_LIMIT, OVER_FUNDS = 0, 1, 2
SLICE_ROWS = 50_000
# Initial budget of full speculative replays of a long queue. Beyond that, lookahead depends on the slices finalized.
GUESSED_WALKS = 4
# Fall back from per-account replay once more than this many iterations fail to halve the number of changes.
STALLED_PASSES = 3

_SLICE_KEY_COLUMNS = ["_group", "_slice"]


def standalone_verdict() -> Column:
    """Return the verdict for a request evaluated in isolation."""
    return (
        when(col("limit_slack") < 0, OVER_LIMIT)
        .when(col("funds_slack") < 0, OVER_FUNDS)
        .otherwise(GRANTED)
    )


def deduct_usage(requests: DataFrame, usage: DataFrame) -> DataFrame:
    """Reduce each request's slack by the `debit` (per sender) and `spend` (per sender and day) in `usage`."""
    debit_totals = usage.groupBy("sender").agg(F.sum("debit").alias("_drawn"))
    daily_spend = usage.selectExpr("sender", "day", "spend AS _spent")
    remaining_slack = {
        "funds_slack": expr("funds_slack - coalesce(_drawn, 0)"),
        "limit_slack": expr("limit_slack - coalesce(_spent, 0)"),
    }
    with_usage = skewed_lookup_join(
        skewed_lookup_join(requests, debit_totals, "sender"),
        daily_spend,
        ["sender", "day"],
    )
    return with_usage.withColumns(remaining_slack).select(*requests.columns)


def settle(requests: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Settle requests in `seq` order. Incoming credits can't be spent, so senders are independent."""
    guessed = requests.withColumns({"_group": col("sender"), "verdict": lit(GRANTED)})
    return _replay_queues(guessed, slice_rows, credits=False)


def settle_with_credits(requests: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Settle requests in `seq` order, allowing incoming credits to be spent immediately.

    Credits only increase a balance, so verdicts are already final for senders with sufficient funds without them.
    The remaining (open) accounts are replayed in parallel whenever one of their incoming payments changes, until a
    fixed point is reached. Typical workloads converge in a few progressively smaller iterations. Long dependency
    chains stall convergence; the fallback replays each connected component of accounts as its own queue.
    """
    without_credits = materialize_step(settle, requests, slice_rows)
    underfunded = (
        without_credits.filter(col("verdict") == OVER_FUNDS)
        .select("sender", lit(True))
        .distinct()
    )
    flagged = skewed_lookup_join(
        without_credits, underfunded.toDF("sender", "_open"), "sender"
    )
    flagged = skewed_lookup_join(
        flagged, underfunded.toDF("receiver", "_to_open"), "receiver"
    ).fillna(False, ["_open", "_to_open"])
    guessed = replace_materialized(
        without_credits, flagged.withColumn("_is_news", _is_granted() & col("_to_open"))
    )

    stall_count, prev_change_count = 0, math.inf
    while change_count := guessed.filter("_is_news").count():
        stall_count = stall_count + (change_count > prev_change_count / 2)
        prev_change_count = change_count
        if stall_count > STALLED_PASSES:
            guessed = _replay_by_group(guessed, slice_rows)
            break
        stale = guessed
        guessed = materialize_step(_replay_by_account, guessed, slice_rows)
        release(stale)
    return guessed.select(*requests.columns, "verdict")


def _is_granted() -> Column:
    return col("verdict") == GRANTED


def _replay_by_account(guessed: DataFrame, slice_rows: int) -> DataFrame:
    """Replay each account whose incoming payments changed, using the credits implied by the provisional verdicts."""
    affected_accounts = (
        guessed.filter("_is_news")
        .selectExpr("receiver AS sender", "true AS _informed")
        .distinct()
    )
    flagged = skewed_lookup_join(guessed, affected_accounts, "sender")
    is_self_transfer = col("sender") == col("receiver")
    outgoing = flagged.filter("_informed").withColumns(
        {"_was_granted": _is_granted(), "_debit": col("debit")}
    )
    credit_entries = guessed.filter(_is_granted() & ~is_self_transfer).selectExpr(
        "seq", "receiver AS sender", "-credit AS debit", "0 AS spend"
    )
    entries = update_where(
        outgoing, is_self_transfer, {"debit": expr("debit - credit")}
    ).unionByName(
        semi_join(credit_entries, affected_accounts, "sender"), allowMissingColumns=True
    )
    affects_receiver = (
        (_is_granted() != col("_was_granted")) & col("_to_open") & ~is_self_transfer
    )
    replayed = settle(materialize(entries), slice_rows).filter("_informed")
    replayed = replayed.withColumns(
        {"debit": col("_debit"), "_is_news": affects_receiver}
    )
    unchanged = flagged.filter("_informed IS NULL").withColumn("_is_news", lit(False))
    return replayed.select(guessed.columns).union(unchanged.select(guessed.columns))


def _replay_by_group(guessed: DataFrame, slice_rows: int) -> DataFrame:
    """Replay each connected component of open accounts as one queue, including its finalized incoming payments."""
    open_requests = guessed.filter("_open")
    components = connected_components(
        open_requests.selectExpr(
            "sender AS source", "IF(_to_open, receiver, sender) AS target"
        )
    )
    final_credits = guessed.filter(~col("_open") & col("_to_open") & _is_granted())
    final_credits = update_where(
        final_credits,
        lit(True),
        dict.fromkeys(["funds_slack", "limit_slack"], lit(None)),
    )
    entries = open_requests.union(final_credits).withColumn(
        "_account", expr("IF(_open, sender, receiver)")
    )
    grouped = materialize(
        skewed_lookup_join(
            entries, components.toDF("_account", "_group"), "_account"
        ).drop("_account")
    )
    return (
        _replay_queues(grouped, slice_rows, credits=True)
        .filter("_open")
        .unionByName(guessed.filter("NOT _open"))
    )


def _replay_queues(guessed: DataFrame, slice_rows: int, credits: bool) -> DataFrame:
    """Replay independent queues keyed by `_group`: short queues in one pass, long queues speculatively in slices."""
    large_groups = (
        guessed.groupBy("_group")
        .count()
        .filter(col("count") > slice_rows)
        .select("_group")
    )
    slice_results = []
    if not large_groups.isEmpty():
        large_groups = materialize(large_groups)
        slice_results = _replay_in_slices(
            materialize(lookup_join(guessed, large_groups, "_group", "left_semi")),
            slice_rows,
            credits,
        )
        guessed = lookup_join(guessed, large_groups, "_group", "left_anti")
    return reduce(
        DataFrame.unionByName,
        slice_results,
        _walk(guessed.withColumn("_slice", lit(0)), credits),
    ).drop(*_SLICE_KEY_COLUMNS)


def _replay_in_slices(
    guessed: DataFrame, slice_rows: int, credits: bool
) -> list[DataFrame]:
    """Correct provisional verdicts by replaying slices in parallel. Return DataFrames covering disjoint slice ranges.

    Each iteration initializes every slice with the usage of earlier slices under the current verdicts. All slices up
    to and including the first with a changed verdict are then final: they are written once, and only their totals are
    carried forward. Each finalized slice adds two slices to the replay budget, so total work is at most
    `GUESSED_WALKS + 2` times the queue length, however inaccurate the provisional verdicts are.
    """
    numbered = add_running_totals(guessed, ["_group"], ["seq"], {"_place": lit(1)})
    numbered = numbered.withColumn(
        "_slice", expr(f"(_place - 1) DIV {slice_rows}")
    ).drop("_place")
    baseline = replayed = replace_materialized(
        guessed, cluster_by_range(numbered, "_slice", "_group", "seq")
    )
    slice_count = replayed_end = baseline.agg(F.max("_slice")).first()[0] + 1

    def select_slices(df: DataFrame, start: int, stop: int) -> DataFrame:
        return df.filter(col("_slice").between(start, stop - 1)).drop("_assumed")

    results = []
    offset = 0
    budget = GUESSED_WALKS * slice_count
    usage = _compute_account_usage(baseline, credits).limit(0)
    while offset < slice_count:
        end = min(offset + budget, slice_count)
        provisional = select_slices(replayed, offset, end).unionByName(
            select_slices(baseline, replayed_end, end)
        )
        opening_balances = _build_opening_balances(
            _compute_account_usage(provisional, credits).unionByName(usage)
        )
        entries = provisional.withColumn("_assumed", _is_granted()).unionByName(
            opening_balances, allowMissingColumns=True
        )
        stale = {baseline, replayed}
        replayed = materialize(_walk(entries, credits).filter("seq IS NOT NULL"))
        replayed_end = end
        baseline = replayed if end == slice_count else baseline

        first_changed_slice = (
            replayed.filter(_is_granted() != col("_assumed"))
            .agg(F.min("_slice"))
            .first()[0]
        )
        finalized_end = end if first_changed_slice is None else first_changed_slice + 1
        results.append(materialize(select_slices(replayed, offset, finalized_end)))
        grouped_usage = (
            _compute_account_usage(results[-1], credits)
            .unionByName(usage)
            .groupBy("_group", "sender", "day")
        )
        usage = replace_materialized(
            usage,
            grouped_usage.agg(
                lit(-1).alias("_slice"),
                *(F.sum(n).alias(n) for n in ("debit", "spend")),
            ),
        )
        release(*(stale - {baseline}))
        budget = budget - (end - offset) + 2 * (finalized_end - offset)
        offset = finalized_end
    release(replayed, baseline, usage)
    return results


def _compute_account_usage(requests: DataFrame, credits: bool) -> DataFrame:
    """Return the `debit` and `spend` for each account in a request. Both are zero unless the request is granted."""

    def amount_if_granted(amount: Column, name: str) -> Column:
        return when(_is_granted(), amount).otherwise(0).alias(name)

    usage = requests.select(
        *_SLICE_KEY_COLUMNS,
        "sender",
        "day",
        *(amount_if_granted(col(name), name) for name in ("debit", "spend")),
    )
    if not credits:
        return usage
    return usage.union(
        requests.select(
            *_SLICE_KEY_COLUMNS,
            "receiver",
            "day",
            amount_if_granted(-col("credit"), "debit"),
            lit(0),
        )
    )


def _build_opening_balances(usage: DataFrame) -> DataFrame:
    """Build each slice's opening entries from its accounts' cumulative usage in earlier slices of the same group.

    These entries have null `seq` and slack, so they sort first and are always granted.
    """

    def sum_preceding_slices(keys: list[str], name: str) -> DataFrame:
        window = (
            Window.partitionBy("_group", *keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        per_slice = usage.groupBy(*_SLICE_KEY_COLUMNS, *keys).agg(
            F.sum(name).alias(name)
        )
        return per_slice.withColumn(name, F.sum(name).over(window)).filter(
            col(name) != 0
        )

    entries = sum_preceding_slices(["sender"], "debit").unionByName(
        sum_preceding_slices(["sender", "day"], "spend"), allowMissingColumns=True
    )
    return entries.withColumns(
        {"debit": zeroifnull("debit"), "spend": zeroifnull("spend"), "credit": lit(0)}
    )


def _walk(requests: DataFrame, credits: bool) -> DataFrame:
    """Replay each slice of each group independently, streaming sorted Arrow batches without collecting rows."""
    ordered = (
        requests.drop("verdict")
        .repartition(*_SLICE_KEY_COLUMNS)
        .sortWithinPartitions(*_SLICE_KEY_COLUMNS, "seq")
    )
    return ordered.mapInArrow(
        _make_replay_function(credits),
        ordered.withColumn("verdict", lit(GRANTED)).schema,
    )


def _make_replay_function(
    credits: bool,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the replay function as a closure, so Spark pickles it by value and executors don't need this package."""

    def to_cents(amounts: pa.Array) -> list[int | None]:
        unscaled = amounts.cast(pa.decimal128(38, 2)).view(pa.decimal128(38, 0))
        try:
            return unscaled.cast(pa.int64()).to_pylist()
        except pa.ArrowInvalid:
            return [
                amount if amount is None else int(amount)
                for amount in unscaled.to_pylist()
            ]

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_slice_key = None
        net_debits = defaultdict(int)
        daily_spend = defaultdict(int)
        for batch in batches:
            slice_keys = zip(*(batch[name].to_pylist() for name in _SLICE_KEY_COLUMNS))
            keys = [
                slice_keys,
                batch["sender"].to_pylist(),
                batch["receiver"].to_pylist(),
            ]
            days = batch["day"].cast(pa.int32()).to_pylist()
            amounts = [
                to_cents(batch[name])
                for name in ("debit", "credit", "spend", "funds_slack", "limit_slack")
            ]
            verdicts = []
            for (
                slice_key,
                sender,
                receiver,
                day,
                debit,
                credit,
                spend,
                funds_slack,
                limit_slack,
            ) in zip(*keys, days, *amounts):
                if slice_key != current_slice_key:
                    current_slice_key = slice_key
                    net_debits.clear()
                    daily_spend.clear()
                if limit_slack is not None and daily_spend[sender, day] > limit_slack:
                    verdicts.append(OVER_LIMIT)
                elif funds_slack is not None and net_debits[sender] > funds_slack:
                    verdicts.append(OVER_FUNDS)
                else:
                    verdicts.append(GRANTED)
                    daily_spend[sender, day] += spend
                    net_debits[sender] += debit
                    if credits:
                        net_debits[receiver] -= credit
            yield batch.append_column("verdict", pa.array(verdicts, pa.int32()))

    return replay_partition
