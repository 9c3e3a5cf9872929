"""Test sliced, parallel settlement against a sequential reference implementation."""

import random
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.operators import drawdown
from tallyhouse.operators.drawdown import (
    GRANTED,
    OVER_FUNDS,
    OVER_LIMIT,
    settle,
    settle_with_credits,
)
from tallyhouse.sources.scratch import materialize
from tests.support import collect_dict

AMOUNT_FIELDS = ", ".join(
    f"{name} decimal(38,2)"
    for name in ("debit", "credit", "spend", "funds_slack", "limit_slack")
)
SCHEMA = f"seq long, sender long, day date, receiver long, {AMOUNT_FIELDS}"


def make_requests_df(spark, transfers, balances, limits):
    def build_amount_fields(sender, amount):
        slacks = (
            None if available is None else Decimal(available - amount)
            for available in (balances[sender], limits[sender])
        )
        return *[Decimal(amount)] * 3, *slacks

    rows = [
        (seq, sender, day, receiver, *build_amount_fields(sender, amount))
        for seq, (sender, day, receiver, amount) in enumerate(transfers)
    ]
    return materialize(spark.createDataFrame(rows[::-1], SCHEMA))


def reference_verdicts(transfers, balances, limits, credits):
    balance_deltas = Counter()
    daily_spend = Counter()
    verdicts = {}
    for seq, (sender, day, receiver, amount) in enumerate(transfers):
        if (
            limits[sender] is not None
            and daily_spend[sender, day] + amount > limits[sender]
        ):
            verdicts[seq] = OVER_LIMIT
        elif (
            balances[sender] is not None
            and balances[sender] + balance_deltas[sender] < amount
        ):
            verdicts[seq] = OVER_FUNDS
        else:
            verdicts[seq] = GRANTED
            daily_spend[sender, day] += amount
            balance_deltas[sender] -= amount
            balance_deltas[receiver] += amount * credits
    return verdicts


@pytest.mark.parametrize("slice_rows", [10_000, 90])
@pytest.mark.parametrize(
    ("decide", "credits"), [(settle, False), (settle_with_credits, True)]
)
def test_verdicts_match_reference_with_skewed_sender(
    spark, decide, credits, slice_rows
):
    rng = random.Random(4)
    balances = [6_000, None, -5, *(rng.randrange(900) for _ in range(17))]
    limits = [2_500, 300, None, *(rng.choice([None, 0, 400, 2_000]) for _ in range(17))]
    transfers = [
        (
            rng.choice([0, rng.randrange(20)]),
            date(2025, 3, rng.randint(1, 3)),
            rng.randrange(20),
            rng.randint(1, 99),
        )
        for _ in range(700)
    ]
    expected = reference_verdicts(transfers, balances, limits, credits)
    assert set(expected.values()) == {GRANTED, OVER_LIMIT, OVER_FUNDS}
    assert (
        collect_dict(
            decide(make_requests_df(spark, transfers, balances, limits), slice_rows),
            "seq",
            "verdict",
        )
        == expected
    )


@pytest.mark.parametrize(("first_balance", "verdict"), [(10, GRANTED), (9, OVER_FUNDS)])
@pytest.mark.parametrize("slice_rows", [1_000, 500])
def test_credits_propagate_through_long_transfer_chain(
    spark, first_balance, verdict, slice_rows
):
    transfers = [
        (account, date(2025, 3, 1), account + 1, 10) for account in range(3_000)
    ]
    requests = make_requests_df(
        spark, transfers, [first_balance] + [0] * 3_000, [None] * 3_001
    )
    assert collect_dict(
        settle_with_credits(requests, slice_rows), "seq", "verdict"
    ) == dict.fromkeys(range(3_000), verdict)


def test_amounts_beyond_64_bits_stay_exact(spark):
    transfers = [(0, date(2025, 3, 1), 1, amount) for amount in (10**25, 2, 1)]
    verdicts = collect_dict(
        settle(make_requests_df(spark, transfers, [10**25 + 1], [None])),
        "seq",
        "verdict",
    )
    assert verdicts == {0: GRANTED, 1: OVER_FUNDS, 2: GRANTED}


def test_work_stays_linear_when_each_slice_depends_on_the_previous(spark, monkeypatch):
    rng = random.Random(5)
    # Negative amounts act as deposits and keep the balance close to zero.
    transfers = [
        (
            0,
            date(2025, 3, 1),
            1,
            rng.randint(1, 999) if seq % 3 else -rng.randint(1, 999),
        )
        for seq in range(720)
    ]
    rows_per_pass, original_walk = [], drawdown._walk

    def spy_walk(ledger_df, credits):
        rows_per_pass.append(ledger_df.filter("seq IS NOT NULL").count())
        return original_walk(ledger_df, credits)

    monkeypatch.setattr(drawdown, "_walk", spy_walk)
    monkeypatch.setattr(drawdown, "GUESSED_WALKS", 1)
    verdicts = collect_dict(
        settle(make_requests_df(spark, transfers, [0], [None]), slice_rows=60),
        "seq",
        "verdict",
    )
    assert verdicts == reference_verdicts(transfers, [0], [None], credits=False)
    assert len(rows_per_pass) > 8
    assert sum(rows_per_pass) <= 3 * len(transfers)


def test_disconnected_chains_are_settled_in_separate_groups(spark, monkeypatch):
    transfers = [(account, date(2025, 3, 1), account + 5, 10) for account in range(200)]
    group_sizes_per_pass = []
    original_walk = drawdown._walk

    def spy_walk(ledger_df, credits):
        group_sizes_per_pass.append(
            collect_dict(ledger_df.groupBy("_group").count(), "_group", "count")
        )
        return original_walk(ledger_df, credits)

    monkeypatch.setattr(drawdown, "_walk", spy_walk)
    monkeypatch.setattr(drawdown, "STALLED_PASSES", 0)
    requests = make_requests_df(spark, transfers, [10] * 5 + [0] * 200, [None] * 205)
    assert set(
        collect_dict(settle_with_credits(requests), "seq", "verdict").values()
    ) == {GRANTED}
    assert group_sizes_per_pass[-1] == dict.fromkeys(range(5, 10), 40)
