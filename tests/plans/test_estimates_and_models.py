"""Validate approximate aggregates against exact results, and models against held-out or synthetic data."""

import math
import random
from decimal import Decimal

import numpy as np
import pytest
from tallyhouse.plans.bank.anomalies import (
    ACCOUNT_PROFILES,
    anomaly_review_yield,
    transaction_anomaly_model,
)
from tallyhouse.plans.bank.failure_model import transaction_failure_model
from tallyhouse.plans.bank.segments import ACTIVITY_COLUMNS, account_segments
from tallyhouse.plans.bank.tables import (
    ACCOUNTS,
    CUSTOMERS,
    LEDGER,
    TRANSACTION_REVIEWS,
)
from tests.support import collect_multiset, collect_dict, run_sql, collect_tuples


@pytest.fixture(scope="module")
def large_ledger(spark, tmp_path_factory):
    """Write a ledger too large for any sketch to be exact, with senders above and below 0.5% frequency."""
    data_path = tmp_path_factory.mktemp("large")
    spark.range(0, 400_000, numPartitions=6).selectExpr(
        """CASE WHEN id % 3 = 0 THEN 1 WHEN id % 1000 < 8 THEN 2 WHEN id % 1000 < 13 THEN 3
                WHEN id % 1000 > 20 THEN 10 + pmod(xxhash64(id), 150000) END AS from_account_id""",
        "IF(id % 4 = 3, NULL, id % 30000) AS to_account_id",
        "CAST(IF(id % 9 = 0, 9007199254740993, 0) + pmod(hash(id), 9999999) * 0.01 AS decimal(18,2)) AS amount_kzt",
        "nullif('transfer', IF(id % 5000 = 0, 'transfer', '')) AS type",
        "'KZT' AS currency",
        "'completed' AS status",
        "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(int(id % 4)) AS created_at",
    ).write.parquet(str(data_path / "bank_transactions.parquet"))
    return str(data_path)


def test_failure_model_beats_base_rate_on_holdout(spark, data_dir):
    data_path = data_dir / "sf0.01"
    _, [(base_rate, holdout_count)] = run_sql(
        "SELECT avg((status = 'failed')::INT) FILTER (created_at < '2025-03-01' AND status IN ('failed', 'completed')),"
        " count(*) FILTER (created_at >= '2025-03-01') FROM bank_transactions",
        data_path,
    )
    scored = collect_tuples(
        transaction_failure_model(spark, str(data_path)),
        "failed",
        "failure_probability",
    )
    labeled = [
        (failed, probability) for failed, probability in scored if failed is not None
    ]

    def log_loss(predictions):
        return -sum(
            math.log(probability if failed else 1 - probability)
            for failed, probability in predictions
        )

    assert len(scored) == holdout_count
    assert log_loss(labeled) < 0.95 * log_loss(
        (failed, base_rate) for failed, _ in labeled
    )


def test_failure_model_recovers_known_failure_rates(spark, inputs):
    rng = random.Random(15)
    failure_rates = {
        ("KZT", 13): 0.03,
        ("KZT", 2): 0.15,
        ("USD", 13): 0.2,
        ("USD", 2): 0.6,
    }
    train_rows = [
        (
            None,
            100,
            currency,
            rng.choice([None, "transfer"]),
            rng.random() < rate,
            f"2025-02-01 {hour:02d}:00",
        )
        for (currency, hour), rate in [*failure_rates.items()] * 2_000
    ]
    holdout_rows = [
        (n, 100, currency, None, False, f"2025-03-01 {hour:02d}:00")
        for n, (currency, hour) in enumerate(failure_rates)
    ]
    rows = [
        (*row, "failed" if failed else "completed", created_at)
        for *row, failed, created_at in train_rows + holdout_rows
    ]
    inputs.add_values(
        LEDGER, "transaction_id amount currency type status created_at", *rows
    )
    predicted = collect_dict(
        transaction_failure_model(spark, inputs.path),
        "transaction_id",
        "failure_probability",
    )
    assert predicted == pytest.approx(dict(enumerate(failure_rates.values())), abs=0.03)


def test_failure_model_handles_null_features_and_excludes_scored_rows_from_training(
    spark, inputs
):
    columns = "transaction_id amount currency type status created_at"
    inputs.add_values(
        LEDGER,
        columns,
        *((n, 5, "KZT", "transfer", "completed", "2025-02-01") for n in range(20)),
    )
    inputs.add_values(
        LEDGER,
        columns,
        (50, -1, "XTS", None, None, "2025-03-01"),
        (51, 5, "KZT", None, "failed", None),
    )
    before = collect_dict(
        transaction_failure_model(spark, inputs.path),
        "transaction_id",
        "failure_probability",
    )
    inputs.add_values(LEDGER, columns, (52, -1, "XTS", None, "failed", "2025-03-01"))
    after = collect_dict(
        transaction_failure_model(spark, inputs.path),
        "transaction_id",
        "failure_probability",
    )
    assert 0 < before[50] < 1
    assert after == pytest.approx({50: before[50], 52: before[50]})


def test_segments_are_compact_and_cover_every_account(spark, data_dir):
    data_path = data_dir / "sf0.01"
    segmented = collect_tuples(
        account_segments(spark, str(data_path)),
        "account_id",
        *ACTIVITY_COLUMNS,
        "segment",
    )
    subquery = "(SELECT count(*), coalesce(sum(amount_kzt), 0) FROM moved WHERE {}_account_id = account_id)"
    _, expected_activity = run_sql(
        "WITH moved AS (FROM bank_transactions WHERE status = 'completed' AND amount_kzt > 0) "
        f"SELECT account_id, s.*, r.* FROM accounts, LATERAL {subquery.format('from')} s, LATERAL {subquery.format('to')} r",
        data_path,
    )
    assert collect_multiset(row[:-1] for row in segmented) == collect_multiset(
        expected_activity
    )

    points = np.log1p(np.array([row[1:-1] for row in segmented], float))
    segments = np.array([row[-1] for row in segmented])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.97
    assert (
        distances[np.arange(len(points)), segments].sum()
        <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_segments_recover_synthetic_account_clusters(spark, inputs):
    rng = random.Random(16)
    # (sent, received) amounts for inactive accounts, small senders, small receivers, large senders,
    # and accounts with high volume in both directions.
    profiles = [(0, 0), (10**3, 0), (0, 10**4), (10**9, 0), (10**9, 10**9)]
    inputs.add(ACCOUNTS, [{"account_id": account} for account in range(200)])
    transactions = [
        (*parties, amount * rng.randint(8, 12), "completed")
        for account in range(200)
        for parties, amount in zip(
            [(account, None), (None, account)], profiles[account % 5]
        )
    ]
    invalid_rows = [
        (0, 5, None, "completed"),
        (0, 5, -7, "completed"),
        (0, 5, 10**9, None),
    ]
    inputs.add_values(
        LEDGER,
        "from_account_id to_account_id amount_kzt status",
        *transactions,
        *invalid_rows,
    )
    segments = collect_dict(
        account_segments(spark, inputs.path), "account_id", "segment"
    )
    assert segments == {account: account % 5 for account in range(200)}


@pytest.mark.parametrize("active", [0, 2, 4])
def test_assigns_one_segment_per_distinct_point_when_at_most_k(spark, inputs, active):
    inputs.add(ACCOUNTS, [{"account_id": account} for account in range(300)])
    transactions = [
        (n, 10**6 + n * Decimal("0.01"), "completed") for n in range(active)
    ]
    inputs.add_values(LEDGER, "from_account_id amount_kzt status", *transactions)
    assert sorted(
        collect_multiset(account_segments(spark, inputs.path), "segment").items()
    ) == [
        ((0,), 300 - active),
        *(((segment,), 1) for segment in range(1, active + 1)),
    ]


def test_injected_anomalies_rank_above_larger_normal_transactions(
    spark, inputs, output
):
    rng = random.Random(12)
    baselines = {account: 10 ** rng.uniform(3, 4.5) for account in range(40)} | {
        40: 9_000_000
    }
    inputs.add_values(CUSTOMERS, "customer_id status", (1, "active"), (2, None))
    inputs.add_values(
        ACCOUNTS,
        "account_id customer_id",
        *((account, 1 + account % 2) for account in range(42)),
    )

    def make_payment(account, factor, hour, currency="KZT"):
        amount = round(baselines[account] * factor, 2)
        return (
            account,
            0,
            amount,
            currency,
            f"2025-01-{rng.randint(10, 28)} {hour:02d}:00",
        )

    anomalies = [
        make_payment(1, 80, 12),
        make_payment(2, 100, 13),
        make_payment(3, 20, 3, "USD"),
        make_payment(4, 30, 2),
    ]
    normal_rows = [
        make_payment(account, rng.lognormvariate(0, 0.4), rng.randint(8, 20))
        for account in [*baselines] * 80
    ]
    nighttime_rows = [make_payment(5, 1, 3) for _ in range(80)]
    incomplete_rows = [
        (41, None, 50, "KZT", None),
        (None, 7, 1_000, "KZT", None),
        (1, 2, None, "KZT", None),
    ]
    rows = [
        (txn_id, *row)
        for txn_id, row in enumerate(
            anomalies + normal_rows + nighttime_rows + incomplete_rows
        )
    ]
    inputs.add_values(
        LEDGER,
        "transaction_id from_account_id to_account_id amount_kzt currency created_at",
        *rows,
    )

    ranked = sorted(
        transaction_anomaly_model(spark, inputs.path, output.path).collect()
    )
    assert [row.review_rank for row in ranked] == list(range(1, len(rows) + 1))
    assert {0, 1, 2, 3} <= {row.transaction_id for row in ranked[:6]}
    assert not any(row.above_threshold for row in ranked[:6])
    assert (
        next(row.main_reason for row in ranked if row.transaction_id == 0)
        == "large_amount"
    )
    assert output.read(ACCOUNT_PROFILES).count() == 42


def test_large_transaction_with_null_amount_kzt_ranks_first(spark, inputs):
    inputs.add(CUSTOMERS)
    inputs.add(ACCOUNTS)
    normal_rows = [
        (txn_id, 1, 1_000 + txn_id, "KZT", None, 1_000 + txn_id)
        for txn_id in range(4, 60)
    ]
    null_kzt_rows = [
        (0, 1, 6_000_000, "KZT", None, None),
        (1, 1, 400, "USD", 500, None),
        (2, 1, 9, "XTS", None, None),
    ]
    columns = "transaction_id from_account_id amount currency exchange_rate amount_kzt"
    inputs.add_values(
        LEDGER, columns, *normal_rows, *null_kzt_rows, (3, None, -1, "KZT", None, -1)
    )
    ranked = sorted(transaction_anomaly_model(spark, inputs.path).collect())
    assert [
        (row.transaction_id, row.amount_kzt, row.above_threshold) for row in ranked[:2]
    ] == [
        (0, 6_000_000, True),
        (1, 200_000, False),
    ]
    assert len(ranked) == 60
    assert all(row.score is not None for row in ranked)


def test_review_yield_uses_latest_resolved_review_per_transaction(spark, inputs):
    inputs.add(CUSTOMERS)
    inputs.add(ACCOUNTS)
    ledger_rows = [
        (0, 1, 900_000),
        *((txn_id, 1, 1_000 + txn_id) for txn_id in range(1, 100)),
    ]
    inputs.add_values(LEDGER, "transaction_id from_account_id amount_kzt", *ledger_rows)
    reviews = [
        (0, "cleared"),
        (0, "Confirmed"),
        (0, "open"),
        (1, "confirmed"),
        (2, "cleared"),
        (500, "confirmed"),
    ]
    review_rows = ((review_id, *review) for review_id, review in enumerate(reviews))
    inputs.add_values(
        TRANSACTION_REVIEWS, "review_id transaction_id verdict", *review_rows
    )
    metrics = {
        row.selection: row[1:]
        for row in anomaly_review_yield(spark, inputs.path).collect()
    }
    assert metrics["all"] == (100, 3, 2, 2 / 3, 1.0)
    assert metrics["top_1_percent"] == (1, 1, 1, 1.0, 0.5)
