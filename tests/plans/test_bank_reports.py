from datetime import date, datetime
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import count, input_file_name

from tallyhouse.catalog import get_reference_sql
from tallyhouse.plans.bank import monitoring, reports, storage
from tallyhouse.plans.bank.fx import fx_latest_rate
from tallyhouse.plans.bank.tables import (
    ACCOUNTS,
    CUSTOMERS,
    EXCHANGE_RATES,
    LEDGER,
    STORED_TABLES,
)
from tallyhouse.sources.tables import read_table
from tests.plans.bank_fixtures import add_small_bank
from tests.support import (
    collect_multiset,
    collect_dict,
    get_physical_plan,
    run_sql,
    session_settings,
    stopped_after_writing,
    collect_tuples,
)

TRANSFER_COLUMNS = "transaction_id from_account_id to_account_id amount_kzt created_at"


def add_transfers(inputs, *rows):
    inputs.add(
        LEDGER,
        [
            dict(
                zip(TRANSFER_COLUMNS.split(), row), type="transfer", status="completed"
            )
            for row in rows
        ],
    )


def test_latest_rate_prefers_undated_quotes_and_does_not_derive_inverse(spark, inputs):
    inputs.add_values(
        EXCHANGE_RATES,
        "rate_id from_currency to_currency rate valid_from",
        (1, "USD", "KZT", 1, None),
        (2, "USD", "KZT", 2, None),
        (3, "USD", "KZT", 3, "2999-01-01"),
        (4, "USD", "USD", 4, None),
    )
    assert collect_multiset(fx_latest_rate(spark, inputs.path)) == collect_multiset(
        [("USD", "KZT", 2), ("KZT", "USD", None), ("USD", "USD", 1), ("KZT", "KZT", 1)]
    )


def test_alert_window_includes_tied_timestamps_and_excludes_24_hour_boundary(
    spark, inputs
):
    add_transfers(
        inputs,
        (1, 1, 9, 3_000_000, "2025-01-01 23:00"),
        (2, 1, 9, 3_000_000, "2025-01-02 23:00"),
        (3, 1, 9, 2_000_001, "2025-01-03 22:59:59.999999"),
        (4, 2, 9, 5_000_000, "2025-01-01"),
        (5, 2, 9, 1_000_000, "2025-01-01"),
        (6, 2, 9, 999_999, "2025-01-01"),
    )
    alerts = collect_dict(
        monitoring.split_transfer_alerts(spark, inputs.path),
        "transaction_id",
        "window_kzt",
    )
    assert alerts == {3: 5_000_001, 4: 6_000_000, 5: 6_000_000}


def test_funds_trace_follows_only_strictly_later_transfers(spark, inputs):
    add_transfers(
        inputs,
        (1, None, 1, 5_000_001, "2025-01-02"),
        (2, 1, 2, 1_000_000, "2025-01-02"),
        (3, 1, 3, 1_000_000, "2025-01-03"),
        (4, 3, 1, 1_000_000, "2025-01-04"),
        (5, 8, 3, 9_000_000, "2025-01-09"),
    )
    assert collect_multiset(
        monitoring.suspicious_funds_trace(spark, inputs.path)
    ) == collect_multiset(
        [(1, datetime(2025, 1, 2), True), (3, datetime(2025, 1, 3), True)]
    )


def test_self_transfer_produces_offsetting_statement_lines(spark, inputs):
    add_transfers(inputs, (2, 1, 1, 7, "2025-01-01"), (1, None, 1, 5, "2025-01-01"))
    lines = sorted(
        collect_tuples(
            reports.account_statements(spark, inputs.path),
            "line_no",
            "side",
            "running_kzt",
        )
    )
    assert lines == [(1, "credit", 5), (2, "debit", -2), (3, "credit", 5)]


def test_integrity_report_lists_each_constraint_violation(spark, inputs, output):
    add_small_bank(inputs)
    inputs.add_values(
        ACCOUNTS,
        "account_id customer_id account_number currency",
        (9, 99, "DAN", "TENGE"),
    )
    _, expected_counts = run_sql(
        get_reference_sql("bank_integrity_report"), inputs.path
    )
    assert collect_multiset(
        storage.bank_integrity_report(spark, inputs.path, output.path)
    ) == collect_multiset(expected_counts)
    assert collect_multiset(
        output.read("bank_violations"), "row_key", "kind"
    ) == collect_multiset(
        [("9", "foreign_key"), ("9", "too_long"), ("9", "unique"), ("4", "unique")]
    )


def test_only_completed_backup_replaces_previous_snapshot(spark, inputs, output):
    add_small_bank(inputs)
    storage.snapshot_backup(spark, inputs.path, output.path)
    add_transfers(inputs, (71, 1, 2, 5, None))
    with stopped_after_writing("accounts"):
        storage.snapshot_backup(spark, inputs.path, output.path)
    assert output.read(LEDGER.name).count() == 1
    storage.snapshot_backup(spark, inputs.path, output.path)
    for table in STORED_TABLES:
        assert collect_multiset(output.read(table.name)) == collect_multiset(
            read_table(spark, inputs.path, table)
        )


def test_ledger_is_partitioned_by_day_and_sorted_by_timestamp(spark, inputs, output):
    timestamps = [
        f"2025-01-0{1 + n % 3} {n * 7 % 24:02d}:{n % 60:02d}" for n in range(300)
    ]
    add_transfers(
        inputs,
        *((n, 1, 2, 1, created_at) for n, created_at in enumerate([None, *timestamps])),
    )
    storage.ledger_clustered_write(spark, inputs.path, output.path)
    daily_counts = collect_dict(
        storage.ledger_clustered_write(spark, inputs.path, output.path),
        "day",
        "row_count",
    )
    assert daily_counts == {
        None: 1,
        date(2025, 1, 1): 100,
        date(2025, 1, 2): 100,
        date(2025, 1, 3): 100,
    }

    files = list(
        Path(output.current().path_of(storage.LEDGER_BY_DAY)).glob(
            "day=2025*/*.parquet"
        )
    )
    assert len(files) >= 3
    for file in files:
        file_timestamps = pq.read_table(file)["created_at"].to_pylist()
        assert file_timestamps == sorted(file_timestamps)
    single_day_df = storage.read_transactions_between(
        output, date(2025, 1, 2), date(2025, 1, 2)
    )
    assert single_day_df.count() == 100
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(single_day_df)


def test_skewed_account_pair_is_split_across_files_with_non_overlapping_ranges(
    spark, inputs, output
):
    senders = [5 if n % 2 else n % 97 for n in range(4_000)]
    add_transfers(
        inputs, *((n, sender, 6, 1, None) for n, sender in enumerate(senders))
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        storage.account_pair_flows(spark, inputs.path, output.path)
    ledger_df = output.read(storage.LEDGER_BY_PAIR).withColumn(
        "file", input_file_name()
    )
    file_stats = ledger_df.groupBy("file").agg(
        F.min("from_account_id"), F.max("from_account_id"), count("*")
    )
    file_stats = sorted(collect_tuples(file_stats.drop("file")))
    assert all(previous[1] <= current[0] for previous, current in pairwise(file_stats))
    assert max(row_count for _, _, row_count in file_stats) < 1_000
    assert storage.read_pair_transactions(output, 5, 6).count() == senders.count(5)


def test_email_lookup_ignores_case_but_not_spaces(spark, inputs, output):
    inputs.add_values(
        CUSTOMERS,
        "customer_id email",
        (1, "Әли@x.example"),
        (2, "әли@X.example"),
        (3, " әли@x.example"),
    )
    inputs.add_values(
        ACCOUNTS,
        "account_id customer_id is_active",
        (1, 1, True),
        (2, 1, None),
        (3, 2, False),
    )
    storage.customer_email_lookup(spark, inputs.path, output.path)
    matches_df = storage.find_customers_by_email(output, "ӘЛИ@x.example")
    assert collect_multiset(matches_df, "customer_id") == collect_multiset([(1,), (2,)])
    assert "EqualTo(email_key,әли@x.example)" in get_physical_plan(matches_df)
    assert collect_tuples(output.read(storage.ACTIVE_ACCOUNTS), "account_id") == [(1,)]
