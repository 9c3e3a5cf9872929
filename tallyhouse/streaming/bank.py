"""Streaming versions of the bank's queue and report jobs, using the same business rules as the batch jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.catalog import job
from tallyhouse.functions.money import sum_or_zero
from tallyhouse.operators import drawdown
from tallyhouse.operators.joins import lookup_join, semi_join
from tallyhouse.operators.reruns import filter_unprocessed_calls
from tallyhouse.plans.bank.books import BankState, aggregate_account_movements
from tallyhouse.plans.bank.payroll import build_payroll_entries
from tallyhouse.plans.bank.reports import (
    filter_suspicious_transactions,
    aggregate_totals_by_day_and_type,
)
from tallyhouse.plans.bank.tables import LEDGER, PAYROLL_BATCHES, TRANSFER_REQUESTS
from tallyhouse.plans.bank.transfers import (
    COMPLETED,
    decide_in_order,
    first_day,
    price_requests,
    get_spending_since,
)
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.output import Draft, OutputFolder
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import stream_table
from tallyhouse.streaming.runner import Pace, publish_batches

TRANSFER_DECISIONS = "transfer_decisions"
STORED_SPENDING = "stored_spending"
PAYROLL_DECISIONS = "payroll_decisions"
ALERTS = "suspicious_alerts"
SENDER_USAGE = KeyedTable("sender_use", ["sender", "day"])
SALARY_BALANCES = KeyedTable("salary_balances", ["account_id"])
DAILY_REPORT = KeyedTable("live_daily_report", ["day", "type"])


@job
def stream_process_transfers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Process transfer requests arriving in `seq` order, with the same results as a single batch run.

    Each sender's usage of funds and limits is tracked in a table published with the decisions. Keyed streaming
    state would cause skew by routing all of a high-volume sender's requests to one task.
    """
    folder = OutputFolder(spark, output_dir)
    bank = BankState(spark, input_dir)
    spending_start_day = None

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        nonlocal spending_start_day
        # Aggregate the stored ledger once, and recompute only if a late request falls on an earlier day.
        batch_start_day = first_day(batch_df)
        if spending_start_day is None or batch_start_day < spending_start_day:
            draft.replace(STORED_SPENDING, get_spending_since(batch_start_day, bank))
            spending_start_day = batch_start_day
        requests = filter_unprocessed_calls(
            batch_df, draft.read_if_present(TRANSFER_DECISIONS)
        )
        priced_df = price_requests(requests, bank, draft.read(STORED_SPENDING))
        if SENDER_USAGE.name in draft:
            priced_df = materialize(priced_df)
            priced_df = drawdown.deduct_usage(
                priced_df, SENDER_USAGE.read(draft, among=priced_df.select("sender"))
            )
        decisions = decide_in_order(priced_df).select(
            "seq", "outcome", "amount_kzt", "sender", "day", "debit", "spend"
        )
        completed_df = draft.append(TRANSFER_DECISIONS, decisions).filter(
            col("outcome") == COMPLETED
        )
        SENDER_USAGE.upsert(
            draft,
            _add_to_stored_totals(
                completed_df, SENDER_USAGE, draft, ["debit", "spend"]
            ),
        )

    requests = stream_table(spark, input_dir, TRANSFER_REQUESTS, pace.files_per_batch)
    publish_batches(
        requests,
        folder,
        TRANSFER_DECISIONS,
        pace,
        process_batch,
        appends_to=[TRANSFER_DECISIONS],
    )
    return folder.read(TRANSFER_DECISIONS).select("seq", "outcome", "amount_kzt")


@job
def stream_salary_balances(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Process payroll batches arriving in any order and upsert the balances of the affected accounts."""
    folder = OutputFolder(spark, output_dir)
    bank = BankState(spark, input_dir)

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        entries = build_payroll_entries(
            filter_unprocessed_calls(
                batch_df, draft.read_if_present(PAYROLL_DECISIONS)
            ),
            bank,
        ).select(
            "seq",
            "position",
            "outcome",
            "booked",
            "from_account_id",
            "debit",
            "to_account_id",
            "credit",
        )
        movements = aggregate_account_movements(
            draft.append(PAYROLL_DECISIONS, entries)
        )
        movements = materialize(movements.toDF("account_id", "paid_out", "received"))
        totals = _add_to_stored_totals(
            movements, SALARY_BALANCES, draft, ["paid_out", "received"]
        )
        balances = totals.join(
            semi_join(bank.accounts, movements, "account_id"), "account_id"
        ).selectExpr(
            *totals.columns, "balance - paid_out + received AS closing_balance"
        )
        SALARY_BALANCES.upsert(draft, balances)

    payroll_batches = stream_table(
        spark, input_dir, PAYROLL_BATCHES, pace.files_per_batch
    )
    publish_batches(
        payroll_batches,
        folder,
        SALARY_BALANCES.name,
        pace,
        process_batch,
        appends_to=[PAYROLL_DECISIONS],
    )
    return SALARY_BALANCES.read(folder.current())


@job
def stream_daily_transaction_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Update the daily transaction report incrementally. The streaming state holds one row per day and type."""
    folder = OutputFolder(spark, output_dir)
    report = aggregate_totals_by_day_and_type(
        stream_table(spark, input_dir, LEDGER, pace.files_per_batch)
    )
    publish_batches(
        report,
        folder,
        DAILY_REPORT.name,
        pace,
        lambda batch_df, draft: DAILY_REPORT.upsert(draft, batch_df),
    )
    return DAILY_REPORT.read(folder.current())


@job
def stream_suspicious_activity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Emit an alert for each incoming suspicious transaction, enriched with the sending customer."""
    folder = OutputFolder(spark, output_dir)
    bank = BankState(spark, input_dir)

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        filtered_bank = bank.limited_to(
            batch_df.selectExpr("from_account_id AS account_id")
        )
        senders = lookup_join(
            filtered_bank.accounts, filtered_bank.customers, "customer_id"
        ).selectExpr(
            "account_id AS from_account_id", "customer_id", "status AS customer_status"
        )
        alerts = lookup_join(
            filter_unprocessed_calls(
                batch_df, draft.read_if_present(ALERTS), "transaction_id"
            ),
            senders,
            "from_account_id",
        )
        draft.append(
            ALERTS,
            alerts.select(
                "transaction_id", "amount_kzt", "created_at", *senders.columns[1:]
            ),
        )

    suspicious_df = filter_suspicious_transactions(
        stream_table(spark, input_dir, LEDGER, pace.files_per_batch)
    )
    publish_batches(
        suspicious_df, folder, ALERTS, pace, process_batch, appends_to=[ALERTS]
    )
    return folder.read(ALERTS)


def _add_to_stored_totals(
    increments: DataFrame, table: KeyedTable, draft: Draft, amount_cols: Sequence[str]
) -> DataFrame:
    """Return the updated totals of `amount_cols`, only for the keys present in `increments`."""
    df = increments.select(*table.key, *amount_cols)
    if table.name in draft:
        df = df.union(
            table.read(draft, among=df.select(*table.key)).select(*df.columns)
        )
    return df.groupBy(*table.key).agg(
        *(sum_or_zero(name).alias(name) for name in amount_cols)
    )
