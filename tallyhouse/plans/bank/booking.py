"""Idempotent transfer and payroll booking jobs. Each can be interrupted and rerun without duplicate postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import job
from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.reruns import filter_unprocessed_calls
from tallyhouse.plans.bank.books import (
    Books,
    build_ledger_rows,
    open_books,
    add_account_movements,
)
from tallyhouse.plans.bank.payroll import decide_payroll, describe_payroll
from tallyhouse.plans.bank.tables import ACCOUNTS, PAYROLL_BATCHES, TRANSFER_REQUESTS
from tallyhouse.plans.bank.transfers import decide_transfers, describe_transfers
from tallyhouse.sources.tables import read_table

TRANSFER_OUTCOMES = "transfer_outcomes"
PAYROLL_OUTCOMES = "payroll_outcomes"
# The `seq` of every processed batch. Tracked separately because an empty batch produces no outcome rows.
PAYROLL_CALLS = "payroll_calls"


def book_transfers(books: Books, requests: DataFrame | None = None) -> DataFrame:
    """Evaluate and post unprocessed requests (read from the input by default), and return all transfer entries."""
    if requests is None:
        requests = read_table(books.spark, books.source, TRANSFER_REQUESTS)
    new_requests = filter_unprocessed_calls(
        requests, books.draft.read_if_present(TRANSFER_OUTCOMES)
    )
    books.post(
        decide_transfers(new_requests, books), describe_transfers, TRANSFER_OUTCOMES
    )
    return books.draft.read(TRANSFER_OUTCOMES)


def book_payroll(books: Books, batches: DataFrame | None = None) -> DataFrame:
    """Evaluate and post unprocessed batches (read from the input by default), and return all payroll entries."""
    if batches is None:
        batches = read_table(books.spark, books.source, PAYROLL_BATCHES)
    new_batches = filter_unprocessed_calls(
        batches, books.draft.read_if_present(PAYROLL_CALLS)
    )

    def post_payments() -> None:
        books.post(
            decide_payroll(new_batches, books).drop("iin"),
            describe_payroll,
            PAYROLL_OUTCOMES,
        )

    def mark_batches_processed() -> None:
        if not new_batches.isEmpty():
            books.draft.append(PAYROLL_CALLS, new_batches.select("seq").distinct())

    run_concurrently(books.spark, post_payments, mark_batches_processed)
    return books.draft.read(PAYROLL_OUTCOMES)


@job
def process_transfers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the queued transfers in order, book and audit them, and return each request's outcome."""
    with open_books(spark, input_dir, output_dir) as books:
        return book_transfers(books).select("seq", "outcome", "amount_kzt")


@job
def transfer_post_balances(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Book the queued transfers, and return each account's balances, debits and credits in its own currency."""
    with open_books(spark, input_dir, output_dir) as books:
        account_movements = add_account_movements(
            read_table(spark, input_dir, ACCOUNTS), book_transfers(books)
        )
    return account_movements.selectExpr(
        "account_id",
        "currency",
        "balance AS opening_balance",
        "debits",
        "credits",
        "closing_balance",
    )


@job
def transfer_ledger_append(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Book the queued transfers, and return the appended ledger rows with their generated IDs."""
    with open_books(spark, input_dir, output_dir) as books:
        return build_ledger_rows(book_transfers(books))


@job
def process_salary_batches(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pay the queued payroll batches, skipping and logging failed items, and return each item's outcome."""
    with open_books(spark, input_dir, output_dir) as books:
        entries = book_payroll(books)
    return entries.select(
        "seq", "position", "outcome", "from_account_id", "to_account_id", "amount"
    )


@job
def salary_post_balances(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pay the queued payroll batches, and return each account's balances and the amounts paid and received."""
    with open_books(spark, input_dir, output_dir) as books:
        account_movements = add_account_movements(
            read_table(spark, input_dir, ACCOUNTS), book_payroll(books)
        )
    return account_movements.selectExpr(
        "account_id",
        "balance AS opening_balance",
        "debits AS paid_out",
        "credits AS received",
        "closing_balance",
    )
