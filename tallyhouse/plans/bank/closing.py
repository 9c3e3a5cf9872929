"""Daily close: publish payroll, transfers and reports as a single release of the books, and review the output.

The first close scans the full ledger once and stores it partitioned by day. Later closes read only the partitions
that their queues need: the last IDs are kept in the release metadata, and the reports are updated incrementally.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, zeroifnull

from tallyhouse.catalog import job
from tallyhouse.concurrency import run_concurrently
from tallyhouse.errors import MissingTableError
from tallyhouse.functions.money import total, sum_or_zero
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.bank import reports
from tallyhouse.plans.bank.booking import (
    PAYROLL_OUTCOMES,
    TRANSFER_OUTCOMES,
    book_payroll,
    book_transfers,
)
from tallyhouse.plans.bank.books import (
    LAST_LOG_ID,
    LAST_TRANSACTION_ID,
    BankState,
    Books,
    build_ledger_rows,
    open_books,
)
from tallyhouse.plans.bank.fx import add_balance_kzt
from tallyhouse.plans.bank.storage import back_up
from tallyhouse.plans.bank.tables import (
    ACCOUNTS,
    LEDGER,
    NEXT_DAY_BATCHES,
    NEXT_DAY_REQUESTS,
    PAYROLL_BATCHES,
    STORED_TABLES,
    TRANSFER_REQUESTS,
)
from tallyhouse.schema import Table
from tallyhouse.sources.output import OutputFolder, Release
from tallyhouse.sources.tables import check_stored_schema, read_table

BALANCE_REPORT = "customer_balance_summary"
DAILY_REPORT = "daily_transaction_report"
SUSPICIOUS_REPORT = "suspicious_activity"
# Additive aggregates used to update the daily report incrementally.
DAILY_SUMS = "daily_transaction_sums"

# Release metadata keys: the last log ID before the most recent close that had new requests, and the number of
# ledger writes already included in the reports.
_CLOSED_AFTER = "closed_after_log_id"
_REPORTED_WRITES = "reported_ledger_writes"


@job
def bank_close_run(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the daily close: book payroll, then transfers, and publish the books with their three reports.

    Salaries are available to the transfers and count toward the paying company's daily limit. Returns completed
    transaction totals by day and type, including the number booked by this close. A close with no new requests
    is a no-op and returns the previous result.
    """
    release = _run_daily_close(
        spark, input_dir, output_dir, input_dir, PAYROLL_BATCHES, TRANSFER_REQUESTS
    )
    new_counts = reports.group_completed_by_day_and_type(
        build_ledger_rows(_read_entries_after(release, release.notes[_CLOSED_AFTER]))
    ).count()
    return (
        release.read(DAILY_REPORT)
        .join(new_counts, ["day", "type"], "left")
        .selectExpr("day", "type", "ops", "coalesce(count, 0) AS new_ops", "total_kzt")
    )


@job
def bank_close_next_day(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    books: str = "",
) -> DataFrame:
    """Run the next day's close on top of existing books, and return a summary per account.

    `books` is the output folder of the previous close and is not modified. If omitted, the input's first day is
    closed first, into the subfolder `first_day`. Already processed requests are skipped. Each row has the opening
    and closing balances and counts of all-time completed outgoing transactions, new ones, and rejected requests.
    """
    folder = OutputFolder(spark, output_dir)
    if not books:
        books = f"{folder.path}/first_day"
        bank_close_run(spark, input_dir, books)
    opening_release = OutputFolder(spark, books).current()
    if LAST_LOG_ID not in opening_release.notes:
        raise MissingTableError(f"{books} holds no books")
    closing_release = _run_daily_close(
        spark, books, folder.path, input_dir, NEXT_DAY_BATCHES, NEXT_DAY_REQUESTS
    )

    new_entries = _read_entries_after(
        closing_release, opening_release.notes[LAST_LOG_ID]
    )
    dfs_by_metric = {
        "sent_ops": reports.completed(closing_release.read(LEDGER.name)),
        "new_ops": new_entries.filter("booked"),
        "refused_ops": new_entries.filter("action = 'transfer_failed'"),
    }
    opening_balances = opening_release.read(ACCOUNTS.name).selectExpr(
        "account_id", "balance AS opening_balance"
    )
    accounts = lookup_join(
        closing_release.read(ACCOUNTS.name), opening_balances, "account_id"
    )
    accounts = accounts.selectExpr(
        "account_id", "opening_balance", "balance AS closing_balance"
    )
    for metric, df in dfs_by_metric.items():
        accounts = lookup_join(
            accounts,
            df.groupBy("from_account_id").count().toDF("account_id", metric),
            "account_id",
        )
    return accounts.fillna(0, list(dfs_by_metric))


@job
def bank_books_review(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Back up the closed books, recompute their reports, and return each customer's balance and outgoing totals.

    The input is the output folder of a close and is not modified. If it holds the bank's source data instead, the
    close runs first, into the subfolder `books`. The backup is self-contained, and a later close can resume from it.
    """
    folder = OutputFolder(spark, output_dir)
    if _CLOSED_AFTER not in OutputFolder(spark, input_dir).current().notes:
        bank_close_run(spark, input_dir, f"{folder.path}/books")
        input_dir = f"{folder.path}/books"
    bank = BankState(spark, input_dir)
    release = bank.source

    recomputed_reports = {
        BALANCE_REPORT: reports.aggregate_balances_by_customer(bank),
        DAILY_REPORT: reports.aggregate_totals_by_day_and_type(bank.ledger),
        SUSPICIOUS_REPORT: reports.filter_suspicious_transactions(bank.ledger),
    }
    tables = {table.name: read_table(spark, release, table) for table in STORED_TABLES}
    tables |= {
        name: release.read(name)
        for name in release.tables
        if name not in recomputed_reports
    }
    with folder.publish() as draft:
        backups, _ = run_concurrently(
            spark,
            partial(back_up, draft, tables),
            partial(draft.write_all, replace=recomputed_reports),
        )
        draft.notes = {
            key: release.notes[key]
            for key in (LAST_TRANSACTION_ID, LAST_LOG_ID, _CLOSED_AFTER)
        }
        draft.notes[_REPORTED_WRITES] = draft.writes_of(LEDGER.name)
    new_transactions = build_ledger_rows(
        _read_entries_after(draft, release.notes[_CLOSED_AFTER])
    )
    return _aggregate_by_customer(bank, backups[LEDGER.name], new_transactions)


def _run_daily_close(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    queue_dir: str,
    batches_table: Table,
    requests_table: Table,
) -> Release:
    input_tables = [(source_dir, table) for table in STORED_TABLES] + [
        (queue_dir, batches_table),
        (queue_dir, requests_table),
    ]
    run_concurrently(
        spark,
        *(
            partial(check_stored_schema, spark, folder, table)
            for folder, table in input_tables
        ),
    )

    with open_books(spark, source_dir, output_dir) as books:
        draft, metadata = books.draft, books.draft.notes
        last_log_id = metadata.get(LAST_LOG_ID, 0)
        book_payroll(books, read_table(spark, queue_dir, batches_table))
        book_transfers(books, read_table(spark, queue_dir, requests_table))
        books.write()
        if metadata[LAST_LOG_ID] > last_log_id or metadata.get(
            _REPORTED_WRITES
        ) != draft.writes_of(LEDGER.name):
            _update_reports(books)
            metadata |= {
                _CLOSED_AFTER: last_log_id,
                _REPORTED_WRITES: draft.writes_of(LEDGER.name),
            }
    return draft


def _update_reports(books: Books) -> None:
    draft = books.draft
    reported_writes = draft.notes.get(_REPORTED_WRITES)
    unreported_df = (
        books.ledger
        if reported_writes is None
        else draft.read_after(LEDGER.name, reported_writes).drop("day")
    )

    def update_daily_report() -> None:
        daily_sums = reports.group_completed_by_day_and_type(unreported_df).agg(
            count("*").alias("ops"),
            count("amount_kzt").alias("valued_ops"),
            total("amount_kzt").alias("total_kzt"),
        )
        sum_exprs = (
            F.sum(name).alias(name) for name in ("ops", "valued_ops", "total_kzt")
        )
        if DAILY_SUMS in draft:
            daily_sums = (
                daily_sums.unionByName(draft.read(DAILY_SUMS))
                .groupBy("day", "type")
                .agg(*sum_exprs)
            )
        avg_kzt = expr("try_divide(double(total_kzt), valued_ops)")
        draft.replace(
            DAILY_REPORT,
            draft.replace(DAILY_SUMS, daily_sums)
            .withColumn("avg_kzt", avg_kzt)
            .drop("valued_ops"),
        )

    run_concurrently(
        books.spark,
        update_daily_report,
        partial(
            draft.append,
            SUSPICIOUS_REPORT,
            reports.filter_suspicious_transactions(unreported_df),
        ),
        partial(
            draft.replace, BALANCE_REPORT, reports.aggregate_balances_by_customer(books)
        ),
        books.store_ledger_by_day,
    )


def _read_entries_after(books: Release, log_id: int) -> DataFrame:
    return (
        books.read(PAYROLL_OUTCOMES)
        .union(books.read(TRANSFER_OUTCOMES))
        .filter(col("log_id") > log_id)
    )


def _aggregate_by_customer(
    bank: BankState, ledger: DataFrame, new_transactions: DataFrame
) -> DataFrame:
    """Aggregate balances and outgoing totals per customer, pre-aggregating by account to avoid a skewed join."""
    is_suspicious = col("amount_kzt") > reports.SUSPICIOUS_THRESHOLD_KZT
    sender_id = col("from_account_id").alias("account_id")
    sent_totals = ledger.groupBy(sender_id).agg(
        expr("count_if(status = 'completed') AS sent_ops"),
        expr("sum(amount_kzt) FILTER (WHERE status = 'completed') AS sent_kzt"),
        count_if(is_suspicious).alias("suspicious_ops"),
    )
    new_suspicious_counts = (
        new_transactions.filter(is_suspicious)
        .groupBy(sender_id)
        .agg(count("*").alias("new_suspicious_ops"))
    )
    accounts = lookup_join(
        lookup_join(
            add_balance_kzt(bank.accounts, bank.quotes), sent_totals, "account_id"
        ),
        new_suspicious_counts,
        "account_id",
    )

    def sum_counts(column_name: str) -> Column:
        return zeroifnull(F.sum(column_name)).alias(column_name)

    return accounts.groupBy("customer_id").agg(
        F.sum("balance_kzt").alias("total_kzt"),
        sum_counts("sent_ops"),
        sum_or_zero("sent_kzt").alias("sent_kzt"),
        sum_counts("suspicious_ops"),
        sum_counts("new_suspicious_ops"),
    )
