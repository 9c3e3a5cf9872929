"""Maintenance of the bank's stored tables: integrity checks, backups and copies clustered for specific lookups."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    lower,
    map_from_arrays,
    to_date,
    zeroifnull,
)

from tallyhouse.catalog import job
from tallyhouse.concurrency import run_concurrently
from tallyhouse.errors import TallyhouseError
from tallyhouse.functions.money import total
from tallyhouse.operators.constraints import count_violations, violations
from tallyhouse.plans.bank.reports import completed
from tallyhouse.plans.bank.tables import ACCOUNTS, CUSTOMERS, LEDGER, STORED_TABLES
from tallyhouse.sources.layout import cluster_by_range
from tallyhouse.sources.output import Draft, OutputFolder
from tallyhouse.sources.tables import read_raw_table, read_table

LEDGER_BY_DAY = "ledger_by_day"
LEDGER_BY_PAIR = "ledger_by_pair"
CUSTOMERS_BY_EMAIL = "customers_by_email"
ACTIVE_ACCOUNTS = "active_accounts_by_customer"


@job
def bank_integrity_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every row of the bank's tables that violates a constraint, and return the count per constraint."""
    violations_df = violations(
        {table: read_table(spark, input_dir, table) for table in STORED_TABLES}
    )
    with OutputFolder(spark, output_dir).publish() as draft:
        return count_violations(
            draft.replace("bank_violations", violations_df), STORED_TABLES
        )


@job
def snapshot_backup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Back up the bank's stored tables as one snapshot, and return its row and null counts by column.

    The backup keeps all source columns, including undeclared ones. It replaces the previous backup only after
    every table has been written and its row count verified.
    """
    source = OutputFolder(spark, input_dir).current()
    with OutputFolder(spark, output_dir).publish() as draft:
        copies = back_up(
            draft,
            {
                table.name: read_raw_table(spark, source, table)
                for table in STORED_TABLES
            },
        )
    return reduce(DataFrame.union, map(_count_rows_and_nulls, copies, copies.values()))


@job
def ledger_clustered_write(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ledger partitioned by day and clustered by time, and return daily totals."""
    ledger = read_table(spark, input_dir, LEDGER).withColumn(
        "day", to_date("created_at")
    )
    with OutputFolder(spark, output_dir).publish() as draft:
        clustered = cluster_by_range(ledger, "day", "created_at", "transaction_id")
        stored = draft.replace(LEDGER_BY_DAY, clustered, partition_by=["day"])
    return stored.groupBy("day").agg(
        count("*").alias("row_count"),
        *_build_time_range_aggregates(),
        total("amount_kzt").alias("total_kzt"),
    )


@job
def account_pair_flows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ledger clustered by sender and receiver, and return completed transaction totals per pair."""
    ledger = read_table(spark, input_dir, LEDGER)
    pair_columns = ["from_account_id", "to_account_id"]
    with OutputFolder(spark, output_dir).publish() as draft:
        stored = draft.replace(
            LEDGER_BY_PAIR, cluster_by_range(ledger, *pair_columns, "transaction_id")
        )
    return (
        completed(stored)
        .dropna(subset=pair_columns)
        .groupBy(*pair_columns)
        .agg(
            count("*").alias("ops"),
            total("amount_kzt").alias("total_kzt"),
            *_build_time_range_aggregates(),
        )
    )


@job
def customer_email_lookup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write customers clustered by lowercase email and active accounts by customer, and count both per email."""
    customers = read_table(spark, input_dir, CUSTOMERS).withColumn(
        "email_key", lower("email")
    )
    active_accounts = read_table(spark, input_dir, ACCOUNTS).filter("is_active")
    with OutputFolder(spark, output_dir).publish() as draft:
        draft.write_all(
            replace={
                CUSTOMERS_BY_EMAIL: cluster_by_range(
                    customers, "email_key", "customer_id"
                ),
                ACTIVE_ACCOUNTS: cluster_by_range(
                    active_accounts, "customer_id", "account_id"
                ),
            }
        )
    return (
        draft.read(CUSTOMERS_BY_EMAIL)
        .filter("email_key IS NOT NULL")
        .join(
            draft.read(ACTIVE_ACCOUNTS).groupBy("customer_id").count(),
            "customer_id",
            "left",
        )
        .groupBy("email_key")
        .agg(
            count("*").alias("customers"),
            F.min("customer_id").alias("first_customer_id"),
            zeroifnull(F.sum("count")).alias("active_accounts"),
        )
    )


def back_up(draft: Draft, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Copy the tables, verify each copy's row count, and return the copies keyed by table name."""
    copies = run_concurrently(
        draft.folder.spark,
        *(partial(_copy_table, draft, name, df) for name, df in tables.items()),
    )
    return dict(zip(tables, copies))


def read_transactions_between(
    folder: OutputFolder, first_day: date, last_day: date
) -> DataFrame:
    """Read an inclusive date range from the output of `ledger_clustered_write`, using partition pruning."""
    return folder.read(LEDGER_BY_DAY).filter(col("day").between(first_day, last_day))


def read_pair_transactions(
    folder: OutputFolder, sender: int, receiver: int
) -> DataFrame:
    """Read the transactions from `sender` to `receiver` in the ledger written by `account_pair_flows`."""
    stored = folder.read(LEDGER_BY_PAIR)
    return stored.filter(
        (col("from_account_id") == sender) & (col("to_account_id") == receiver)
    )


def find_customers_by_email(folder: OutputFolder, email: str) -> DataFrame:
    """Look up customers by case-insensitive email in the table written by `customer_email_lookup`."""
    return folder.read(CUSTOMERS_BY_EMAIL).filter(col("email_key") == lower(lit(email)))


def _build_time_range_aggregates() -> list[Column]:
    return [F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")]


def _copy_table(draft: Draft, name: str, source: DataFrame) -> DataFrame:
    backup = draft.replace(name, source)
    if (actual_count := backup.count()) != (expected_count := source.count()):
        raise TallyhouseError(
            f"the backup of {name} has {actual_count} rows instead of {expected_count}"
        )
    return backup


def _count_rows_and_nulls(name: str, rows: DataFrame) -> DataFrame:
    null_counts = map_from_arrays(
        lit(rows.columns), array(*(count_if(isnull(c)) for c in rows.columns))
    )
    counts = rows.agg(count("*").alias("row_count"), null_counts.alias("nulls"))
    return counts.select(
        "row_count", explode("nulls").alias("column_name", "null_count")
    ).select(lit(name).alias("table_name"), "column_name", "row_count", "null_count")
