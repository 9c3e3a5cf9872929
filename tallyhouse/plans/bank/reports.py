"""Balance and ledger reports.

The DataFrame transformations are shared by the jobs in this module, the closing run and the streaming jobs.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    to_date,
    unix_date,
)

from tallyhouse.catalog import job
from tallyhouse.functions.dates import timestamp_ntz_or_now
from tallyhouse.functions.money import mean, total, sum_or_zero
from tallyhouse.operators.joins import skewed_lookup_join
from tallyhouse.operators.running import add_running_totals
from tallyhouse.plans.bank.books import BankState
from tallyhouse.plans.bank.fx import add_balance_kzt
from tallyhouse.plans.bank.tables import LEDGER
from tallyhouse.schema import TOTAL
from tallyhouse.sources.tables import read_table

SUSPICIOUS_THRESHOLD_KZT = 5_000_000


def completed(ledger: DataFrame) -> DataFrame:
    """Return the transactions whose status is exactly `completed`."""
    return ledger.filter("status = 'completed'")


def group_completed_by_day_and_type(ledger: DataFrame) -> GroupedData:
    """Group completed transactions by day and type. A null day or type forms its own group."""
    return completed(ledger).groupBy(to_date("created_at").alias("day"), "type")


def aggregate_totals_by_day_and_type(ledger: DataFrame) -> DataFrame:
    """Compute `daily_transaction_report` from a batch or streaming ledger."""
    return group_completed_by_day_and_type(ledger).agg(
        count("*").alias("ops"),
        total("amount_kzt").alias("total_kzt"),
        mean("amount_kzt").alias("avg_kzt"),
    )


def aggregate_spending_by_day(ledger: DataFrame) -> DataFrame:
    """Compute `daily_spend` from the given ledger."""
    return (
        ledger.filter("from_account_id IS NOT NULL AND created_at IS NOT NULL")
        .groupBy(
            col("from_account_id").alias("account_id"),
            to_date("created_at").alias("day"),
        )
        .agg(count("*").alias("ops"), sum_or_zero("amount_kzt").alias("spent_kzt"))
    )


def filter_suspicious_transactions(
    ledger: DataFrame, threshold: int = SUSPICIOUS_THRESHOLD_KZT
) -> DataFrame:
    """Compute `suspicious_activity` from a batch or streaming ledger."""
    is_high_risk = col("amount_kzt") > threshold
    return ledger.filter(is_high_risk).select(
        "transaction_id",
        "from_account_id",
        "to_account_id",
        "amount_kzt",
        "created_at",
        is_high_risk.alias("high_risk"),
    )


def aggregate_balances_by_customer(bank: BankState) -> DataFrame:
    """Compute `customer_balance_summary` from the given bank state."""
    # Totals are aggregated and joined back; a window would sort all of a customer's accounts in one task.
    accounts = add_balance_kzt(bank.accounts, bank.quotes)
    totals = accounts.groupBy("customer_id").agg(
        F.sum("balance_kzt").alias("total_kzt")
    )
    return skewed_lookup_join(
        accounts, bank.customers.join(totals, "customer_id"), "customer_id", "inner"
    ).select(
        "account_number",
        "full_name",
        "iin",
        "currency",
        "balance",
        "balance_kzt",
        "total_kzt",
    )


@job
def customer_balance_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each account's KZT balance and its customer's total, which excludes balances with no exchange rate."""
    return aggregate_balances_by_customer(BankState(spark, input_dir))


@job
def daily_transaction_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the count, sum and mean of completed transactions by day and type."""
    return aggregate_totals_by_day_and_type(read_table(spark, input_dir, LEDGER))


@job
def suspicious_activity(
    spark: SparkSession, input_dir: str, *, threshold: int = SUSPICIOUS_THRESHOLD_KZT
) -> DataFrame:
    """Return transactions of any status above the reporting threshold, for anti-money-laundering review."""
    return filter_suspicious_transactions(
        read_table(spark, input_dir, LEDGER), threshold
    )


@job
def daily_spend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each account's outgoing total per day. All types and statuses count, as they do for the daily limit."""
    return aggregate_spending_by_day(read_table(spark, input_dir, LEDGER))


@job
def largest_transactions(
    spark: SparkSession, input_dir: str, *, places: int = 100
) -> DataFrame:
    """Return the top transactions by KZT amount with their rank, breaking ties by lowest id."""
    columns = ["transaction_id", "amount_kzt", "from_account_id", "to_account_id"]
    ledger = read_table(spark, input_dir, LEDGER).filter("amount_kzt IS NOT NULL")
    # Each task keeps only its local top N, so at most `places` rows are ranked in a single partition.
    top_transactions = ledger.orderBy(desc("amount_kzt"), "transaction_id").limit(
        places
    )
    ranking = top_transactions.agg(
        sort_array(collect_list(struct(-col("amount_kzt"), *columns))).alias("ranking")
    )
    return ranking.select(posexplode("ranking").alias("index", "row")).selectExpr(
        "index + 1 AS place", *(f"row.{name}" for name in columns)
    )


@job
def daily_transaction_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return completed totals by day and type, with a running total and the ratio to the previous calendar day."""
    ledger = read_table(spark, input_dir, LEDGER).filter(
        "created_at IS NOT NULL AND amount_kzt IS NOT NULL"
    )
    daily_totals = group_completed_by_day_and_type(ledger).agg(
        total("amount_kzt").alias("total_kzt")
    )
    # The windows process one row per day and type, regardless of ledger size.
    window_spec = Window.partitionBy("type").orderBy(unix_date("day"))
    return daily_totals.withColumns(
        {
            "running_kzt": F.sum("total_kzt").over(window_spec),
            "previous_kzt": F.sum("total_kzt").over(window_spec.rangeBetween(-1, -1)),
        }
    ).withColumn("growth", expr("try_divide(double(total_kzt), double(previous_kzt))"))


@job
def account_statements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build account statements: a numbered debit or credit line per completed transaction, with a running net total."""
    ledger = completed(read_table(spark, input_dir, LEDGER))
    lines = (
        ledger.filter("created_at IS NOT NULL AND amount_kzt IS NOT NULL")
        .selectExpr(
            "transaction_id",
            "created_at",
            "stack(2, false, from_account_id, -amount_kzt, true, to_account_id, amount_kzt)"
            " AS (is_credit, account_id, signed_kzt)",
        )
        .filter("account_id IS NOT NULL")
    )
    totals = {"line_no": lit(1), "running_kzt": col("signed_kzt")}
    return add_running_totals(
        lines, ["account_id"], ["created_at", "transaction_id", "is_credit"], totals
    ).select(
        "transaction_id",
        expr("IF(is_credit, 'credit', 'debit') AS side"),
        "account_id",
        "created_at",
        "line_no",
        "signed_kzt",
        col("running_kzt").cast(TOTAL),
    )


@job
def dormant_accounts(
    spark: SparkSession,
    input_dir: str,
    *,
    as_of: datetime = datetime(2025, 4, 1),
    idle_days: int = 30,
) -> DataFrame:
    """Return active accounts with no completed transaction in the `idle_days` up to `as_of`, with KZT balances."""
    bank = BankState(spark, input_dir)
    last_activity = (
        completed(bank.ledger)
        .filter(col("created_at") <= timestamp_ntz_or_now(as_of))
        .select(
            explode(array("from_account_id", "to_account_id")).alias("account_id"),
            "created_at",
        )
        .groupBy("account_id")
        .agg(F.max("created_at").alias("last_activity_at"))
    )
    is_idle = isnull("last_activity_at") | (
        col("last_activity_at") < timestamp_ntz_or_now(as_of - timedelta(idle_days))
    )
    dormant = (
        bank.accounts.filter("is_active")
        .join(last_activity, "account_id", "left")
        .filter(is_idle)
    )
    return add_balance_kzt(dormant, bank.quotes).select(
        "account_id", "customer_id", "last_activity_at", "balance_kzt"
    )
