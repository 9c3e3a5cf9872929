"""Transaction monitoring jobs that detect ledger patterns missed by per-transaction checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, make_dt_interval, when

from tallyhouse.catalog import job
from tallyhouse.functions.money import total
from tallyhouse.operators.arrivals import compute_earliest_arrivals
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import skewed_lookup_join
from tallyhouse.operators.running import add_running_totals
from tallyhouse.plans.bank.books import BankState
from tallyhouse.plans.bank.reports import (
    SUSPICIOUS_THRESHOLD_KZT,
    completed,
    aggregate_spending_by_day,
    filter_suspicious_transactions,
)
from tallyhouse.plans.bank.tables import LEDGER
from tallyhouse.schema import TOTAL
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table

LARGE_AMOUNT_KZT = 1_000_000


@job
def customer_limit_breaches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the days on which a customer's spending across all their accounts exceeded their daily limit.

    `spread` flags breaches that the per-account check misses because no single account exceeds the limit.
    """
    bank = BankState(spark, input_dir)
    spending_by_account = aggregate_spending_by_day(
        bank.ledger.filter("amount_kzt IS NOT NULL")
    )
    spending_by_customer = (
        spending_by_account.join(
            bank.accounts.select("account_id", "customer_id"), "account_id"
        )
        .groupBy("customer_id", "day")
        .agg(
            total("spent_kzt").alias("spent_kzt"),
            count("*").alias("accounts_used"),
            F.max("spent_kzt").alias("most_by_one"),
        )
    )
    return (
        spending_by_customer.join(bank.customers, "customer_id")
        .filter("spent_kzt > daily_limit_kzt")
        .selectExpr(
            "customer_id",
            "day",
            "daily_limit_kzt",
            "spent_kzt",
            "accounts_used",
            "most_by_one <= daily_limit_kzt AS spread",
        )
    )


@job
def split_transfer_alerts(
    spark: SparkSession,
    input_dir: str,
    *,
    floor: int = LARGE_AMOUNT_KZT,
    threshold: int = SUSPICIOUS_THRESHOLD_KZT,
    hours: int = 24,
) -> DataFrame:
    """Detect structuring: large transfers within the reporting threshold whose trailing-window total exceeds it.

    A sliding window frame would recompute the sum for every row, which is slow for high-volume senders. Instead,
    each transfer is exploded into three events in a per-sender running total: one adds its amount, one reads the
    total after all transfers with the same timestamp are added, and one subtracts the amount `hours` later.
    """
    candidates = (
        read_table(spark, input_dir, LEDGER)
        .filter(
            "type = 'transfer' AND from_account_id IS NOT NULL AND created_at IS NOT NULL"
        )
        .filter(col("amount_kzt").between(floor, threshold))
        .select("transaction_id", "from_account_id", "created_at", "amount_kzt")
    )
    expires_at = col("created_at") + make_dt_interval(hours=lit(hours))
    events = (
        materialize(candidates)
        .withColumn("sign", explode(lit([1, 0, -1])))
        .withColumn("reads", col("sign") == 0)
        .withColumn(
            "at", when(col("sign") < 0, expires_at).otherwise(col("created_at"))
        )
    )
    deltas = {"window_ops": col("sign"), "window_kzt": col("sign") * col("amount_kzt")}
    return (
        add_running_totals(
            events, ["from_account_id"], ["at", "reads", "transaction_id"], deltas
        )
        .filter(col("reads") & (col("window_kzt") > threshold))
        .select(
            "transaction_id",
            "from_account_id",
            "created_at",
            "window_ops",
            col("window_kzt").cast(TOTAL),
        )
    )


@job
def suspicious_account_networks(
    spark: SparkSession, input_dir: str, *, threshold: int = SUSPICIOUS_THRESHOLD_KZT
) -> DataFrame:
    """Find connected components of accounts linked by suspicious transactions, labeled by their lowest account ID."""
    suspicious_transactions = filter_suspicious_transactions(
        read_table(spark, input_dir, LEDGER), threshold
    )
    edges = suspicious_transactions.selectExpr(
        "from_account_id AS source", "to_account_id AS target"
    ).dropna()
    components = connected_components(edges).toDF("account_id", "network_id")
    network_sizes = components.groupBy("network_id").agg(
        count("*").alias("network_size")
    )
    return skewed_lookup_join(components, network_sizes, "network_id").select(
        "account_id", "network_id", "network_size"
    )


@job
def suspicious_funds_trace(
    spark: SparkSession,
    input_dir: str,
    *,
    floor: int = LARGE_AMOUNT_KZT,
    threshold: int = SUSPICIOUS_THRESHOLD_KZT,
) -> DataFrame:
    """Find the earliest time suspicious funds could have reached each account via successively later large payments.

    Only reachable accounts are returned. `direct` flags those that received a suspicious transaction at any time.
    """
    is_suspicious = col("amount_kzt") > threshold
    payments = materialize(
        completed(read_table(spark, input_dir, LEDGER))
        .filter("to_account_id IS NOT NULL AND created_at IS NOT NULL")
        .filter(is_suspicious | (col("amount_kzt") >= floor))
        .select("from_account_id", "to_account_id", "created_at", is_suspicious)
        .toDF("source", "target", "at", "suspicious")
    )
    seed_nodes = payments.filter("suspicious").selectExpr("target AS node", "at")
    direct_recipients = seed_nodes.select("node", lit(True).alias("direct")).distinct()
    return (
        compute_earliest_arrivals(seed_nodes, payments.filter("NOT suspicious"))
        .join(direct_recipients, "node", "left")
        .selectExpr(
            "node AS account_id", "at AS reached_at", "direct IS NOT NULL AS direct"
        )
    )
