"""Parse JSON payroll batches and validate their items for payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    posexplode,
    when,
    zeroifnull,
)

from tallyhouse.catalog import job
from tallyhouse.functions import jsontext
from tallyhouse.functions.logic import first_matching_label
from tallyhouse.operators.joins import lookup_join, skewed_lookup_join, semi_join
from tallyhouse.plans.bank.books import COMPRESSION, BankState
from tallyhouse.plans.bank.tables import BASE_CURRENCY, PAYROLL_BATCHES
from tallyhouse.schema import MONEY, RATE, TOTAL
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table

PAID = "paid"
# Items from batches above this size are repartitioned across tasks.
LONG_BATCH_BYTES = 100_000

# Failure reasons in priority order; the first match applies. Funds, limits, status and sign aren't validated.
FAILURE_CONDITIONS = {
    "bad_batch": "position = 0",
    "bad_company": "company_id IS NULL",
    "bad_amount": "amount IS NULL",
    "employee_not_found": "payee_id IS NULL",
}


def explode_batches(batches: DataFrame) -> DataFrame:
    """Return one row per batch item, with its 1-based `position`, `iin`, `amount`, `description` and `item` JSON.

    A batch that isn't a JSON array yields one row at position 0 with null item fields. Batches are deduplicated.
    """
    # Tagged values are never empty, so the empty string is a safe sentinel for a malformed batch.
    elements = coalesce(jsontext.parse_array_elements(col("items")), array(lit("")))
    is_item = ~col("element").eqNullSafe("")
    batch_columns = [name for name in batches.columns if name != "items"]
    is_long = zeroifnull(octet_length("items")) > LONG_BATCH_BYTES
    short_batch_items, long_batch_items = (
        batches.filter(size_filter)
        .distinct()
        .select(*batch_columns, posexplode(elements).alias("index", "element"))
        for size_filter in (~is_long, is_long)
    )
    return (
        # One batch may hold a large share of all items, so repartition before parsing them to avoid skew.
        short_batch_items.union(long_batch_items.repartition("seq", "index"))
        .withColumn(
            "fields",
            jsontext.explode_fields(col("element"), "iin", "amount", "description"),
        )
        .select(
            *batch_columns,
            when(is_item, col("index") + 1).otherwise(0).alias("position"),
            jsontext.tagged_to_string(col("fields.iin")).alias("iin"),
            jsontext.tagged_to_decimal(col("fields.amount"), MONEY).alias("amount"),
            jsontext.tagged_to_string(col("fields.description")).alias("description"),
            when(is_item, jsontext.as_json(col("element"))).alias("item"),
        )
    )


def build_payroll_entries(batches: DataFrame, bank: BankState) -> DataFrame:
    """Validate the payroll items and build a journal entry for each outcome."""
    return describe_payroll(decide_payroll(batches, bank))


def decide_payroll(batches: DataFrame, bank: BankState) -> DataFrame:
    """Determine each item's outcome independently, for use by `Books.post`.

    The company must pay from a KZT account. Payments go to the payee's KZT account with the lowest id. Accounts
    and customers are filtered to those the items reference, so a small queue shuffles neither table.
    """
    accounts = bank.accounts.filter(col("currency") == BASE_CURRENCY)
    companies = accounts.selectExpr(
        "account_number AS company_account", "account_id AS company_id"
    )
    companies = materialize(semi_join(companies, batches, "company_account"))
    batches = lookup_join(batches, companies, "company_account")
    items = materialize(
        explode_batches(batches).drop("company_account"), compression=COMPRESSION
    )
    employees = materialize(
        semi_join(bank.customers.select("customer_id", "iin"), items, "iin")
    )
    payees = (
        lookup_join(accounts, employees, "customer_id", "inner")
        .groupBy("iin")
        .agg(F.min("account_id").alias("payee_id"))
    )
    items = skewed_lookup_join(items, payees, "iin")

    outcome = first_matching_label(
        ((reason, expr(condition)) for reason, condition in FAILURE_CONDITIONS.items()),
        PAID,
    )
    return items.withColumn("outcome", outcome).withColumn(
        "booked", col("outcome") == PAID
    )


def describe_payroll(decisions: DataFrame) -> DataFrame:
    """Add the remaining journal entry columns to the output of `decide_payroll`. The `iin` column isn't required."""
    is_paid = col("booked")
    amount = when(is_paid, col("amount"))
    return decisions.withColumns(
        {
            "called_at": col("submitted_at"),
            "from_account_id": when(is_paid, col("company_id")),
            "to_account_id": when(is_paid, col("payee_id")),
            "amount": amount,
            "currency": lit(BASE_CURRENCY),
            "exchange_rate": lit(None).cast(RATE),
            "amount_kzt": amount,
            "debit": amount.cast(TOTAL),
            "credit": amount.cast(TOTAL),
            "type": lit("salary"),
            "table_name": lit("salary"),
            "action": col("outcome"),
            "new_values": col("item"),
        }
    )


@job
def payroll_items(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the queued payroll batches into typed items with their positions and exact decimal amounts."""
    items = explode_batches(
        read_table(spark, input_dir, PAYROLL_BATCHES).select("seq", "items")
    )
    return items.filter("position > 0").select(
        "seq", "position", "iin", "amount", "description"
    )
