"""Exchange rate lookups and conversion of foreign-currency amounts to the base currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, isnull, lit, max_by, struct

from tallyhouse.catalog import job
from tallyhouse.functions.money import EXACT_DECIMAL_TYPE, exact_product, sum_or_zero
from tallyhouse.operators.intervals import lookup_as_of
from tallyhouse.operators.joins import lookup_join, cross_join
from tallyhouse.plans.bank.tables import ACCOUNTS, BASE_CURRENCY, EXCHANGE_RATES, LEDGER
from tallyhouse.schema import RATE, TOTAL
from tallyhouse.sources.tables import read_table


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest `rate` for each quoted pair of distinct currencies.

    Selects the quote with the latest `valid_from` (null ranks highest, and future dates are included), breaking
    ties by highest `rate_id`. `valid_to` is ignored, and no inverse or cross rates are derived.
    """
    recency_key = struct(isnull("valid_from"), "valid_from", "rate_id")
    fx_quotes = quotes.filter("from_currency <> to_currency")
    return fx_quotes.groupBy("from_currency", "to_currency").agg(
        max_by("rate", recency_key).alias("rate")
    )


def get_base_rates(quotes: DataFrame, base: str = BASE_CURRENCY) -> DataFrame:
    """Return the latest `rate` from each `currency` to the base currency, whose own rate is always 1."""
    latest_quotes = get_latest_quotes(quotes.filter(col("to_currency") == base))
    identity_rate = quotes.sparkSession.range(0, 1, numPartitions=1).select(
        lit(base), lit(1).cast(RATE)
    )
    return latest_quotes.selectExpr("from_currency AS currency", "rate").union(
        identity_rate
    )


def add_balance_kzt(accounts: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add each account's unrounded `balance_kzt` at the latest rate, or null if there is no rate."""
    accounts_with_rates = lookup_join(accounts, get_base_rates(quotes), "currency")
    return accounts_with_rates.select(
        *accounts.columns,
        exact_product(col("balance"), col("rate")).alias("balance_kzt"),
    )


@job
def fx_latest_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest rate for every ordered pair of known currencies, or null if the pair is unquoted."""
    quotes = read_table(spark, input_dir, EXCHANGE_RATES)
    currencies = quotes.select(
        explode(array("from_currency", "to_currency"))
    ).distinct()
    currency_pairs = cross_join(
        currencies.toDF("from_currency"), currencies.toDF("to_currency")
    )
    return currency_pairs.join(
        get_latest_quotes(quotes), currency_pairs.columns, "left"
    ).withColumn("rate", expr("IF(from_currency = to_currency, 1, rate)"))


@job
def fx_convert_ledger(
    spark: SparkSession, input_dir: str, *, base: str = BASE_CURRENCY
) -> DataFrame:
    """Convert each transaction's amount to the base currency at the latest rate, without rounding.

    The output column is named after the base currency (`value_kzt` by default) and is null if there is no rate.
    """
    rates = get_base_rates(read_table(spark, input_dir, EXCHANGE_RATES), base)
    return lookup_join(read_table(spark, input_dir, LEDGER), rates, "currency").select(
        "transaction_id",
        "rate",
        expr("amount * rate").cast(EXACT_DECIMAL_TYPE).alias(f"value_{base.lower()}"),
    )


@job
def currency_positions(
    spark: SparkSession, input_dir: str, *, base: str = "USD"
) -> DataFrame:
    """Sum the bank's balances and completed turnover by currency, and convert them to a reporting currency.

    Converted values are exact, and null for currencies with no direct quote to the reporting currency.
    """
    balances = read_table(spark, input_dir, ACCOUNTS).select("currency", "balance")
    turnover = read_table(spark, input_dir, LEDGER).selectExpr(
        "currency", "IF(status = 'completed', amount, NULL) AS turnover"
    )
    amount_cols = ("balance", "turnover")
    positions = balances.unionByName(turnover, allowMissingColumns=True).groupBy(
        "currency"
    )
    positions = positions.agg(*(sum_or_zero(name).alias(name) for name in amount_cols))
    return lookup_join(
        positions,
        get_base_rates(read_table(spark, input_dir, EXCHANGE_RATES), base),
        "currency",
    ).select(
        "currency",
        "rate",
        *amount_cols,
        *(
            exact_product(col(name), col("rate")).alias(f"{name}_base")
            for name in amount_cols
        ),
    )


@job
def fx_as_of_valuation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Value each foreign-currency transaction at the rate as of `created_at`, and compare with the booked amount."""
    quotes = read_table(spark, input_dir, EXCHANGE_RATES).filter(
        col("to_currency") == BASE_CURRENCY
    )
    rate_history = quotes.selectExpr(
        "from_currency AS currency", "valid_from", "valid_to", "rate_id", "rate"
    )
    fx_transactions = read_table(spark, input_dir, LEDGER).filter(
        col("currency") != BASE_CURRENCY
    )
    value_kzt = expr("round(amount * rate, 2)").cast(TOTAL)
    return lookup_as_of(
        fx_transactions, rate_history, "currency", at="created_at", tie_break="rate_id"
    ).select(
        "transaction_id",
        "rate_id",
        "rate",
        value_kzt.alias("value_kzt"),
        (col("amount_kzt") - value_kzt).alias("difference_kzt"),
    )
