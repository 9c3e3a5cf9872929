"""Validate raw transfer requests and turn them into journal entries ready for posting."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    to_date,
    try_element_at,
    when,
)

from tallyhouse.catalog import job
from tallyhouse.functions.jsontext import build_json_object
from tallyhouse.functions.logic import first_matching_label
from tallyhouse.functions.money import ceiled_quotient, rounded_quotient
from tallyhouse.operators import drawdown
from tallyhouse.operators.joins import lookup_join, semi_join
from tallyhouse.operators.reruns import deduplicate_calls
from tallyhouse.plans.bank.books import COMPRESSION, BankState
from tallyhouse.plans.bank.fx import get_base_rates
from tallyhouse.plans.bank.reports import aggregate_spending_by_day
from tallyhouse.plans.bank.tables import TRANSFER_REQUESTS
from tallyhouse.schema import MONEY, TOTAL
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table

COMPLETED = "completed"

# Rejection reasons that don't depend on earlier requests. The first true condition applies, so a null status passes.
REJECTION_CONDITIONS = {
    "amount must be positive": "(amount > 0) IS NOT TRUE",
    "unknown sender": "sender IS NULL",
    "customer inactive": "customer_status <> 'active'",
    "unknown receiver": "receiver IS NULL",
    "receiver inactive": "receiver_active IS NOT TRUE",
    "no rate": "rate IS NULL OR sender_rate IS NULL OR receiver_rate IS NULL",
}
SHORTFALL_VERDICTS = {
    "daily limit exceeded": drawdown.OVER_LIMIT,
    "insufficient funds": drawdown.OVER_FUNDS,
}
# A request that passes every check is still rejected if its value overflows the ledger column.
OVERFLOW = "numeric field overflow"

# Request metadata that is posted with the entry but doesn't affect the outcome.
_METADATA_COLUMNS = ("description", "changed_by", "ip")


def first_day(requests: DataFrame) -> date:
    """Return the earliest request date, or `date.max` if there is none."""
    return requests.agg(F.min(to_date("requested_at"))).first()[0] or date.max


def get_spending_since(start_day: date, bank: BankState) -> DataFrame:
    """Return stored daily spending from `start_day` onward, as a queue spans only the ledger's most recent days."""
    return aggregate_spending_by_day(bank.ledger_since(start_day))


def price_requests(
    requests: DataFrame, bank: BankState, spending: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return deduplicated requests with the `keep` columns and either a `refusal` or the amounts `drawdown` needs.

    A request's KZT value is compared with the daily limit and available funds without rounding; both bounds are
    inclusive. Each leg converts that value to its own account's currency. The limit is set per customer but
    applied per account, and the account's stored `spending` for the day counts toward it.
    """
    unused_columns = [name for name in _METADATA_COLUMNS if name not in keep]
    enriched = _resolve(requests.drop(*unused_columns), bank, spending).withColumn(
        "refusal",
        first_matching_label(
            (reason, expr(condition))
            for reason, condition in REJECTION_CONDITIONS.items()
        ),
    )

    def to_account_currency(
        rate_column: str, divide: Callable[[Column, Column], Column]
    ) -> Column:
        # Most requests are already in the account's currency and can skip the expensive exact division.
        converted = divide(col("value"), col(rate_column))
        return when(expr(f"rate = {rate_column}"), col("amount")).otherwise(converted)

    overflows = isnotnull("value") & F.round("value", 2).try_cast(MONEY).isNull()
    transfer_amounts = {
        "spend": F.round("value", 2),
        "debit": to_account_currency("sender_rate", rounded_quotient),
        "credit": to_account_currency("receiver_rate", rounded_quotient),
    }
    amounts = {
        name: when(overflows, 0).otherwise(amount)
        for name, amount in transfer_amounts.items()
    } | {
        "limit_slack": expr(
            "daily_limit_kzt - coalesce(spent_kzt, 0) - ceil(value, 2)"
        ),
        "funds_slack": col("balance")
        - to_account_currency("sender_rate", ceiled_quotient),
    }
    return enriched.withColumn(
        "value", expr("IF(refusal IS NULL, amount * rate, NULL)")
    ).select(
        "seq",
        "sender",
        "day",
        "receiver",
        "refusal",
        *keep,
        overflows.alias("overflows"),
        *(amount.cast(TOTAL).alias(name) for name, amount in amounts.items()),
    )


def decide_in_order(priced: DataFrame, spend_credits: bool = False) -> DataFrame:
    """Add each priced request's `outcome`, and its `amount_kzt` if it is completed.

    Completed requests consume the sender's funds and daily limit; rejected requests have no effect. Funds
    received in the same run can be spent only if `spend_credits` is set.
    """
    priced = materialize(priced, compression=COMPRESSION)
    settle = drawdown.settle_with_credits if spend_credits else drawdown.settle
    settled = settle(priced.filter("refusal IS NULL"))
    return (
        settled.unionByName(
            priced.filter("refusal IS NOT NULL"), allowMissingColumns=True
        )
        .withColumn(
            "outcome",
            _build_outcome_column(
                col("verdict"), when(col("overflows"), OVERFLOW).otherwise(COMPLETED)
            ),
        )
        .withColumn(
            "amount_kzt", when(col("outcome") == COMPLETED, col("spend").cast(MONEY))
        )
    )


def build_transfer_entries(requests: DataFrame, bank: BankState) -> DataFrame:
    """Validate the transfer requests and build a journal entry for each outcome."""
    return describe_transfers(decide_transfers(requests, bank))


def decide_transfers(requests: DataFrame, bank: BankState) -> DataFrame:
    """Determine each request's outcome for `Books.post`, keeping only the columns needed to build its entry."""
    passthrough_columns = [
        "requested_at",
        "amount",
        "currency",
        "rate",
        *_METADATA_COLUMNS,
    ]
    priced = price_requests(
        requests,
        bank,
        get_spending_since(first_day(requests), bank),
        keep=passthrough_columns,
    )
    return decide_in_order(priced).select(
        "seq",
        lit(0).alias("position"),
        (col("outcome") == COMPLETED).alias("booked"),
        "outcome",
        "sender",
        "receiver",
        "debit",
        "credit",
        "amount_kzt",
        *passthrough_columns,
    )


def describe_transfers(decisions: DataFrame) -> DataFrame:
    """Add the remaining journal entry columns to the output of `decide_transfers`."""
    is_completed = col("booked")
    audit_json = when(is_completed, build_json_object(amount=col("amount"))).otherwise(
        build_json_object(err=col("outcome"))
    )
    return decisions.withColumns(
        {
            "called_at": col("requested_at"),
            "from_account_id": col("sender"),
            "to_account_id": col("receiver"),
            "exchange_rate": col("rate"),
            "type": lit("transfer"),
            "table_name": lit("transactions"),
            "action": when(is_completed, "transfer_completed").otherwise(
                "transfer_failed"
            ),
            "new_values": audit_json,
        }
    )


@job
def transfer_screen(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate each queued transfer in isolation without posting it; the outcome is `ok` if it would pass."""
    priced = _price_queued_requests(BankState(spark, input_dir))
    return priced.select(
        "seq",
        _build_outcome_column(drawdown.standalone_verdict(), lit("ok")).alias(
            "outcome"
        ),
    )


@job
def transfer_serial_replay(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replay the queued transfers exactly as if run serially, so later transfers can spend funds received earlier."""
    priced = _price_queued_requests(BankState(spark, input_dir))
    return decide_in_order(priced, spend_credits=True).select(
        "seq", "outcome", "amount_kzt"
    )


def _price_queued_requests(bank: BankState) -> DataFrame:
    requests = read_table(bank.spark, bank.source, TRANSFER_REQUESTS)
    return price_requests(requests, bank, get_spending_since(first_day(requests), bank))


def _build_outcome_column(verdict: Column, default_outcome: Column) -> Column:
    shortfalls = [
        (reason, verdict == code) for reason, code in SHORTFALL_VERDICTS.items()
    ]
    return coalesce("refusal", first_matching_label(shortfalls), default_outcome)


def _resolve(requests: DataFrame, bank: BankState, spending: DataFrame) -> DataFrame:
    """Deduplicate requests and enrich each with its exchange rate, both accounts and the sender's stored spending."""
    bank = bank.limited_to(
        requests.select(
            explode(array("from_account", "to_account")).alias("account_number")
        )
    )
    # Attach spending to the sender's account as a map of daily totals, which avoids a shuffle of the requests.
    spent_by_day = map_from_entries(collect_list(struct("day", "spent_kzt"))).alias(
        "spent_by_day"
    )
    account_spending = (
        semi_join(spending, bank.accounts, "account_id")
        .groupBy("account_id")
        .agg(spent_by_day)
    )
    rates = get_base_rates(bank.quotes).filter("rate > 0")
    accounts = lookup_join(bank.accounts, rates, "currency")
    senders = lookup_join(
        lookup_join(accounts, bank.customers, "customer_id"),
        account_spending,
        "account_id",
    ).selectExpr(
        "account_number AS from_account",
        "account_id AS sender",
        "rate AS sender_rate",
        "status AS customer_status",
        "balance",
        "daily_limit_kzt",
        "spent_by_day",
    )
    receivers = accounts.selectExpr(
        "account_number AS to_account",
        "account_id AS receiver",
        "rate AS receiver_rate",
        "is_active AS receiver_active",
    )
    enriched = lookup_join(
        lookup_join(deduplicate_calls(requests), receivers, "to_account"),
        senders,
        "from_account",
    )
    enriched = lookup_join(enriched, rates, "currency").withColumn(
        "day", to_date("requested_at")
    )
    return enriched.withColumn("spent_kzt", try_element_at("spent_by_day", "day")).drop(
        "spent_by_day"
    )
