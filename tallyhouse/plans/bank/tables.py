"""Schemas for the bank's stored tables and its two request queues."""

from __future__ import annotations

from pyspark.sql.types import CharType

from tallyhouse.schema import (
    BIGINT,
    BOOLEAN,
    DATE,
    MONEY,
    RATE,
    TEXT,
    TIMESTAMP,
    Field,
    ForeignKey,
    Table,
    Unique,
)

BASE_CURRENCY = "KZT"

CUSTOMERS = Table(
    "bank_customers",
    [
        Field("customer_id", BIGINT),
        Field("iin", CharType(12), required=True),
        Field("full_name", TEXT, required=True),
        Field("phone", TEXT),
        Field("email", TEXT),
        Field("status", TEXT, default="'active'"),
        Field("created_at", TIMESTAMP, default="localtimestamp()"),
        Field("daily_limit_kzt", MONEY, default="5000000"),
    ],
    primary_key=["customer_id"],
    serial=True,
    unique=[Unique("unique_iin", ["iin"])],
)

ACCOUNTS = Table(
    "accounts",
    [
        Field("account_id", BIGINT),
        Field("customer_id", BIGINT, required=True),
        Field("account_number", TEXT, required=True),
        Field("currency", CharType(3), required=True),
        Field("balance", MONEY, default="0"),
        Field("is_active", BOOLEAN, default="true"),
        Field("opened_at", TIMESTAMP, default="localtimestamp()"),
        Field("closed_at", TIMESTAMP),
    ],
    primary_key=["account_id"],
    serial=True,
    unique=[Unique("unique_account_number", ["account_number"])],
    foreign_keys=[ForeignKey("customer_id", "bank_customers", "customer_id")],
)

EXCHANGE_RATES = Table(
    "exchange_rates",
    [
        Field("rate_id", BIGINT),
        Field("from_currency", CharType(3), required=True),
        Field("to_currency", CharType(3), required=True),
        Field("rate", RATE, required=True),
        Field("valid_from", TIMESTAMP, default="localtimestamp()"),
        Field("valid_to", TIMESTAMP),
    ],
    primary_key=["rate_id"],
    serial=True,
)

LEDGER = Table(
    "bank_transactions",
    [
        Field("transaction_id", BIGINT),
        Field("from_account_id", BIGINT),
        Field("to_account_id", BIGINT),
        Field("amount", MONEY, required=True),
        Field("currency", CharType(3), required=True),
        Field("exchange_rate", RATE),
        Field("amount_kzt", MONEY),
        Field("type", TEXT, default="'transfer'"),
        Field("status", TEXT, default="'pending'"),
        Field("created_at", TIMESTAMP, default="localtimestamp()"),
        Field("completed_at", TIMESTAMP),
        Field("description", TEXT),
    ],
    primary_key=["transaction_id"],
    serial=True,
    foreign_keys=[
        ForeignKey("from_account_id", "accounts", "account_id"),
        ForeignKey("to_account_id", "accounts", "account_id"),
    ],
)

# The ledger schema when partitioned by the date of `created_at`.
LEDGER_WITH_DAY = Table(LEDGER.name, [*LEDGER.fields, Field("day", DATE)])

STORED_TABLES = (CUSTOMERS, ACCOUNTS, EXCHANGE_RATES, LEDGER)

# In both queues `seq` defines the request order, and rows with the same `seq` are duplicates of one request.
TRANSFER_REQUESTS = Table(
    "transfer_requests",
    [
        Field("seq", BIGINT, required=True),
        Field("requested_at", TIMESTAMP, required=True),
        Field("from_account", TEXT),
        Field("to_account", TEXT),
        Field("amount", MONEY),
        Field("currency", CharType(3)),
        Field("description", TEXT, default="'transfer'"),
        Field("changed_by", TEXT),
        Field("ip", TEXT),
    ],
)

PAYROLL_BATCHES = Table(
    "payroll_batches",
    [
        Field("seq", BIGINT, required=True),
        Field("submitted_at", TIMESTAMP, required=True),
        Field("company_account", TEXT),
        Field("items", TEXT),
        Field("changed_by", TEXT),
        Field("ip", TEXT),
    ],
)

# The next day's queues. Their `seq` continues from the first day, and some first-day requests may be redelivered.
NEXT_DAY_REQUESTS = Table("next_day_requests", TRANSFER_REQUESTS.fields)
NEXT_DAY_BATCHES = Table("next_day_batches", PAYROLL_BATCHES.fields)

# An analyst's verdict on a stored transaction: `confirmed` as suspicious, `cleared`, or still `open`.
TRANSACTION_REVIEWS = Table(
    "transaction_reviews",
    [
        Field("review_id", BIGINT),
        Field("transaction_id", BIGINT, required=True),
        Field("reviewed_at", TIMESTAMP),
        Field("analyst", TEXT),
        Field("verdict", TEXT),
    ],
    primary_key=["review_id"],
)
