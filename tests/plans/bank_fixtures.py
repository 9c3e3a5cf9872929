"""Synthetic bank test data and a sequential reference implementation of transfer processing."""

from __future__ import annotations

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow.parquet as pq

from tallyhouse.plans.bank.tables import (
    ACCOUNTS,
    CUSTOMERS,
    EXCHANGE_RATES,
    LEDGER,
    PAYROLL_BATCHES,
    TRANSFER_REQUESTS,
)
from tests.support import InputFolder

OPENING_BALANCES = {1: 1_000, 2: 50, 3: 900, 4: 500, 5: 0, 6: 70, 7: None, 8: 0}


def add_small_bank(inputs: InputFolder) -> None:
    inputs.add_values(
        CUSTOMERS,
        "customer_id iin full_name status daily_limit_kzt",
        (1, "000000000001", "Aru", "active", 6_000),
        (2, "000000000002", "Bek", "active", 2_000),
        (3, "000000000003", "Dan", "blocked", 2_000),
        (4, "000000000004", "Aru", None, None),
    )
    inputs.add_values(
        ACCOUNTS,
        "account_id customer_id account_number currency balance is_active",
        (1, 1, "ARU", "KZT", 1_000, True),
        (2, 1, "ARU-USD", "USD", 50, True),
        (3, 2, "BEK", "KZT", 900, True),
        (4, 3, "DAN", "KZT", 500, True),
        (5, 2, "BEK-CLOSED", "KZT", 0, False),
        (6, 2, "BEK-XTS", "XTS", 70, True),
        (7, 4, "OPEN-USD", "USD", None, True),
        (8, 1, "ARU-2", "KZT", 0, True),
    )
    inputs.add_values(
        EXCHANGE_RATES,
        "rate_id from_currency to_currency rate valid_from",
        (1, "USD", "KZT", 390, "2025-03-01"),
        (2, "USD", "KZT", 400, "2025-03-01"),
        (3, "USD", "KZT", 300, "2025-01-01"),
        (4, "KZT", "XTS", "0.02", None),
    )
    inputs.add_values(
        LEDGER,
        "transaction_id from_account_id to_account_id amount currency amount_kzt type status created_at",
        (70, 3, 1, 1_500, "KZT", 1_500, "transfer", "failed", "2025-03-29 23:59:59"),
    )
    inputs.add(TRANSFER_REQUESTS)
    inputs.add(PAYROLL_BATCHES)


def make_request(
    seq: int, sender: str | None, receiver: str | None, amount, currency="KZT", day=30
) -> dict:
    accounts = {"from_account": sender, "to_account": receiver}
    return {
        "seq": seq,
        "requested_at": f"2025-03-{day} 12:00",
        **accounts,
        "amount": amount,
        "currency": currency,
    }


def batch(seq: int, company_account: str | None, items: str | None) -> dict:
    return {
        "seq": seq,
        "submitted_at": "2025-03-30 08:00",
        "company_account": company_account,
        "items": items,
        "ip": "::1",
    }


def reference_transfer_decisions(input_dir, spend_credits: bool) -> list[tuple]:
    """Return the expected `(seq, outcome, amount_kzt)` for each transfer request in `input_dir`."""

    def read_rows(table):
        return pq.read_table(f"{input_dir}/{table.name}.parquet").to_pylist()

    def convert_and_round(amount, rate=1):
        with localcontext(prec=80):
            return (amount / rate).quantize(Decimal("0.01"), ROUND_HALF_UP)

    quotes = sorted(
        read_rows(EXCHANGE_RATES),
        key=lambda q: (q["valid_from"] is None, q["valid_from"] or 0, q["rate_id"]),
    )
    rates = {
        quote["from_currency"]: quote["rate"]
        for quote in quotes
        if quote["to_currency"] == "KZT"
    } | {"KZT": 1}
    customers = {customer["customer_id"]: customer for customer in read_rows(CUSTOMERS)}
    accounts = {
        account["account_number"]: customers[account["customer_id"]] | account
        for account in read_rows(ACCOUNTS)
    }
    daily_spend = Counter()
    for transaction in read_rows(LEDGER):
        if transaction["created_at"]:
            daily_spend[
                transaction["from_account_id"], transaction["created_at"].date()
            ] += (transaction["amount_kzt"] or 0)

    def process_request(request):
        sender = accounts.get(request["from_account"])
        receiver = accounts.get(request["to_account"])
        if (request["amount"] or 0) <= 0:
            return "amount must be positive", None
        if not sender:
            return "unknown sender", None
        if sender["status"] not in ("active", None):
            return "customer inactive", None
        if not (receiver and receiver["is_active"]):
            return "receiver inactive" if receiver else "unknown receiver", None
        rate, sender_rate, receiver_rate = (
            rates.get(record["currency"], 0) for record in (request, sender, receiver)
        )
        if min(rate, sender_rate, receiver_rate) <= 0:
            return "no rate", None
        amount_kzt = request["amount"] * rate
        spend_key = (sender["account_id"], request["requested_at"].date())
        if (
            sender["daily_limit_kzt"] is not None
            and daily_spend[spend_key] + amount_kzt > sender["daily_limit_kzt"]
        ):
            return "daily limit exceeded", None
        if sender["balance"] is not None:
            if sender["balance"] * sender_rate < amount_kzt:
                return "insufficient funds", None
            sender["balance"] -= convert_and_round(amount_kzt, sender_rate)
        if spend_credits and receiver["balance"] is not None:
            receiver["balance"] += convert_and_round(amount_kzt, receiver_rate)
        daily_spend[spend_key] += convert_and_round(amount_kzt)
        return "completed", convert_and_round(amount_kzt)

    requests_by_seq = {
        request["seq"]: request for request in read_rows(TRANSFER_REQUESTS)
    }
    return [
        (seq, *process_request(requests_by_seq[seq])) for seq in sorted(requests_by_seq)
    ]
