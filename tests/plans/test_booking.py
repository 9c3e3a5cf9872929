import json
import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse.catalog import get_reference_sql
from tallyhouse.errors import SchemaMismatchError
from tallyhouse.plans.bank.audit import (
    audit_payee_search,
    audit_trail,
    read_payee_history,
)
from tallyhouse.plans.bank.booking import process_salary_batches, process_transfers
from tallyhouse.plans.bank.closing import bank_close_run
from tallyhouse.plans.bank.tables import (
    ACCOUNTS,
    CUSTOMERS,
    EXCHANGE_RATES,
    PAYROLL_BATCHES,
    STORED_TABLES,
    TRANSFER_REQUESTS,
)
from tallyhouse.plans.bank.transfers import transfer_serial_replay
from tallyhouse.schema import Table
from tallyhouse.sources.output import OutputFolder
from tests.plans.bank_fixtures import (
    OPENING_BALANCES,
    add_small_bank,
    batch,
    reference_transfer_decisions,
    make_request,
)
from tests.support import (
    collect_multiset,
    collect_dict,
    collect_in_seq_order,
    get_physical_plan,
    run_sql,
    stopped_after_writing,
    collect_tuples,
)

SALARY_ITEMS_JSON = '[{"iin": "000000000002", "amount": 5500, "description": "March"}, {"iin": "000000000004", "amount": 1}]'


@pytest.fixture
def bank(inputs):
    add_small_bank(inputs)
    return inputs


def read_balances(output_folder):
    return collect_dict(output_folder.read("accounts"), "account_id", "balance")


def test_transfer_validations_apply_in_order(spark, bank):
    cases = [
        (("nobody", "BEK", 0), "amount must be positive"),
        (("ARU", "BEK", None), "amount must be positive"),
        (("aru", None, 1), "unknown sender"),
        (("DAN", None, 1), "customer inactive"),
        (("ARU", "BEK ", 1), "unknown receiver"),
        (("ARU", "BEK-CLOSED", 1, "XTS"), "receiver inactive"),
        (("ARU", "BEK", 1, "usd"), "no rate"),
        (("ARU", "BEK-XTS", 1), "no rate"),
        (("BEK-XTS", "ARU", 1), "no rate"),
        (("BEK-CLOSED", "ARU", 1), "insufficient funds"),
        (("BEK", "ARU", "2000.01"), "daily limit exceeded"),
        # A failed transaction on the 29th already counts 1,500 toward that day's limit.
        (("BEK", "ARU", "500.01", "KZT", 29), "daily limit exceeded"),
        (("BEK", "ARU", 500, "KZT", 29), "completed"),
        (("BEK", "ARU", "0.01", "KZT", 29), "daily limit exceeded"),
        (("BEK", "ARU", "400.01"), "insufficient funds"),
        (("BEK", "DAN", 1, "USD"), "completed"),
        (("ARU", "BEK", "1000.01"), "insufficient funds"),
        (("OPEN-USD", "ARU", 10**12), "completed"),
    ]
    requests = [make_request(seq, *transfer) for seq, (transfer, _) in enumerate(cases)]
    bank.add(TRANSFER_REQUESTS, requests[::-1] + requests)
    assert collect_in_seq_order(process_transfers(spark, bank.path)) == [
        outcome for _, outcome in cases
    ]


def test_transfer_processing_is_incremental_and_idempotent(spark, bank, output):
    bank.add(
        TRANSFER_REQUESTS,
        [make_request(1, "ARU-USD", "BEK", 1_002), make_request(2, "DAN", "BEK", 1)],
    )
    process_transfers(spark, bank.path, output.path)
    process_transfers(spark, bank.path, output.path)
    assert output.current().number == 1
    assert read_balances(output) == OPENING_BALANCES | {2: Decimal("47.49"), 3: 1_902}

    new_account = (9, 1, "NEW", "KZT", 5, True)
    bank.add_values(
        ACCOUNTS,
        "account_id customer_id account_number currency balance is_active",
        new_account,
    )
    bank.add(
        TRANSFER_REQUESTS,
        [
            make_request(3, "BEK", "NEW", 1_902),
            make_request(4, "ARU-USD", "BEK", 4_999),
        ],
    )
    outcomes = collect_in_seq_order(process_transfers(spark, bank.path, output.path))
    assert outcomes == [
        "completed",
        "customer inactive",
        "completed",
        "daily limit exceeded",
    ]
    assert read_balances(output) == OPENING_BALANCES | {
        2: Decimal("47.49"),
        3: 0,
        9: 1_907,
    }
    assert collect_dict(
        output.read("bank_transactions"), "transaction_id", "amount_kzt"
    ) == {70: 1_500, 71: 1_002, 72: 1_902}
    assert sorted(
        collect_tuples(output.read("audit_log"), "log_id", "record_id", "new_values")
    ) == [
        (1, 71, '{"amount":1002.00}'),
        (2, None, '{"err":"customer inactive"}'),
        (3, 72, '{"amount":1902.00}'),
        (4, None, '{"err":"daily limit exceeded"}'),
    ]


def test_failed_payroll_item_does_not_affect_other_items(spark, bank, output):
    max_amount_item = '{"iin": "000000000003", "amount": 9999999999999999.99}'
    batches = [
        batch(1, "ARU", SALARY_ITEMS_JSON),
        batch(2, "ARU-USD", SALARY_ITEMS_JSON),
        batch(3, "ARU", SALARY_ITEMS_JSON[:-1]),
        batch(4, "ARU", "[]"),
        batch(
            5,
            "ARU-2",
            f'[null, {{"iin": "000000000002", "amount": "tbd"}}, {max_amount_item}, {max_amount_item}]',
        ),
    ]
    bank.add(PAYROLL_BATCHES, batches * 2)
    process_salary_batches(spark, bank.path, output.path)
    assert sorted(
        collect_tuples(
            process_salary_batches(spark, bank.path, output.path),
            "seq",
            "position",
            "outcome",
        )
    ) == [
        *[
            (1, 1, "paid"),
            (1, 2, "employee_not_found"),
            (2, 1, "bad_company"),
            (2, 2, "bad_company"),
        ],
        *[
            (3, 0, "bad_batch"),
            (5, 1, "bad_amount"),
            (5, 2, "bad_amount"),
            (5, 3, "paid"),
            (5, 4, "paid"),
        ],
    ]
    twice_max_amount = Decimal("19999999999999999.98")
    assert read_balances(output) == OPENING_BALANCES | {
        1: -4_500,
        3: 6_400,
        4: 500 + twice_max_amount,
        8: -twice_max_amount,
    }
    first_payment_df = output.read("bank_transactions").filter("transaction_id = 71")
    assert collect_tuples(
        first_payment_df, "type", "status", "exchange_rate", "description"
    ) == [("salary", "completed", None, "March")]
    assert output.read("audit_log").count() == 9


def test_interrupted_close_commits_nothing_and_retry_matches_clean_run(
    spark, bank, output
):
    bank.add(PAYROLL_BATCHES, [batch(1, "ARU", SALARY_ITEMS_JSON)])
    bank.add(
        TRANSFER_REQUESTS,
        [make_request(1, "BEK", "DAN", 2_000), make_request(2, "ARU", "DAN", 501)],
    )
    with stopped_after_writing("transfer_outcomes"):
        bank_close_run(spark, bank.path, output.path)
    assert output.current().tables == {}

    day = date(2025, 3, 30)
    expected = collect_multiset(
        [(day, "salary", 1, 1, 5_500), (day, "transfer", 1, 1, 2_000)]
    )
    assert collect_multiset(bank_close_run(spark, bank.path, output.path)) == expected
    assert collect_multiset(bank_close_run(spark, bank.path, output.path)) == expected
    assert collect_in_seq_order(output.read("transfer_outcomes")) == [
        "completed",
        "daily limit exceeded",
    ]
    transaction_types = collect_dict(
        output.read("bank_transactions"), "transaction_id", "type"
    )
    assert transaction_types == {70: "transfer", 71: "salary", 72: "transfer"}
    assert (
        collect_dict(
            output.read("customer_balance_summary"), "account_number", "total_kzt"
        )["ARU"]
        == 15_500
    )

    baseline_output = OutputFolder(spark)
    bank_close_run(spark, bank.path, baseline_output.path)
    for table in baseline_output.current().tables:
        assert collect_multiset(output.read(table)) == collect_multiset(
            baseline_output.read(table)
        )


def test_initial_run_supports_partitioned_input_ledger(spark, bank, output):
    (file,) = Path(bank.path, "bank_transactions.parquet").iterdir()
    (file.parent / "day=2025-03-29").mkdir()
    file.rename(file.parent / "day=2025-03-29" / file.name)
    bank.add(
        TRANSFER_REQUESTS,
        [
            make_request(1, "BEK", "ARU", 501, day=29),
            make_request(2, "BEK", "ARU", 500, day=29),
        ],
    )
    process_transfers(spark, bank.path, output.path)
    assert collect_dict(
        output.read("bank_transactions"), "transaction_id", "amount"
    ) == {70: 1_500, 71: 500}


def test_close_rejects_input_with_missing_column(spark, inputs):
    for table in (
        *STORED_TABLES,
        PAYROLL_BATCHES,
        Table(TRANSFER_REQUESTS.name, TRANSFER_REQUESTS.fields[:-1]),
    ):
        inputs.add(table)
    with pytest.raises(SchemaMismatchError, match="transfer_requests: ip is missing"):
        bank_close_run(spark, inputs.path)


def test_serial_replay_allows_spending_received_funds(spark, bank):
    transfers = [
        ("ARU-2", "BEK", 1),
        ("ARU", "ARU-2", 1_000),
        *[("ARU-2", "ARU-2", 1_000)] * 7,
    ]
    bank.add(
        TRANSFER_REQUESTS,
        [make_request(seq, *transfer) for seq, transfer in enumerate(transfers)],
    )
    outcomes = collect_in_seq_order(transfer_serial_replay(spark, bank.path))
    assert outcomes == [
        "insufficient funds",
        *["completed"] * 7,
        "daily limit exceeded",
    ]


def test_serial_replay_matches_sequential_reference(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    expected = reference_transfer_decisions(input_dir, spend_credits=True)
    assert expected != reference_transfer_decisions(input_dir, spend_credits=False)
    assert collect_multiset(
        transfer_serial_replay(spark, input_dir)
    ) == collect_multiset(expected)


@pytest.mark.parametrize(
    ("decide", "spend_credits"),
    [(process_transfers, False), (transfer_serial_replay, True)],
)
def test_fx_rounding_edge_cases_match_sequential_reference(
    spark, bank, decide, spend_credits
):
    rng = random.Random(14)
    rates = {"AAA": "0.333333", "BBB": "1.499999", "CCC": "2.5", "ZZZ": "0"}
    quotes = [
        (10 + index, code, "KZT", rate)
        for index, (code, rate) in enumerate(rates.items())
    ]
    bank.add_values(EXCHANGE_RATES, "rate_id from_currency to_currency rate", *quotes)
    bank.add_values(CUSTOMERS, "customer_id daily_limit_kzt", (5, "0.40"), (6, None))

    def random_currency():
        return rng.choice(["KZT", "AAA", "BBB", "CCC"] * 8 + ["ZZZ"])

    def random_amount(max_cents):
        return Decimal(rng.randint(-1, max_cents)) / 100

    account_numbers = [str(number) for number in range(10, 90)]
    accounts = [
        (
            int(number),
            rng.choice([5, 6]),
            number,
            random_currency(),
            random_amount(60),
            True,
        )
        for number in account_numbers
    ]
    bank.add_values(
        ACCOUNTS,
        "account_id customer_id account_number currency balance is_active",
        *accounts,
    )
    transfers = [
        (
            *rng.choices([None, *account_numbers], k=2),
            random_amount(9),
            random_currency(),
            rng.randint(29, 31),
        )
        for _ in range(3_000)
    ]
    bank.add(
        TRANSFER_REQUESTS,
        [make_request(seq, *transfer) for seq, transfer in enumerate(transfers)],
    )
    assert collect_multiset(decide(spark, bank.path)) == collect_multiset(
        reference_transfer_decisions(bank.path, spend_credits)
    )


def test_audit_trail_includes_every_outcome(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    audit_df = audit_trail(spark, input_dir)
    columns, expected = run_sql(get_reference_sql("audited_outcomes"), input_dir)
    assert collect_multiset(audit_df, *columns) == collect_multiset(expected)
    assert sorted(collect_dict(audit_df, "log_id", "seq")) == list(
        range(1, len(expected) + 1)
    )


def test_audit_trail_preserves_item_payloads_and_logs_only_new_requests(
    spark, bank, output
):
    items = [
        {"iin": None, "amount": 1.5, "meta": {"a": [1, "x|"]}, "err": "late"},
        "subtotal",
        None,
    ]
    bank.add(
        PAYROLL_BATCHES, [batch(1, "ARU", json.dumps(items)), batch(2, "ARU", None)]
    )
    bank.add(TRANSFER_REQUESTS, [make_request(1, "ARU", "BEK", 1)])
    audit_trail(spark, bank.path, output.path)
    bank.add(TRANSFER_REQUESTS, [make_request(2, "ARU", "BEK", 2)])
    audit_df = audit_trail(spark, bank.path, output.path)
    audit_rows = sorted(
        collect_tuples(audit_df, "log_id", "new_values", "logged_err", "record_id")
    )
    assert [payload and json.loads(payload) for _, payload, _, _ in audit_rows] == [
        *items,
        None,
        {"amount": 1},
        {"amount": 2},
    ]
    assert [row[2:] for row in audit_rows] == [
        ("late", None),
        *[(None, None)] * 3,
        (None, 71),
        (None, 72),
    ]


def test_payee_lookup_uses_predicate_pushdown(spark, bank, output):
    bank.add(PAYROLL_BATCHES, [batch(1, "ARU", SALARY_ITEMS_JSON)])
    audit_payee_search(spark, bank.path, output.path)
    history_df = read_payee_history(output, "000000000002")
    assert [
        json.loads(payload) for (payload,) in collect_tuples(history_df, "new_values")
    ] == json.loads(SALARY_ITEMS_JSON)[:1]
    assert "EqualTo(iin,000000000002)" in get_physical_plan(history_df)
