"""Test late-arriving data, incremental reruns, and jobs that read other jobs' output."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse.errors import ConstraintViolationError, LostChangeError
from tallyhouse.operators.staging import STAGED_CHANGES
from tallyhouse.plans.bank import reports
from tallyhouse.plans.bank.audit import audit_trail
from tallyhouse.plans.bank.booking import process_transfers, transfer_ledger_append
from tallyhouse.plans.bank.closing import (
    bank_books_review,
    bank_close_next_day,
    bank_close_run,
)
from tallyhouse.plans.bank.tables import (
    LEDGER,
    NEXT_DAY_BATCHES,
    NEXT_DAY_REQUESTS,
    PAYROLL_BATCHES,
    TRANSFER_REQUESTS,
)
from tallyhouse.plans.shop import wholesale
from tallyhouse.plans.shop.loads import shop_checked_append
from tallyhouse.plans.shop.offers import booking_atomic_append
from tallyhouse.plans.shop.tables import (
    ORDER_LINES,
    WHOLESALE_CUSTOMERS,
    WHOLESALE_ORDERS,
)
from tallyhouse.plans.staff import views
from tallyhouse.plans.staff.projects import high_budget_projects
from tallyhouse.plans.staff.summaries import (
    get_department_summary_view,
    staff_change_run,
)
from tallyhouse.plans.staff.tables import DEPARTMENTS, EMPLOYEES, PROJECTS
from tallyhouse.sources.output import OutputFolder
from tallyhouse.sources.tables import read_table
from tests.plans.bank_fixtures import add_small_bank, batch, make_request
from tests.support import (
    collect_multiset,
    collect_dict,
    collect_in_seq_order,
    stopped_after_writing,
    collect_tuples,
)


@pytest.fixture
def bank(inputs):
    add_small_bank(inputs)
    return inputs


@pytest.fixture
def later(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "later [2]"))


def test_rerun_adds_new_projects_and_preserves_existing_created_dates(
    spark, inputs, output
):
    inputs.add(DEPARTMENTS)
    inputs.add_values(PROJECTS, "project_id budget", (1, 80_000))
    high_budget_projects(spark, inputs.path, output.path)
    inputs.add_values(PROJECTS, "project_id budget", (2, 300_000))
    projects_df = high_budget_projects(
        spark, inputs.path, output.path, as_of=datetime(2030, 1, 1)
    )
    assert collect_dict(projects_df, "project_id", "created_date") == {
        1: datetime(2025, 4, 1),
        2: datetime(2030, 1, 1),
    }


def test_late_invalid_row_rolls_back_its_statement(spark, inputs, output):
    (first_change,) = inputs.stage("bookings", {"booking_id": 1, "num_guests": 2})
    inputs.stage("bookings", {"booking_id": 2})
    booking_atomic_append(spark, inputs.path, output.path)
    inputs.add(
        STAGED_CHANGES, [first_change | {"seq": 3, "payload": '{"num_guests": "11"}'}]
    )
    outcomes_df = booking_atomic_append(spark, inputs.path, output.path)
    assert collect_multiset(outcomes_df) == collect_multiset(
        [(1, 2, 1, 3, False), (2, 1, 0, None, True)]
    )
    assert collect_tuples(output.read("bookings"), "booking_id") == [(2,)]
    assert collect_dict(output.read("bookings_quarantine"), "seq", "reason") == {
        1: "statement_refused",
        3: "check",
    }


def test_late_request_corrects_audit_trail(spark, bank, output):
    bank.add(TRANSFER_REQUESTS, [make_request(2, "ARU", "BEK", 700)])
    audit_trail(spark, bank.path, output.path)
    bank.add(TRANSFER_REQUESTS, [make_request(1, "ARU", "BEK", 600)])
    audit_rows = collect_tuples(
        audit_trail(spark, bank.path, output.path),
        "log_id",
        "seq",
        "action",
        "record_id",
    )
    assert sorted(audit_rows) == [
        (1, 2, "transfer_failed", None),
        (2, 1, "transfer_completed", 71),
    ]


def test_late_ledger_files_leave_release_unchanged_and_fail_on_duplicate_ids(
    spark, bank, output
):
    def read_transaction_ids():
        return sorted(
            key for (key,) in collect_tuples(output.read(LEDGER.name), "transaction_id")
        )

    bank.add(TRANSFER_REQUESTS, [make_request(1, "ARU", "BEK", 1)])
    transfer_ledger_append(spark, bank.path, output.path)
    bank.add_values(LEDGER, "transaction_id amount", (80, 5))
    assert read_transaction_ids() == [70, 71]

    bank.add(TRANSFER_REQUESTS, [make_request(2, "ARU", "BEK", 1)])
    assert collect_dict(
        transfer_ledger_append(spark, bank.path, output.path), "seq", "transaction_id"
    ) == {1: 71, 2: 81}
    bank.add_values(LEDGER, "transaction_id amount", (71, 5))
    with pytest.raises(ConstraintViolationError, match="71"):
        transfer_ledger_append(spark, bank.path, output.path)
    assert read_transaction_ids() == [70, 71, 80, 81]


def test_transfer_with_decimal_overflow_does_not_change_balances(spark, bank, output):
    max_amount = Decimal("24999999999999.99")
    requests = [
        ("OPEN-USD", "ARU-2", max_amount + Decimal("0.01"), "USD"),
        ("OPEN-USD", "ARU-2", max_amount, "USD"),
    ]
    requests.append(("ARU", "BEK", 10**15, "USD"))
    bank.add(
        TRANSFER_REQUESTS,
        [make_request(seq, *args) for seq, args in enumerate(requests)],
    )
    outcomes = collect_in_seq_order(process_transfers(spark, bank.path, output.path))
    assert outcomes == ["numeric field overflow", "completed", "daily limit exceeded"]
    assert (
        collect_dict(output.read("accounts"), "account_id", "balance")[8]
        == max_amount * 400
    )


def test_second_close_counts_only_new_rows_and_updates_reports(
    spark, bank, output, later
):
    bank.add(TRANSFER_REQUESTS, [make_request(1, "OPEN-USD", "BEK", 6_000_000)])
    bank_close_run(spark, bank.path, output.path)
    bank.add(TRANSFER_REQUESTS, [make_request(2, "OPEN-USD", "DAN", 7_000_000)])
    day = date(2025, 3, 30)
    assert collect_tuples(bank_close_run(spark, bank.path, output.path)) == [
        (day, "transfer", 2, 1, 13_000_000)
    ]

    assert collect_tuples(reports.daily_transaction_report(spark, output.path)) == [
        (day, "transfer", 2, 13_000_000, 6_500_000)
    ]
    for report in (
        reports.daily_transaction_report,
        reports.suspicious_activity,
        reports.customer_balance_summary,
    ):
        assert collect_multiset(output.read(report.__name__)) == collect_multiset(
            report(spark, output.path)
        )

    assert collect_multiset(
        bank_books_review(spark, output.path, later.path)
    ) == collect_multiset(
        [
            (1, 21_000, 0, 0, 0, 0),
            (2, 6_000_900, 0, 0, 0, 0),
            (3, 7_000_500, 0, 0, 0, 0),
        ]
        + [(4, None, 2, 13_000_000, 2, 1)]
    )
    assert output.current().number == 2
    assert collect_multiset(read_table(spark, later.path, LEDGER)) == collect_multiset(
        read_table(spark, output.path, LEDGER)
    )
    assert all(
        "later" in file
        for name in later.current().tables
        for file in later.read(name).inputFiles()
    )

    bank.add(NEXT_DAY_BATCHES)
    bank.add(
        NEXT_DAY_REQUESTS,
        [
            make_request(2, "OPEN-USD", "DAN", 1),
            make_request(3, "OPEN-USD", "DAN", 2_000_000),
        ],
    )
    restored = OutputFolder(spark)
    bank_close_next_day(spark, bank.path, restored.path, books=later.path)
    assert collect_dict(restored.read("audit_log"), "log_id", "record_id") == {
        1: 71,
        2: 72,
        3: 73,
    }
    assert collect_tuples(restored.read("daily_transaction_report")) == [
        (day, "transfer", 3, 15_000_000, 5_000_000)
    ]


def test_next_day_close_resumes_from_previous_close(spark, bank, output, later):
    salary_items = '[{"iin": "000000000002", "amount": 5}]'
    bank.add(PAYROLL_BATCHES, [batch(1, "ARU", "[]")])
    bank.add(
        TRANSFER_REQUESTS,
        [
            make_request(1, "OPEN-USD", "BEK", 4_000),
            make_request(2, "BEK", "ARU-2", 900),
        ],
    )
    bank_close_run(spark, bank.path, output.path)

    bank.add(
        NEXT_DAY_BATCHES, [batch(1, "ARU", salary_items), batch(2, "ARU", salary_items)]
    )
    requests = [
        (2, "BEK", "DAN", 1),
        (3, "BEK", "DAN", 1_101),
        (4, "BEK", "DAN", 1_100),
        (5, "BEK", None, -1),
    ]
    bank.add(NEXT_DAY_REQUESTS, [make_request(*args) for args in requests] * 2)
    for _ in range(2):
        balances_df = bank_close_next_day(
            spark, bank.path, later.path, books=output.path
        )
        assert sorted(
            collect_tuples(balances_df.filter("account_id IN (1, 3, 4, 7)"))
        ) == [
            (1, 1_000, 995, 1, 1, 0),
            (3, 4_000, 2_905, 2, 1, 2),
            (4, 500, 1_600, 0, 0, 0),
            (7, None, None, 1, 0, 0),
        ]
    assert (output.current().number, later.current().number) == (1, 1)
    assert sorted(collect_dict(later.read(LEDGER.name), "transaction_id", "type")) == [
        70,
        71,
        72,
        73,
        74,
    ]
    assert sorted(collect_dict(later.read("audit_log"), "log_id", "seq")) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


@pytest.fixture
def firm(inputs):
    inputs.add_values(DEPARTMENTS, "dept_id dept_name", (101, "IT"))
    inputs.add_values(
        EMPLOYEES,
        "emp_id department dept_id salary",
        (1, "IT", 101, 100),
        (2, "HR", None, 100),
    )
    inputs.add(PROJECTS)
    inputs.stage(
        "it_employees",
        {"emp_id": 3, "dept_id": 101, "salary": 1},
        {"emp_id": 4, "dept_id": 101, "salary": 5},
    )
    inputs.stage("employee_salaries", {"emp_id": 3, "dept_id": 101, "salary": 30})
    inputs.stage("employee_salaries", {"emp_id": 1, "salary": 200}, op="update")
    return inputs


def test_chained_writers_accumulate_changes_and_prevent_lost_updates(
    spark, firm, output, later
):
    views.employee_view_merge(spark, firm.path, output.path)
    for source_path in (firm.path, output.path):
        with pytest.raises(LostChangeError):
            views.it_view_salary_floor(spark, source_path, output.path)
    views.it_view_salary_floor(spark, output.path, later.path, floor=Decimal(150))
    assert collect_dict(later.read("employees"), "emp_id", "salary") == {
        1: 200,
        2: 100,
        3: 150,
    }
    with pytest.raises(LostChangeError, match="part of this job's input"):
        high_budget_projects(spark, later.path, output.path)


def test_staff_change_run_recovers_all_changes_after_interruption(spark, firm, output):
    with stopped_after_writing("it_employees_quarantine"):
        staff_change_run(spark, firm.path, output.path)
    assert collect_tuples(
        get_department_summary_view(output).read(), "total_salaries"
    ) == [(100,)]
    for _ in range(2):
        assert sorted(
            collect_tuples(staff_change_run(spark, firm.path, output.path))
        ) == [
            (1, None, 101, 220, "stored", 3, 255),
            (2, None, None, 100, "stored", None, None),
            (3, None, 101, 30, "employee_salaries", 3, 255),
            (4, None, 101, 5, "it_employees", 3, 255),
        ]


def test_employee_history_adds_version_only_when_values_change(spark, firm, output):
    updates = [
        {"salary": "200.00"},
        {"dept_id": None},
        {"salary": "x"},
        {"dept_id": None},
        {"salary": 100},
    ]
    firm.stage(
        "employee_salaries",
        *({"emp_id": 1, **update} for update in updates),
        op="update",
    )
    views.employee_history(spark, firm.path, output.path)
    columns = "emp_id version dept_id salary old_salary from_seq to_seq".split()
    assert sorted(collect_tuples(output.read("employee_history"), *columns)) == [
        (1, 1, 101, 100, None, None, 4),
        (1, 2, 101, 200, 100, 4, 6),
        (1, 3, None, 200, 200, 6, 9),
        (1, 4, None, 100, 200, 9, None),
        (2, 1, None, 100, None, None, None),
        (3, 1, 101, 30, None, 3, None),
    ]


def test_chained_delete_does_not_restore_deleted_orders(spark, inputs, output, later):
    inputs.add_values(WHOLESALE_CUSTOMERS, "c_custkey c_acctbal", (1, -5.0))
    orders = [(1, 1, "F", "1995-01-01"), (2, 1, "O", "1995-01-01")]
    inputs.add_values(
        WHOLESALE_ORDERS, "o_orderkey o_custkey o_orderstatus o_orderdate", *orders
    )
    inputs.add_values(ORDER_LINES, "l_orderkey", (1,), (2,))
    wholesale.delete_cascade_orders(spark, inputs.path, output.path)
    with pytest.raises(LostChangeError, match="deleting orders"):
        wholesale.delete_set_null_customers(spark, inputs.path, output.path)
    assert collect_tuples(
        wholesale.delete_set_null_customers(spark, output.path, later.path)
    ) == [(2, None, True)]
    assert collect_tuples(read_table(spark, later.path, ORDER_LINES), "l_orderkey") == [
        (2,)
    ]


def test_append_validates_against_existing_rows_and_retries_rejected_rows(
    spark, inputs, output
):
    def stage_insert(seq, month, target, payload):
        change = {
            "seq": seq,
            "statement_id": seq,
            "issued_at": f"2025-0{month}-01",
            "op": "insert",
            "target": target,
        }
        inputs.add(STAGED_CHANGES, [change | {"payload": payload}])

    def stage_customer(seq, month, customer_id, email):
        fields = f'"customer_id": "{customer_id}", "email": "{email}", "name": "", "registration_date": "2025-01-01"'
        stage_insert(seq, month, "customers_ecom", f"{{{fields}}}")

    def stage_order(seq, month, order_id, customer_id):
        fields = f'"order_id": "{order_id}", "customer_id": "{customer_id}", "order_date": "2025-01-01", "total_amount": "1"'
        stage_insert(seq, month, "orders_ecom", f'{{{fields}, "status": "pending"}}')

    stage_customer(1, 3, customer_id=1, email="early@x.example")
    stage_customer(2, 3, customer_id=5, email="a@x.example")
    stage_customer(3, 2, customer_id=1, email="a@x.example")
    stage_order(4, 2, order_id=10, customer_id=2)
    stage_customer(5, 3, customer_id=2, email="b@x.example")
    stage_order(6, 3, order_id=11, customer_id=1)
    with pytest.raises(ConstraintViolationError):
        shop_checked_append(spark, inputs.path, output.path, strict=True)
    assert not Path(output.path, "_releases").exists()
    for _ in range(2):
        outcomes = collect_tuples(
            shop_checked_append(spark, inputs.path, output.path),
            "batch",
            "seq",
            "outcome",
            "row_key",
        )
        assert sorted(outcomes) == [
            *[
                (1, 3, "accepted", 1),
                (1, 4, "foreign_key", None),
                (2, 1, "primary_key", None),
                (2, 2, "unique", None),
            ],
            *[(2, 4, "accepted", 10), (2, 5, "accepted", 2), (2, 6, "accepted", 11)],
        ]
    assert collect_dict(output.read("customers_ecom"), "customer_id", "email") == {
        1: "a@x.example",
        2: "b@x.example",
    }
    assert collect_dict(output.read("orders_ecom"), "order_id", "customer_id") == {
        10: 2,
        11: 1,
    }
    assert collect_dict(output.read("shop_quarantine"), "seq", "reason") == {
        1: "primary_key",
        2: "unique",
    }
