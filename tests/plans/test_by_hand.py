"""Run jobs on small edge-case datasets and compare their output with manually calculated results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.catalog import get_all_jobs
from tallyhouse.plans.access.tables import ACCESS_LOG
from tallyhouse.plans.bank.fx import currency_positions, fx_convert_ledger
from tallyhouse.plans.bank.tables import (
    EXCHANGE_RATES,
    LEDGER,
    PAYROLL_BATCHES,
    TRANSFER_REQUESTS,
)
from tallyhouse.plans.shop.tables import ORDER_LINES
from tallyhouse.plans.staff.tables import ASSIGNMENTS, DEPARTMENTS, EMPLOYEES, PROJECTS
from tests.plans.bank_fixtures import add_small_bank, batch, make_request
from tests.support import InputFolder, collect_multiset, collect_dict

MARCH = {day: date(2025, 3, day) for day in range(1, 32)}


def add_firm(inputs: InputFolder) -> None:
    """Add staff data. Department 3 has no employees, 2 has no projects, and 9 doesn't exist.

    Employees 4 and 5 manage each other, forming a cycle.
    """
    inputs.add_values(
        DEPARTMENTS,
        "dept_id dept_name location",
        (1, "IT", "Building A"),
        (2, "HR", "building a"),
        (3, "IT", None),
    )
    inputs.add_values(
        EMPLOYEES,
        "emp_id emp_name first_name last_name department dept_id salary hire_date manager_id email",
        (
            1,
            "ana",
            "Ána",
            "Sun😀",
            "IT",
            1,
            "65000.01",
            "2020-01-01",
            None,
            "an@x.example",
        ),
        (2, "bo", "Bo", "smith", "IT", 1, 65_000, "2020-01-02", 1, ""),
        (3, "cy", None, "Jo", "it", 2, 50_000, None, 2, None),
        (4, "di", "Di", None, None, 9, 70_000, None, 5, None),
        (5, None, "Ed", "", None, None, None, None, 4, None),
        (6, "fay", "Fay", "Lee", None, 2, None, None, 99, None),
    )
    inputs.add_values(
        PROJECTS,
        "project_id project_name dept_id budget status",
        (10, "100%s", 1, 150_000, "Active"),
        (11, None, 1, "150000.01", "active"),
        (12, "Idle", 3, None, None),
        (13, "Lost", 9, 100_000, "Active"),
    )
    inputs.add_values(
        ASSIGNMENTS,
        "assignment_id emp_id project_id hours_worked",
        *[
            (1, 1, 10, 75),
            (2, 1, 10, 75),
            (3, None, 10, "0.1"),
            (4, 2, 11, 150),
            (5, 3, 11, 0),
            (6, 3, 12, None),
        ],
    )


def add_bank(inputs: InputFolder) -> None:
    add_small_bank(inputs)
    inputs.add_values(
        EXCHANGE_RATES,
        "rate_id from_currency to_currency rate",
        (5, "KZT", "USD", "0.002501"),
    )
    inputs.add_values(
        LEDGER,
        "transaction_id from_account_id to_account_id amount currency amount_kzt type status created_at",
        (1, 1, 3, 4_000, "KZT", 4_000, "transfer", "completed", "2025-03-01 10:00"),
        (
            2,
            2,
            None,
            "5.01",
            "USD",
            "2000.01",
            "transfer",
            "completed",
            "2025-03-01 00:00",
        ),
        (3, None, 4, 1, "XTS", "3000.00", "transfer", "completed", "2025-03-02 00:00"),
        (4, 7, 8, 1, "USD", 6_000_000, "transfer", "pending", "2025-02-28 23:59"),
        (5, 6, 8, 1, "KZT", 6_000_000, "transfer", "Completed", None),
        (6, 7, 5, 1, "KZT", 5_000_000, "transfer", "completed", "2025-03-04 00:00"),
    )
    inputs.add(
        TRANSFER_REQUESTS,
        [make_request(1, "ARU", "ARU-USD", 602), make_request(2, "ARU", "BEK", 602)],
    )
    items = '[{"iin": "000000000002", "amount": "1.005"}, 7]'
    inputs.add(PAYROLL_BATCHES, [batch(1, "ARU", items), batch(2, "ARU", "{}")])


def add_others(inputs: InputFolder) -> None:
    inputs.add_values(
        ORDER_LINES, "l_orderkey l_linenumber", (1, 1), (1, 2), (1, 2), (2, None)
    )
    events = [("grant_role", *pair) for pair in ("ab", "bc", "ca", "ad")] + [
        ("revoke_role", "a", "d")
    ]
    inputs.add_values(
        ACCESS_LOG,
        "seq action role_name granted_role",
        *((seq, *row) for seq, row in enumerate(events)),
    )
    enrollment = {"student_id": 1, "course_code": "C", "semester": "S"}
    null_semester = enrollment | {"semester": None}
    inputs.stage(
        "course_enrollments",
        enrollment,
        null_semester,
        null_semester,
        enrollment | {"student_id": "01"},
    )


# Job name -> (columns to compare, expected rows).
EXPECTED = {
    "employee_directory": (
        "emp_id name_upper last_name_length email_display email_first3",
        [(1, "ÁNA SUN😀", 4, "an@x.example", "an@"), (2, "BO SMITH", 5, "", "")]
        + [
            (3, None, 2, "No email provided", ""),
            (4, None, None, "No email provided", ""),
        ]
        + [
            (5, "ED ", 0, "No email provided", ""),
            (6, "FAY LEE", 3, "No email provided", ""),
        ],
    ),
    "employee_selections": (
        "selection emp_id",
        [("recent_hire", 2), ("managed_it", 2), ("name_s_or_j", 1), ("name_s_or_j", 3)]
        + [("mid_salary", emp_id) for emp_id in (1, 2, 4)],
    ),
    "well_paid_or_recent_hires": ("emp_id", [(1,), (2,), (4,)]),
    "well_paid_it_staff": ("emp_id", [(1,)]),
    "employee_managers": (
        "emp_id manager top_manager",
        [
            (1, None, None),
            (2, "ana", None),
            (3, "bo", "ana"),
            (4, None, "di"),
            (5, "di", None),
            (6, None, None),
        ],
    ),
    "management_hierarchy": (
        "emp_id top_id depth subordinates",
        [
            (1, 1, 0, 2),
            (2, 1, 1, 1),
            (3, 1, 2, 0),
            (4, None, None, 1),
            (5, None, None, 1),
            (6, 6, 0, 0),
        ],
    ),
    "dept_statistics": (
        "dept_id employee_count avg_salary min_salary",
        [
            (1, 2, Decimal("65000.01"), 65_000),
            (2, 2, 50_000, 50_000),
            (3, 0, None, None),
        ],
    ),
    "department_headcounts": ("dept_id employee_count", [(1, 2), (2, 2), (3, 0)]),
    "well_paid_departments": ("dept_id avg_salary", [(1, 65_000.005)]),
    "department_name_usage": (
        "name used_in",
        [
            ("IT", "both"),
            ("it", "employees"),
            (None, "employees"),
            ("HR", "departments"),
        ],
    ),
    "project_labels": (
        "budget_category project_label",
        [
            ("Medium", "Project: 100%s - Budget: $150000.00 - Status: Active"),
            ("Large", "Project:  - Budget: $150000.01 - Status: active"),
            ("Small", "Project: Idle - Budget: $ - Status: "),
            ("Medium", "Project: Lost - Budget: $100000.00 - Status: Active"),
        ],
    ),
    "project_overview": (
        "project_id dept_name team_size",
        [(10, "IT", 2), (11, "IT", 2), (12, "IT", 0), (13, None, 0)],
    ),
    "project_stats_deferred": (
        "project_id assigned_employees",
        [(10, 2), (11, 2), (12, 0), (13, 1)],
    ),
    "project_hours": (
        "project_id total_hours",
        [(10, Decimal("150.1")), (11, 150), (12, 0), (13, 0)],
    ),
    "busy_projects": ("project_id num_employees_assigned", [(10, 1)]),
    "assigned_employees": ("emp_id", [(1,), (2,), (3,)]),
    "unassigned_employees": ("emp_id", [(4,), (5,), (6,)]),
    "active_project_staff": ("emp_id", [(1,)]),
    "delete_empty_assignments": ("assignment_id", [(1,), (2,), (3,), (4,), (6,)]),
    "foreign_key_orphans": (
        "table_name column_name row_key missing_key",
        [
            ("employees", "dept_id", 4, 9),
            ("employees", "manager_id", 6, 99),
            ("projects", "dept_id", 13, 9),
        ],
    ),
    "employee_departments": (
        "emp_id dept_name",
        [(1, "IT"), (2, "IT"), (3, "HR"), (6, "HR")],
    ),
    "multi_project_dept_staff": ("emp_id", [(1,), (2,)]),
    "department_roster": (
        "dept_id emp_id",
        [(1, 1), (1, 2), (2, 3), (2, 6), (3, None)],
    ),
    "department_full_roster": (
        "emp_id emp_dept dept_dept",
        [
            (1, 1, 1),
            (2, 1, 1),
            (3, 2, 2),
            (6, 2, 2),
            (4, 9, None),
            (5, None, None),
            (None, None, 3),
        ],
    ),
    "department_project_roster": (
        "dept_id project_id",
        [(1, 10), (1, 11), (2, None), (3, 12), (None, 13)],
    ),
    "org_orphans": ("emp_id dept_id", [(4, None), (5, None), (None, 3)]),
    "building_filter_placement": (
        "variant emp_id dept_name",
        [(variant, emp_id, "IT") for variant in ("on", "where") for emp_id in (1, 2)]
        + [("on", emp_id, None) for emp_id in (3, 4, 5, 6)],
    ),
    "employee_department_grid": (
        "emp_id dept_name",
        [(key, name) for key in range(1, 7) for name in ("IT", "HR")],
    ),
    "staff_project_matches": (
        "emp_id project_id",
        [(1, 10), (1, 11), (2, 10), (2, 11)],
    ),
    "department_staff_projects": (
        "emp_id project_id",
        [(3, None), (6, None), (1, 10), (1, 11), (2, 10), (2, 11), (None, 12)],
    ),
    "colleague_pairs": ("emp_id1 emp_id2", [(1, 2), (3, 6)]),
    "daily_spend": (
        "account_id day spent_kzt",
        [(1, MARCH[1], 4_000), (2, MARCH[1], Decimal("2000.01")), (3, MARCH[29], 1_500)]
        + [(7, date(2025, 2, 28), 6_000_000), (7, MARCH[4], 5_000_000)],
    ),
    "customer_limit_breaches": (
        "customer_id day spent_kzt accounts_used spread",
        [(1, MARCH[1], Decimal("6000.01"), 2, True)],
    ),
    "daily_transaction_trend": (
        "day running_kzt growth",
        [
            (MARCH[1], Decimal("6000.01"), None),
            (MARCH[2], Decimal("9000.01"), 3_000 / 6_000.01),
        ]
        + [(MARCH[4], Decimal("5009000.01"), None)],
    ),
    "dormant_accounts": (
        "account_id last_activity_at balance_kzt",
        [
            (1, datetime(2025, 3, 1, 10), 1_000),
            (2, datetime(2025, 3, 1), 20_000),
            (3, datetime(2025, 3, 1, 10), 900),
        ]
        + [(6, None, None), (8, None, 0)],
    ),
    "largest_transactions": (
        "place transaction_id",
        list(enumerate([4, 5, 6, 1, 3, 2, 70], 1)),
    ),
    "suspicious_account_networks": (
        "account_id network_id network_size",
        [(6, 6, 3), (7, 6, 3), (8, 6, 3)],
    ),
    "fx_convert_ledger": (
        "transaction_id value_kzt",
        [(1, 4_000), (2, 2_004), (3, None), (4, 400), (5, 1), (6, 1), (70, 1_500)],
    ),
    "fx_as_of_valuation": (
        "transaction_id rate_id difference_kzt",
        [(2, 2, Decimal("-3.99")), (3, None, None), (4, 3, 5_999_700)],
    ),
    "currency_positions": (
        "currency balance turnover balance_base turnover_base",
        [
            ("KZT", 2_400, 4_001, Decimal("6.0024"), Decimal("10.006501")),
            ("XTS", 70, 1, None, None),
        ]
        + [("USD", 50, Decimal("5.01"), 50, Decimal("5.01"))],
    ),
    "transfer_screen": ("seq outcome", [(1, "ok"), (2, "ok")]),
    "transfer_ledger_append": (
        "transaction_id seq amount_kzt status",
        [(71, 1, 602, "completed")],
    ),
    "transfer_post_balances": (
        "account_id closing_balance",
        [
            (1, 398),
            (2, Decimal("51.51")),
            (3, 900),
            (4, 500),
            (5, 0),
            (6, 70),
            (7, None),
            (8, 0),
        ],
    ),
    "payroll_items": (
        "seq position iin amount",
        [(1, 1, "000000000002", Decimal("1.01")), (1, 2, None, None)],
    ),
    "salary_post_balances": (
        "paid_out received closing_balance",
        [
            (Decimal("1.01"), 0, Decimal("998.99")),
            (0, Decimal("1.01"), Decimal("901.01")),
        ]
        + [(0, 0, balance) for balance in (50, 500, 0, 70, None, 0)],
    ),
    "order_line_key_check": (
        "l_orderkey l_linenumber kind row_count",
        [(1, 2, "duplicate", 2), (2, None, "null_key", 1)],
    ),
    "enrollment_unique_check": ("seq first_seq", [(4, 1)]),
    "role_closure": (
        "role_name granted_role depth",
        [(*pair, 1) for pair in ("ab", "bc", "ca")]
        + [(*pair, 2) for pair in ("ac", "ba", "cb")],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    inputs = InputFolder(tmp_path_factory.mktemp("by_hand"))
    for add_tables in (add_firm, add_bank, add_others):
        add_tables(inputs)
    return inputs.path


@pytest.fixture(scope="module")
def results(spark, folder):
    """Yield a future per job. Jobs run concurrently because overhead dominates on tables this small."""
    jobs = get_all_jobs()

    def run_job(name: str):
        return collect_multiset(jobs[name](spark, folder), *EXPECTED[name][0].split())

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_job, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    assert results[name].result() == collect_multiset(EXPECTED[name][1])


def test_supports_any_quoted_currency_as_base(spark, folder):
    converted = collect_dict(
        fx_convert_ledger(spark, folder, base="USD"), "transaction_id", "value_usd"
    )
    assert [converted[key] for key in (1, 2, 3)] == [
        Decimal("10.004"),
        Decimal("5.01"),
        None,
    ]
    assert collect_dict(
        currency_positions(spark, folder, base="XTS"), "currency", "balance_base"
    ) == {
        "KZT": 48,
        "USD": None,
        "XTS": 70,
    }
