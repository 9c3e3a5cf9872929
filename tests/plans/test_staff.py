from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse.errors import ConstraintViolationError
from tallyhouse.operators.staging import STAGED_CHANGES
from tallyhouse.plans.staff import (
    departments,
    pay,
    people,
    projects,
    summaries,
    upkeep,
    views,
)
from tallyhouse.plans.staff.tables import ASSIGNMENTS, DEPARTMENTS, EMPLOYEES, PROJECTS
from tests.support import (
    collect_multiset,
    collect_dict,
    collect_in_seq_order,
    collect_tuples,
)


@pytest.fixture
def firm(inputs):
    """Staff tables with salaries and budgets on tier boundaries, ties, an empty department and an orphaned dept_id."""
    inputs.add_values(
        DEPARTMENTS, "dept_id dept_name", (101, "IT"), (102, "HR"), (103, None)
    )
    inputs.add_values(
        EMPLOYEES,
        "emp_id emp_name department dept_id salary manager_id hire_date",
        (1, "Ana", "IT", 101, 60_000, 1, "2020-02-29"),
        (2, "Bo", "IT", 101, 60_000, 1, None),
        (3, None, "IT", 101, 50_000, 2, None),
        (4, "Di", "IT", 102, None, 3, None),
        (5, "Ed", None, 999, "99999999.99", 77, None),
        (6, "Flo", "it", None, 0, None, None),
    )
    inputs.add_values(
        PROJECTS,
        "project_id dept_id budget",
        (1, 101, 150_000),
        (2, 101, 100_000),
        (3, 999, 75_000),
    )
    assignments = [(1, 1, 1, "0.5"), (2, 1, None, 0), (3, None, 1, None)]
    inputs.add_values(
        ASSIGNMENTS, "assignment_id emp_id project_id hours_worked", *assignments
    )
    inputs.add(STAGED_CHANGES)
    return inputs


def test_dashboard_has_join_fanout_and_unmultiplied_variant_does_not(spark, firm):
    metric_columns = (
        "employee_count",
        "avg_salary",
        "active_projects",
        "total_project_budget",
        "budget_per_employee",
    )
    avg_salary = Decimal("56666.67")
    fanout_df = departments.dept_dashboard(spark, firm.path).orderBy("dept_id")
    no_fanout_df = departments.dept_dashboard_unmultiplied(spark, firm.path).orderBy(
        "dept_id"
    )
    other_dept_rows = [(1, 0, 0, 0, 0), (0, 0, 0, 0, 0)]
    assert collect_tuples(fanout_df, *metric_columns) == [
        (6, avg_salary, 6, 750_000, 125_000),
        *other_dept_rows,
    ]
    assert collect_tuples(no_fanout_df, *metric_columns) == [
        (3, avg_salary, 2, 250_000, Decimal("83333.33")),
        *other_dept_rows,
    ]


def test_salary_rank_counts_assignment_rows_and_sorts_nulls_first(spark, firm):
    ranks = collect_tuples(
        pay.workload_salary_rank(spark, firm.path), "emp_id", "dept_salary_rank"
    )
    assert ranks == [(4, 1), (1, 2), (1, 2), (2, 2), (3, 5), (6, 1), (5, 1)]


def test_top_earners_keep_ties_and_match_no_employee_for_null_department(spark, firm):
    top_earners = collect_multiset(
        pay.department_top_earners(spark, firm.path), "department", "emp_id"
    )
    assert top_earners == collect_multiset(
        [("IT", 1), ("IT", 2), ("it", 6), (None, None)]
    )


def test_options_override_default_thresholds(spark, firm):
    assert collect_tuples(
        pay.department_pay(spark, firm.path, min_employees=2), "department"
    ) == [("IT",)]
    assert people.paid_above_any_sales(spark, firm.path).isEmpty()
    assert collect_multiset(
        people.paid_above_any_sales(spark, firm.path, department="IT"), "emp_id"
    ) == collect_multiset([(1,), (2,), (5,)])


def test_views_are_registered_renamed_and_dropped(spark, firm):
    session = spark.newSession()
    for _ in range(2):
        views.employee_details(session, firm.path)
        views.restricted_employee_views(session, firm.path)
    assert {
        view.name: session.table(view.name).columns
        for view in session.catalog.listTables()
    } == {
        "employee_details": [
            "emp_id",
            "emp_name",
            "salary",
            "dept_id",
            "dept_name",
            "location",
            "salary_grade",
        ],
        "top_performers": ["emp_id", "emp_name", "dept_id", "salary"],
        "hr_employee_view": ["emp_id", "emp_name", "dept_id", "salary"],
        "finance_employee_view": ["emp_id", "emp_name", "salary"],
    }
    grades = collect_tuples(
        session.sql(
            "SELECT salary_grade FROM employee_details WHERE emp_id > 1 ORDER BY emp_id"
        )
    )
    assert grades == [
        ("Medium",),
        ("Standard",),
        ("Standard",),
        ("High",),
        ("Standard",),
    ]


def test_merge_preserves_columns_outside_view_and_quarantines_invalid_changes(
    spark, firm, output
):
    updates = [
        {"emp_id": 7, "salary": 1},
        {"emp_id": 1, "salary": None, "hire_date": "x"},
    ]
    firm.stage("employee_salaries", *updates, op="update")
    firm.stage(
        "employee_salaries", {"emp_id": 7, "emp_name": "Gus"}, {"emp_id": 2}, {}, "{"
    )
    firm.stage("employee_salaries", {"emp_id": 2}, op="delete")
    for _ in range(2):
        views.employee_view_merge(spark, firm.path, output.path)
    employees_df = output.read("employees")
    assert employees_df.dtypes == spark.createDataFrame([], EMPLOYEES.schema).dtypes
    assert collect_multiset(
        employees_df.filter("emp_id IN (1, 7)"), "emp_name", "salary", "hire_date"
    ) == collect_multiset([("Ana", None, date(2020, 2, 29)), ("Gus", None, None)])
    reasons = collect_in_seq_order(
        output.read("employee_salaries_quarantine"), "reason"
    )
    assert reasons == [
        "no_such_row",
        "primary_key",
        "not_null",
        "unreadable",
        "op_not_allowed",
    ]


def test_it_view_rejects_inserts_that_violate_check_option(spark, firm, output):
    rows = [
        {"emp_id": 7, "dept_id": 102},
        {"emp_id": 7},
        {"emp_id": 7, "dept_id": 101},
        {"emp_id": 7},
        {"emp_id": 4},
    ]
    firm.stage("it_employees", *rows)
    with pytest.raises(ConstraintViolationError):
        views.it_view_checked_insert(spark, firm.path, output.path, strict=True)
    assert not Path(output.path).exists()
    outcomes = collect_in_seq_order(
        views.it_view_checked_insert(spark, firm.path, output.path)
    )
    assert outcomes == [
        "check_option",
        "check_option",
        "accepted",
        "primary_key",
        "primary_key",
    ]
    assert collect_multiset(
        views.IT_EMPLOYEES.select(output.read("employees")), "emp_id"
    ) == collect_multiset([(1,), (2,), (3,), (7,)])


def test_materialized_summary_is_stale_until_diff_refresh(spark, firm, output):
    summary_view = summaries.get_department_summary_view(output)
    summaries.dept_summary_materialize(spark, firm.path, output.path)
    firm.stage("employee_salaries", {"emp_id": 8, "dept_id": 101, "salary": 5})
    firm.stage("departments", {"dept_id": 102}, {"dept_id": 103}, op="delete")
    firm.stage(
        "departments",
        {"dept_id": 103},
        {"dept_id": 999},
        {"dept_id": 101, "dept_name": "Taken"},
    )
    assert collect_dict(summary_view.read(), "dept_id", "total_employees") == {
        101: 3,
        102: 1,
        103: 0,
    }

    changes_df = summaries.dept_summary_refresh_diff(spark, firm.path, output.path)
    assert collect_dict(changes_df, "dept_id", "change") == {
        101: "changed",
        102: "removed",
        999: "added",
    }
    assert collect_multiset(summary_view.read()) == collect_multiset(
        summaries.dept_summary_refresh(spark, firm.path)
    )
    assert summaries.dept_summary_refresh_diff(spark, firm.path, output.path).isEmpty()


def test_created_date_is_added_only_once(spark, firm, output):
    projects.high_budget_projects(spark, firm.path, output.path)
    rerun_df = projects.high_budget_projects(
        spark, firm.path, output.path, as_of=datetime(2030, 1, 1)
    )
    created_date = datetime(2025, 4, 1)
    assert collect_multiset(
        rerun_df, "project_id", "created_date", "approval_status"
    ) == collect_multiset(
        [
            (1, created_date, "Management Approval Needed"),
            (2, created_date, "Standard Process"),
        ]
    )
    assert (output.current().number, output.read("projects").count()) == (1, 3)


def test_salary_raise_is_idempotent(spark, firm, output):
    for _ in range(2):
        upkeep.salary_raise_update(spark, firm.path, output.path)
    salaries = collect_dict(output.read("employees"), "emp_id", "salary")
    assert salaries == {
        1: 66_000,
        2: 66_000,
        3: 55_000,
        4: None,
        5: Decimal("99999999.99"),
        6: 0,
    }


def test_integrity_report_lists_constraint_violations(spark, firm, output):
    upkeep.staff_integrity_report(spark, firm.path, output.path)
    assert collect_multiset(output.read("staff_violations")) == collect_multiset(
        [
            ("employees", "5", "foreign_key", "dept_id"),
            ("employees", "5", "foreign_key", "manager_id"),
            ("employees", "6", "check", "positive_salary"),
            ("projects", "3", "foreign_key", "dept_id"),
        ]
    )
