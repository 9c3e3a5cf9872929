"""Materialized views of department and project aggregates, and the jobs that refresh them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, zeroifnull

from tallyhouse.catalog import job
from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.joins import lookup_join, skewed_lookup_join
from tallyhouse.operators.materialized import MaterializedView
from tallyhouse.operators.merges import apply_changes, validate_changes
from tallyhouse.operators.staging import STAGED_CHANGES, parse_staged_changes
from tallyhouse.plans.staff.departments import add_project_stats, add_staff_stats
from tallyhouse.plans.staff.tables import DEPARTMENTS, EMPLOYEES, PROJECTS
from tallyhouse.plans.staff.upkeep import salary_raise_update
from tallyhouse.plans.staff.views import (
    EMPLOYEE_SALARIES,
    IT_EMPLOYEES,
    employee_view_merge,
    it_view_checked_insert,
    merge_salary_changes,
)
from tallyhouse.sources.output import OutputFolder
from tallyhouse.sources.tables import read_table


def get_department_summary_view(folder: OutputFolder) -> MaterializedView:
    """Return the department summary materialized view for an output folder."""
    return MaterializedView(folder, "dept_summary", ["dept_id"])


def get_project_stats_view(folder: OutputFolder) -> MaterializedView:
    """Return the project statistics materialized view for an output folder."""
    return MaterializedView(folder, "project_stats", ["project_id"])


def build_department_summary(
    departments: DataFrame, employees: DataFrame, projects: DataFrame
) -> DataFrame:
    """Aggregate headcount, payroll, project count and total project budget per department."""
    return add_project_stats(
        add_staff_stats(departments, employees), projects
    ).selectExpr(
        "dept_id",
        "dept_name",
        "employee_count AS total_employees",
        "payroll AS total_salaries",
        "project_count AS total_projects",
        "project_budget AS total_project_budget",
    )


def project_stats(
    departments: DataFrame, employees: DataFrame, projects: DataFrame
) -> DataFrame:
    """Return each project with the employee count for its `dept_id`, even if that department doesn't exist."""
    dept_headcounts = departments.join(
        employees.groupBy("dept_id").count(), "dept_id", "full"
    )
    return skewed_lookup_join(projects, dept_headcounts, "dept_id").select(
        "project_id",
        "project_name",
        "budget",
        "dept_name",
        zeroifnull("count").alias("assigned_employees"),
    )


@job
def dept_summary_materialize(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the department summary and return it as read back from storage."""
    view = get_department_summary_view(OutputFolder(spark, output_dir))
    return view.refresh(build_department_summary(*_read_base_tables(spark, input_dir)))


@job
def dept_summary_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the staged employee and department changes, then fully refresh the department summary."""
    view, updated_summary = _get_stored_and_fresh_summary(spark, input_dir, output_dir)
    return view.refresh(updated_summary)


@job
def dept_summary_refresh_diff(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the staged changes, merge only the changed departments into the summary view, and return the diff."""
    view, updated_summary = _get_stored_and_fresh_summary(spark, input_dir, output_dir)
    return view.refresh_changed(updated_summary).selectExpr(
        "dept_id",
        "change",
        "old.total_employees AS old_employees",
        "new.total_employees AS new_employees",
        "old.total_salaries AS old_salaries",
        "new.total_salaries AS new_salaries",
    )


@job
def project_stats_deferred(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Declare the project statistics view without data, then populate it with an initial refresh."""
    view = get_project_stats_view(OutputFolder(spark, output_dir))
    query = project_stats(*_read_base_tables(spark, input_dir))
    view.declare(query)
    return view.refresh(query)


@job
def staff_change_run(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the salary view changes, the IT view inserts and the raise in order, then refresh the summary.

    Each step reads the previous step's output, so changes accumulate and reruns are idempotent. The first two steps
    write their output and quarantine tables to the `merged` and `inserted` subdirectories. Returns the final
    employees, each with the row's `origin` and the updated department totals.
    """
    folder = OutputFolder(spark, output_dir)
    merged_dir = f"{folder.path}/merged"
    inserted_dir = f"{folder.path}/inserted"
    view = get_department_summary_view(folder)
    view.create(build_department_summary(*_read_base_tables(spark, input_dir)))

    employee_view_merge(spark, input_dir, merged_dir)
    it_view_checked_insert(spark, merged_dir, inserted_dir)
    salary_raise_update(spark, inserted_dir, folder.path)
    summary = view.refresh(
        build_department_summary(*_read_base_tables(spark, folder.path))
    )

    employees = read_table(spark, folder.path, EMPLOYEES)
    origin_dirs = {"stored": input_dir, EMPLOYEE_SALARIES.name: merged_dir}
    for origin, source_dir in origin_dirs.items():
        source_ids = read_table(spark, source_dir, EMPLOYEES).select(
            "emp_id", lit(origin).alias(origin)
        )
        employees = lookup_join(employees, source_ids, "emp_id")
    return lookup_join(employees, summary, "dept_id").select(
        *EMPLOYEE_SALARIES.columns,
        coalesce(*origin_dirs, lit(IT_EMPLOYEES.name)).alias("origin"),
        "total_employees",
        "total_salaries",
    )


def _read_base_tables(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, input_dir, table)
        for table in (DEPARTMENTS, EMPLOYEES, PROJECTS)
    ]


def _get_stored_and_fresh_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None
) -> tuple[MaterializedView, DataFrame]:
    """Return the summary view (created from the base tables if missing) and its query with staged changes applied."""
    departments, employees, projects = _read_base_tables(spark, input_dir)
    staged_changes = read_table(spark, input_dir, STAGED_CHANGES)
    view = get_department_summary_view(OutputFolder(spark, output_dir))
    ops = ["insert", "delete"]
    _, (updated_employees, _), department_changes = run_concurrently(
        spark,
        lambda: view.create(build_department_summary(departments, employees, projects)),
        lambda: merge_salary_changes(employees, staged_changes),
        lambda: validate_changes(
            parse_staged_changes(staged_changes, DEPARTMENTS, ops),
            DEPARTMENTS,
            departments,
            ops,
        ),
    )
    updated_departments = apply_changes(department_changes, DEPARTMENTS, departments)
    return view, build_department_summary(
        updated_departments, updated_employees, projects
    )
