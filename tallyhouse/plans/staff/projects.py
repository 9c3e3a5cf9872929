"""Reports on projects, hours worked and employee assignments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, zeroifnull

from tallyhouse.catalog import job
from tallyhouse.functions.dates import timestamp_ntz_or_now
from tallyhouse.functions.logic import first_matching_label
from tallyhouse.functions.text import fill_template
from tallyhouse.operators.joins import (
    lookup_join,
    skewed_lookup_join,
    semi_join,
    anti_join,
)
from tallyhouse.operators.materialized import diff_by_key
from tallyhouse.operators.updates import add_column
from tallyhouse.plans.staff.departments import add_staff_stats
from tallyhouse.plans.staff.people import read_employees_with_full_name
from tallyhouse.plans.staff.tables import ASSIGNMENTS, DEPARTMENTS, EMPLOYEES, PROJECTS
from tallyhouse.sources.output import OutputFolder
from tallyhouse.sources.tables import read_raw_table, read_table

LABEL_TEMPLATE = "Project: %s - Budget: $%s - Status: %s"
# Approval level required when the budget exceeds each threshold.
APPROVAL_THRESHOLDS = {
    "Critical Review Required": 150_000,
    "Management Approval Needed": 100_000,
}
DEFAULT_APPROVAL = "Standard Process"

_HOURS_TYPE = "decimal(38,1)"


@job
def project_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each project's budget category and a formatted label."""
    budget = col("budget")
    category = first_matching_label(
        [("Large", budget > 150_000), ("Medium", budget >= 100_000)], "Small"
    )
    label = fill_template(LABEL_TEMPLATE, "project_name", "budget", "status")
    return read_table(spark, input_dir, PROJECTS).select(
        "project_id", category.alias("budget_category"), label.alias("project_label")
    )


@job
def project_overview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each project with its department and that department's headcount (0 if no department matches)."""
    departments = add_staff_stats(
        read_table(spark, input_dir, DEPARTMENTS),
        read_table(spark, input_dir, EMPLOYEES),
    )
    return skewed_lookup_join(
        read_table(spark, input_dir, PROJECTS), departments, "dept_id"
    ).selectExpr(
        "project_id",
        "project_name",
        "budget",
        "dept_id",
        "dept_name",
        "location",
        "coalesce(employee_count, 0) AS team_size",
    )


@job
def high_budget_projects(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = datetime(2025, 4, 1),
    above: int = 75_000,
) -> DataFrame:
    """Backfill each project's `created_date`, and return high-budget projects with their required approval level.

    Reruns reload the projects from the input and preserve previously assigned dates.
    """
    projects = read_raw_table(spark, input_dir, PROJECTS)
    backfilled = add_column(projects, "created_date", timestamp_ntz_or_now(as_of))
    with OutputFolder(spark, output_dir).publish_change(
        "dating the projects", input_dir
    ) as draft:
        existing = draft.read_if_present(PROJECTS.name)
        if existing is not None and backfilled is not projects:
            with_existing_dates = lookup_join(
                projects, existing.select("project_id", "created_date"), "project_id"
            )
            backfilled = with_existing_dates.select(
                *projects.columns,
                coalesce("created_date", timestamp_ntz_or_now(as_of)).alias(
                    "created_date"
                ),
            )
        has_same_schema = existing is not None and existing.dtypes == backfilled.dtypes
        if not (
            has_same_schema
            and diff_by_key(existing, backfilled, PROJECTS.primary_key).isEmpty()
        ):
            draft.replace(PROJECTS.name, backfilled)
    backfilled = draft.read(PROJECTS.name)

    budget = col("budget")
    approval = first_matching_label(
        (
            (label, budget > threshold)
            for label, threshold in APPROVAL_THRESHOLDS.items()
        ),
        DEFAULT_APPROVAL,
    )
    return lookup_join(
        backfilled.filter(budget > above),
        read_table(spark, input_dir, DEPARTMENTS),
        "dept_id",
    ).select(
        "project_id",
        "project_name",
        "budget",
        "dept_name",
        "created_date",
        approval.alias("approval_status"),
    )


@job
def project_hours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the total hours worked on each project, or 0 if none are recorded."""
    hours = (
        read_table(spark, input_dir, ASSIGNMENTS)
        .groupBy("project_id")
        .agg(F.sum("hours_worked").alias("hours"))
    )
    return (
        read_table(spark, input_dir, PROJECTS)
        .join(hours, "project_id", "left")
        .select(
            "project_id",
            "project_name",
            zeroifnull("hours").cast(_HOURS_TYPE).alias("total_hours"),
        )
    )


@job
def busy_projects(
    spark: SparkSession, input_dir: str, *, above_hours: int = 150
) -> DataFrame:
    """Return projects whose total hours exceed `above_hours`, with the distinct count of assigned employees."""
    workloads = (
        read_table(spark, input_dir, ASSIGNMENTS)
        .groupBy("project_id")
        .agg(
            F.sum("hours_worked").cast(_HOURS_TYPE).alias("total_hours"),
            count_distinct("emp_id").alias("num_employees_assigned"),
        )
    )
    project_names = read_table(spark, input_dir, PROJECTS).select(
        "project_id", "project_name"
    )
    return project_names.join(
        workloads.filter(col("total_hours") > above_hours), "project_id"
    )


@job
def assigned_employees(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return employees with at least one assignment."""
    return semi_join(
        _read_employee_names(spark, input_dir),
        read_table(spark, input_dir, ASSIGNMENTS),
        "emp_id",
    )


@job
def unassigned_employees(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return employees with no assignments."""
    return anti_join(
        _read_employee_names(spark, input_dir),
        read_table(spark, input_dir, ASSIGNMENTS),
        "emp_id",
    )


@job
def active_project_staff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return employees assigned to at least one active project."""
    active_projects = read_table(spark, input_dir, PROJECTS).filter("status = 'Active'")
    active_assignments = lookup_join(
        read_table(spark, input_dir, ASSIGNMENTS),
        active_projects,
        "project_id",
        "left_semi",
    )
    return semi_join(
        _read_employee_names(spark, input_dir), active_assignments, "emp_id"
    )


def _read_employee_names(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_employees_with_full_name(spark, input_dir).select("emp_id", "full_name")
