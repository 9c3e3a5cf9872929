"""Employee listings and management hierarchy reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from tallyhouse.catalog import job
from tallyhouse.functions.logic import matching_labels
from tallyhouse.functions.text import full_name
from tallyhouse.operators.hierarchy import compute_hierarchy_positions
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.staff.tables import EMPLOYEES
from tallyhouse.sources.tables import read_table

HIGH_SALARY_THRESHOLD = 65_000
RECENT_HIRE_CUTOFF = date(2020, 1, 1)


def read_employees_with_full_name(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the employees table and add a `full_name` column."""
    return read_table(spark, input_dir, EMPLOYEES).withColumn("full_name", full_name())


@job
def employee_directory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return display names and contact fields for every employee."""
    return read_employees_with_full_name(spark, input_dir).selectExpr(
        "emp_id",
        "full_name",
        "upper(full_name) AS name_upper",
        "length(last_name) AS last_name_length",
        "coalesce(email, 'No email provided') AS email_display",
        "substring(coalesce(email, ''), 1, 3) AS email_first3",
    )


@job
def employee_selections(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate four predefined filters in a single scan, and return one row per employee and matching filter."""
    filters = {
        "recent_hire": col("hire_date") > RECENT_HIRE_CUTOFF,
        "mid_salary": expr("salary BETWEEN 60000 AND 70000"),
        "name_s_or_j": expr("last_name LIKE 'S%' OR last_name LIKE 'J%'"),
        "managed_it": expr("department = 'IT' AND manager_id IS NOT NULL"),
    }
    selection = explode(matching_labels(filters.items()))
    return read_employees_with_full_name(spark, input_dir).select(
        selection.alias("selection"), "emp_id", "full_name"
    )


@job
def well_paid_or_recent_hires(
    spark: SparkSession,
    input_dir: str,
    *,
    above: int = HIGH_SALARY_THRESHOLD,
    hired_after: date = RECENT_HIRE_CUTOFF,
) -> DataFrame:
    """Return the union of high earners and recent hires. Rows are unique by key, so a filter avoids the shuffle."""
    condition = (col("salary") > above) | (col("hire_date") > hired_after)
    return (
        read_employees_with_full_name(spark, input_dir)
        .filter(condition)
        .select("emp_id", "full_name", "salary")
    )


@job
def well_paid_it_staff(
    spark: SparkSession, input_dir: str, *, above: int = HIGH_SALARY_THRESHOLD
) -> DataFrame:
    """Return the intersection of IT employees and high earners, using a single filter to avoid a shuffle."""
    condition = (col("department") == "IT") & (col("salary") > above)
    return (
        read_employees_with_full_name(spark, input_dir)
        .filter(condition)
        .select("emp_id", "full_name", "department", "salary")
    )


@job
def paid_above_any_sales(
    spark: SparkSession, input_dir: str, *, department: str = "Sales"
) -> DataFrame:
    """Return employees who earn more than at least one employee in `department`, i.e. more than its minimum salary."""
    employees = read_employees_with_full_name(spark, input_dir)
    min_salary = (
        employees.filter(col("department") == department).agg(F.min("salary")).scalar()
    )
    return employees.filter(col("salary") > min_salary).select(
        "emp_id", "full_name", "salary"
    )


@job
def employee_managers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each employee's name with the names of their direct manager and second-level manager."""
    employees = read_table(spark, input_dir, EMPLOYEES).select(
        "emp_id", "emp_name", "manager_id"
    )
    with_manager = lookup_join(
        employees, employees.toDF("manager_id", "manager", "top_id"), "manager_id"
    )
    top_managers = employees.selectExpr("emp_id AS top_id", "emp_name AS top_manager")
    return lookup_join(with_manager, top_managers, "top_id").selectExpr(
        "emp_id", "emp_name AS employee", "manager", "top_manager"
    )


@job
def management_hierarchy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each employee's root manager, depth in the hierarchy, and number of direct and indirect reports.

    The root manager and depth are null for employees in or below a reporting cycle.
    """
    edges = read_table(spark, input_dir, EMPLOYEES).selectExpr(
        "emp_id AS node", "manager_id AS parent"
    )
    return compute_hierarchy_positions(edges).toDF(
        "emp_id", "top_id", "depth", "subordinates"
    )
