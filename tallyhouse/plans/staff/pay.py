"""Salary reports. Here `department` is the free-text employee column, and nulls form a single group."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, expr, greatest, least, lit

from tallyhouse.catalog import job
from tallyhouse.functions.dates import completed_years
from tallyhouse.functions.money import mean, rounded_mean, total
from tallyhouse.operators.joins import lookup_join, skewed_lookup_join
from tallyhouse.operators.running import add_running_totals
from tallyhouse.plans.staff.people import read_employees_with_full_name
from tallyhouse.plans.staff.tables import ASSIGNMENTS, EMPLOYEES
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table


@job
def employee_pay_tenure(
    spark: SparkSession,
    input_dir: str,
    *,
    as_of: date = date(2025, 2, 28),
    raise_by: Decimal = Decimal("0.10"),
) -> DataFrame:
    """Return each employee's annual salary, the annual cost of a raise, and completed years of service."""
    annual_salary = col("salary") * 12
    return read_table(spark, input_dir, EMPLOYEES).select(
        "emp_id",
        annual_salary.cast("decimal(14,2)").alias("annual_salary"),
        col("salary").alias("monthly_salary"),
        F.round(annual_salary * raise_by, 2)
        .cast("decimal(14,2)")
        .alias("annual_raise"),
        completed_years(col("hire_date"), lit(as_of)).alias("years_with_company"),
    )


@job
def salary_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a single row with the maximum salary, minimum salary and total payroll."""
    return read_table(spark, input_dir, EMPLOYEES).agg(
        F.max("salary").alias("max_salary"),
        F.min("salary").alias("min_salary"),
        total("salary").alias("total_payroll"),
    )


@job
def department_pay(
    spark: SparkSession, input_dir: str, *, min_employees: int = 1
) -> DataFrame:
    """Return the headcount and average salary of each department with at least `min_employees` employees."""
    pay_stats = _aggregate_pay_by_department(read_table(spark, input_dir, EMPLOYEES))
    return pay_stats.filter(col("num_employees") >= min_employees).drop("top_salary")


@job
def department_top_earners(
    spark: SparkSession, input_dir: str, *, benchmark: float = 50_000.0
) -> DataFrame:
    """Return each department's top earners with its salary statistics, comparing the average to `benchmark`.

    Ties produce multiple rows. The null department, and any department whose salaries are all null, gets a single
    row with null employee columns.
    """
    employees = read_employees_with_full_name(spark, input_dir)
    pay_stats = _aggregate_pay_by_department(employees).withColumnRenamed(
        "top_salary", "salary"
    )
    top_earners = skewed_lookup_join(
        employees, pay_stats, ["department", "salary"], "inner"
    )
    null_key_stats = pay_stats.filter("department IS NULL OR salary IS NULL")
    return top_earners.unionByName(null_key_stats, allowMissingColumns=True).select(
        "department",
        "emp_id",
        col("full_name").alias("highest_paid_employee"),
        "num_employees",
        "avg_salary",
        greatest("avg_salary", lit(benchmark)).alias("greatest_avg"),
        least("avg_salary", lit(benchmark)).alias("least_avg"),
    )


@job
def workload_salary_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each assignment with the employee's average hours and salary rank, ordered by department and rank.

    The rank counts output rows, so an employee with two assignments takes two positions; null salaries rank first.
    `department` has low cardinality, so a ranking window would put much of the table into one task. Instead, rows
    are counted per distinct salary, and the rank is derived from a running total of those counts.
    """
    assignments = read_table(spark, input_dir, ASSIGNMENTS)
    workloads = assignments.groupBy("emp_id").agg(
        count("*").alias("assignments"),
        rounded_mean("hours_worked").cast("decimal(7,2)").alias("avg_hours_worked"),
    )
    # Use a struct as the join key so that the join is null-safe on both department and salary.
    employees = materialize(
        read_table(spark, input_dir, EMPLOYEES)
        .selectExpr("emp_id", "struct(department, -salary AS lower_pay) AS level")
        .join(workloads, "emp_id", "left")
    )
    level_counts = materialize(
        employees.groupBy("level").agg(expr("sum(coalesce(assignments, 1)) AS places"))
    )
    ranks = add_running_totals(
        level_counts.select("*", "level.*"),
        ["department"],
        ["lower_pay"],
        {"last_place": col("places")},
    ).selectExpr("level", "last_place - places + 1 AS dept_salary_rank")
    ranked = lookup_join(employees, ranks, "level")
    return (
        lookup_join(
            assignments.select("emp_id", "assignment_id"), ranked, "emp_id", "inner"
        )
        .unionByName(ranked.filter("assignments IS NULL"), allowMissingColumns=True)
        .select(
            "emp_id",
            "assignment_id",
            "level.department",
            "avg_hours_worked",
            "dept_salary_rank",
        )
        .orderBy(
            asc_nulls_last("department"), "dept_salary_rank", "emp_id", "assignment_id"
        )
    )


def _aggregate_pay_by_department(employees: DataFrame) -> DataFrame:
    return employees.groupBy("department").agg(
        count("*").alias("num_employees"),
        mean("salary").alias("avg_salary"),
        F.max("salary").alias("top_salary"),
    )
