"""Department metrics. Employees and projects are aggregated before joining to avoid join fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, zeroifnull

from tallyhouse.catalog import job
from tallyhouse.functions.money import mean, per_capita_amount, rounded_mean, total
from tallyhouse.plans.staff.tables import DEPARTMENTS, EMPLOYEES, PROJECTS, SALARY
from tallyhouse.sources.tables import read_table


def add_staff_stats(departments: DataFrame, employees: DataFrame) -> DataFrame:
    """Add each department's headcount and payroll (both 0 if it has no employees) and salary statistics."""
    staff_stats = employees.groupBy("dept_id").agg(
        count("*").alias("employee_count"),
        count("salary").alias("salaried"),
        total("salary").alias("payroll"),
        mean("salary").alias("unrounded_avg_salary"),
        rounded_mean("salary").cast(SALARY).alias("avg_salary"),
        F.max("salary").alias("max_salary"),
        F.min("salary").alias("min_salary"),
    )
    return _fill_nulls_with_zero(
        departments.join(staff_stats, "dept_id", "left"), "employee_count", "payroll"
    )


def add_project_stats(departments: DataFrame, projects: DataFrame) -> DataFrame:
    """Add each department's `project_count` and `project_budget` (both 0 if it has no projects)."""
    project_stats = projects.groupBy("dept_id").agg(
        count("*").alias("project_count"), total("budget").alias("project_budget")
    )
    return _fill_nulls_with_zero(
        departments.join(project_stats, "dept_id", "left"),
        "project_count",
        "project_budget",
    )


@job
def dept_statistics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the headcount and the average, maximum and minimum salary of each department."""
    return _load_department_staff_stats(spark, input_dir).select(
        "dept_id",
        "dept_name",
        "employee_count",
        "avg_salary",
        "max_salary",
        "min_salary",
    )


@job
def department_headcounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the headcount of every department, including empty ones, in descending order."""
    headcounts = _load_department_staff_stats(spark, input_dir).select(
        "dept_id", "dept_name", "employee_count"
    )
    return headcounts.orderBy(desc("employee_count"), "dept_id")


@job
def well_paid_departments(
    spark: SparkSession, input_dir: str, *, above: int = 50_000
) -> DataFrame:
    """Return departments whose unrounded average salary exceeds `above`, ordered by descending headcount."""
    return (
        _load_department_staff_stats(spark, input_dir)
        .filter(col("payroll") > col("salaried") * above)
        .selectExpr(
            "dept_id",
            "dept_name",
            "employee_count",
            "unrounded_avg_salary AS avg_salary",
        )
        .orderBy(desc("employee_count"), "dept_id")
    )


@job
def dept_dashboard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the department dashboard as if aggregated over a join of each department's employees and projects.

    The join fan-out multiplies each side's counts and sums by the other side's row count, so the metrics are
    scaled directly without running that join. See `dept_dashboard_unmultiplied` for metrics without fan-out.
    """
    fanout_metrics = {
        "employee_count": expr("employee_count * greatest(project_count, 1)"),
        "project_count": expr("project_count * greatest(employee_count, 1)"),
        "project_budget": expr("project_budget * greatest(employee_count, 1)"),
    }
    return _build_dashboard(
        _load_department_staff_and_project_stats(spark, input_dir).withColumns(
            fanout_metrics
        )
    )


@job
def dept_dashboard_unmultiplied(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each department's headcount, average salary, project count, total budget and budget per employee."""
    return _build_dashboard(_load_department_staff_and_project_stats(spark, input_dir))


@job
def department_name_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each distinct department name and where it appears: `employees`, `departments` or `both`.

    Names that appear only in `employees` are usually misspellings. Null is treated as a single name.
    """
    from_employees = (
        read_table(spark, input_dir, EMPLOYEES)
        .selectExpr("department AS name")
        .distinct()
    )
    from_departments = (
        read_table(spark, input_dir, DEPARTMENTS)
        .selectExpr("dept_name AS name")
        .distinct()
    )
    return (
        from_employees.intersect(from_departments)
        .withColumn("used_in", lit("both"))
        .union(
            from_employees.subtract(from_departments).withColumn(
                "used_in", lit("employees")
            )
        )
        .union(
            from_departments.subtract(from_employees).withColumn(
                "used_in", lit("departments")
            )
        )
    )


def _fill_nulls_with_zero(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: zeroifnull(name) for name in columns})


def _load_department_staff_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    return add_staff_stats(
        read_table(spark, input_dir, DEPARTMENTS),
        read_table(spark, input_dir, EMPLOYEES),
    )


def _load_department_staff_and_project_stats(
    spark: SparkSession, input_dir: str
) -> DataFrame:
    return add_project_stats(
        _load_department_staff_stats(spark, input_dir),
        read_table(spark, input_dir, PROJECTS),
    )


def _build_dashboard(department_stats: DataFrame) -> DataFrame:
    return department_stats.select(
        "dept_id",
        "dept_name",
        "location",
        "employee_count",
        zeroifnull("avg_salary").cast(SALARY).alias("avg_salary"),
        col("project_count").alias("active_projects"),
        col("project_budget").alias("total_project_budget"),
        per_capita_amount(col("project_budget"), col("employee_count")).alias(
            "budget_per_employee"
        ),
    )
