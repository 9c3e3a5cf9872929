"""Rosters that join employees, departments and projects on `dept_id`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, explode, isnotnull, lit

from tallyhouse.catalog import job
from tallyhouse.functions.logic import matching_labels
from tallyhouse.operators.joins import (
    lookup_join,
    natural_join,
    cross_join,
    skewed_lookup_join,
    tiled_join,
    join_children,
    anti_join,
)
from tallyhouse.plans.staff.tables import DEPARTMENTS, EMPLOYEES, PROJECTS
from tallyhouse.sources.tables import read_table


@job
def employee_departments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return employees that have a matching department, with its name and location."""
    matched = natural_join(
        _read_employees(spark, input_dir), read_table(spark, input_dir, DEPARTMENTS)
    )
    return matched.select(
        "emp_id", "emp_name", "salary", "dept_id", "dept_name", "location"
    )


@job
def multi_project_dept_staff(
    spark: SparkSession, input_dir: str, *, min_projects: int = 2
) -> DataFrame:
    """Return employees whose department exists and owns at least `min_projects` projects."""
    project_counts = (
        _read_projects(spark, input_dir)
        .groupBy("dept_id")
        .count()
        .filter(col("count") >= min_projects)
    )
    departments = _read_departments(spark, input_dir).join(
        project_counts, "dept_id", "left_semi"
    )
    dept_employees = skewed_lookup_join(
        _read_employees(spark, input_dir), departments, "dept_id", "inner"
    )
    return dept_employees.select("emp_id", "emp_name", "dept_name")


@job
def department_roster(spark: SparkSession, input_dir: str) -> DataFrame:
    """Left join departments to employees; a department with no employees appears once."""
    roster = join_children(
        _read_departments(spark, input_dir),
        _read_employees(spark, input_dir),
        "dept_id",
    )
    return roster.select("dept_id", "dept_name", "emp_id", "emp_name")


@job
def department_full_roster(spark: SparkSession, input_dir: str) -> DataFrame:
    """Full outer join employees and departments, keeping each side's join key as a separate column."""
    employees = _read_employees(spark, input_dir).withColumn("emp_dept", col("dept_id"))
    departments = _read_departments(spark, input_dir).withColumn(
        "dept_dept", col("dept_id")
    )
    roster = join_children(departments, employees, "dept_id", keep_orphans=True)
    return roster.select("emp_id", "emp_name", "emp_dept", "dept_dept", "dept_name")


@job
def department_project_roster(spark: SparkSession, input_dir: str) -> DataFrame:
    """Full outer join projects and departments, keeping orphaned projects and departments with no projects."""
    departments = _read_departments(spark, input_dir).withColumn(
        "known_id", col("dept_id")
    )
    roster = join_children(
        departments, _read_projects(spark, input_dir), "dept_id", keep_orphans=True
    )
    return roster.selectExpr(
        "known_id AS dept_id", "dept_name", "project_id", "project_name", "budget"
    )


@job
def org_orphans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return employees with no matching department and departments with no employees, labelled by `record_status`."""
    employees = _read_employees(spark, input_dir)
    departments = _read_departments(spark, input_dir)
    unmatched_employees = lookup_join(
        employees, departments, "dept_id", "left_anti"
    ).selectExpr("'Employee without department' AS record_status", "emp_id", "emp_name")
    unmatched_departments = anti_join(departments, employees, "dept_id").selectExpr(
        "'Department without employees' AS record_status", "dept_id", "dept_name"
    )
    return unmatched_employees.unionByName(
        unmatched_departments, allowMissingColumns=True
    )


@job
def building_filter_placement(
    spark: SparkSession, input_dir: str, *, building: str = "Building A"
) -> DataFrame:
    """Left join employees to the departments in `building`, returning two filter variants from a single join.

    `on` keeps every employee, like a predicate in the ON clause; `where` keeps only employees in the building.
    """
    departments = read_table(spark, input_dir, DEPARTMENTS).filter(
        col("location") == building
    )
    variants = matching_labels([("on", lit(True)), ("where", isnotnull("location"))])
    return lookup_join(
        _read_employees(spark, input_dir), departments, "dept_id"
    ).select(
        explode(variants).alias("variant"), "emp_id", "emp_name", "dept_name", "salary"
    )


@job
def employee_department_grid(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cross join employees with the distinct department names to build a planning grid."""
    dept_names = _read_departments(spark, input_dir).select("dept_name").distinct()
    return cross_join(
        _read_employees(spark, input_dir).select("emp_id", "emp_name"), dept_names
    )


@job
def staff_project_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each employee to every project in their department, excluding unknown departments."""
    projects = _read_projects(spark, input_dir).drop("budget")
    dept_projects = skewed_lookup_join(
        projects, _read_departments(spark, input_dir), "dept_id", "inner"
    )
    return tiled_join(
        _read_employees(spark, input_dir).drop("salary"), dept_projects, "dept_id"
    ).select("emp_id", "project_id", "dept_id", "emp_name", "dept_name", "project_name")


@job
def department_staff_projects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every employee-project pair in each department, ordered by department name and employee name.

    Employee or project columns are null if the department has none. IDs are used as sort tiebreakers so that rows
    with the same names are spread across partitions.
    """
    departments = _read_departments(spark, input_dir)
    dept_employees = join_children(
        departments, _read_employees(spark, input_dir), "dept_id"
    )
    dept_projects = join_children(
        departments.select("dept_id"), _read_projects(spark, input_dir), "dept_id"
    )
    return (
        tiled_join(dept_employees, dept_projects, "dept_id")
        .select(
            "dept_id",
            "dept_name",
            "emp_id",
            "emp_name",
            "salary",
            "project_id",
            "project_name",
            "budget",
        )
        .orderBy(
            asc_nulls_last("dept_name"),
            asc_nulls_last("emp_name"),
            "dept_id",
            "emp_id",
            "project_id",
        )
    )


@job
def colleague_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every pair of employees in the same department, lower ID first, excluding unknown departments.

    The output is quadratic in department size. The tiled join spreads that work across tasks but cannot reduce it.
    """
    dept_employees = skewed_lookup_join(
        _read_employees(spark, input_dir),
        _read_departments(spark, input_dir),
        "dept_id",
        "inner",
    )
    left = dept_employees.selectExpr(
        "dept_id", "emp_id AS emp_id1", "emp_name AS employee1", "dept_name"
    )
    right = dept_employees.selectExpr(
        "dept_id", "emp_id AS emp_id2", "emp_name AS employee2"
    )
    pairs = tiled_join(left, right, "dept_id").filter("emp_id1 < emp_id2")
    return pairs.select("emp_id1", "emp_id2", "employee1", "employee2", "dept_name")


def _read_employees(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, EMPLOYEES).select(
        "dept_id", "emp_id", "emp_name", "salary"
    )


def _read_departments(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, DEPARTMENTS).select("dept_id", "dept_name")


def _read_projects(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, PROJECTS).select(
        "dept_id", "project_id", "project_name", "budget"
    )
