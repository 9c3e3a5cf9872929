"""Staff table definitions. Foreign keys are declared for validation only; stored rows may violate them."""

from __future__ import annotations

from pyspark.sql.types import DecimalType, VarcharType

from tallyhouse.schema import BIGINT, DATE, Check, Field, ForeignKey, Table

SALARY = DecimalType(10, 2)

DEPARTMENTS = Table(
    "departments",
    [
        Field("dept_id", BIGINT),
        Field("dept_name", VarcharType(50)),
        Field("location", VarcharType(50)),
    ],
    primary_key=["dept_id"],
)

# `department` is the employee's job function as free text; `dept_id` references the department they belong to.
EMPLOYEES = Table(
    "employees",
    [
        Field("emp_id", BIGINT),
        Field("emp_name", VarcharType(50)),
        Field("first_name", VarcharType(50)),
        Field("last_name", VarcharType(50)),
        Field("department", VarcharType(50)),
        Field("dept_id", BIGINT),
        Field("salary", SALARY),
        Field("hire_date", DATE),
        Field("manager_id", BIGINT),
        Field("email", VarcharType(100)),
    ],
    primary_key=["emp_id"],
    checks=[Check("positive_salary", "salary > 0")],
    foreign_keys=[
        ForeignKey("dept_id", "departments", "dept_id"),
        ForeignKey("manager_id", "employees", "emp_id"),
    ],
)

PROJECTS = Table(
    "projects",
    [
        Field("project_id", BIGINT),
        Field("project_name", VarcharType(100)),
        Field("dept_id", BIGINT),
        Field("budget", DecimalType(12, 2)),
        Field("start_date", DATE),
        Field("end_date", DATE),
        Field("status", VarcharType(20)),
    ],
    primary_key=["project_id"],
    checks=[Check("ends_after_start", "end_date >= start_date")],
    foreign_keys=[ForeignKey("dept_id", "departments", "dept_id")],
)

ASSIGNMENTS = Table(
    "assignments",
    [
        Field("assignment_id", BIGINT),
        Field("emp_id", BIGINT),
        Field("project_id", BIGINT),
        Field("hours_worked", DecimalType(5, 1)),
        Field("assignment_date", DATE),
    ],
    primary_key=["assignment_id"],
    serial=True,
    foreign_keys=[
        ForeignKey("emp_id", "employees", "emp_id"),
        ForeignKey("project_id", "projects", "project_id"),
    ],
)

STORED_TABLES = (DEPARTMENTS, EMPLOYEES, PROJECTS, ASSIGNMENTS)
