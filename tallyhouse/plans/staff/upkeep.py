"""Bulk updates, deletes and integrity checks for the staff tables."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.catalog import job
from tallyhouse.functions.logic import is_true
from tallyhouse.operators.constraints import find_orphans, count_violations, violations
from tallyhouse.operators.updates import delete_where, update_where
from tallyhouse.plans.staff.tables import (
    ASSIGNMENTS,
    DEPARTMENTS,
    EMPLOYEES,
    PROJECTS,
    STORED_TABLES,
)
from tallyhouse.sources.output import OutputFolder
from tallyhouse.sources.tables import read_table


@job
def salary_raise_update(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    department: str = "IT",
    raise_by: Decimal = Decimal("0.10"),
) -> DataFrame:
    """Apply a raise to one department, write the employees table, and return every employee's old and new salary.

    The raise is always computed from the input, so reruns are idempotent. The salary column is widened so that
    raising the maximum salary doesn't overflow.
    """
    employees = read_table(spark, input_dir, EMPLOYEES).withColumns(
        {
            "old_salary": col("salary"),
            "salary": col("salary").cast("decimal(12,2)"),
            "matched": is_true(col("department") == department),
        }
    )
    updated_df = update_where(
        employees,
        col("matched"),
        {"salary": F.round(col("salary") * (1 + raise_by), 2)},
    )
    with OutputFolder(spark, output_dir).publish_change(
        f"a raise of {raise_by} for {department}", input_dir
    ) as draft:
        draft.replace(EMPLOYEES.name, updated_df.select(*EMPLOYEES.columns))
    return updated_df.select("emp_id", "old_salary", "salary", "matched")


@job
def delete_empty_assignments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete assignments with zero hours, then write and return the rest. Rows with null hours are retained."""
    remaining_df = delete_where(
        read_table(spark, input_dir, ASSIGNMENTS), col("hours_worked") == 0
    )
    with OutputFolder(spark, output_dir).publish_change(
        "deleting empty assignments", input_dir
    ) as draft:
        return draft.replace(ASSIGNMENTS.name, remaining_df)


@job
def foreign_key_orphans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the employees and projects that reference a nonexistent department or manager."""
    table_dfs = {
        table.name: read_table(spark, input_dir, table)
        for table in (DEPARTMENTS, EMPLOYEES, PROJECTS)
    }
    orphan_dfs = [
        find_orphans(
            table_dfs[table.name], foreign_key, table_dfs[foreign_key.parent]
        ).select(
            lit(table.name),
            lit(foreign_key.column),
            *table.primary_key,
            foreign_key.column,
        )
        for table in (EMPLOYEES, PROJECTS)
        for foreign_key in table.foreign_keys
    ]
    return reduce(DataFrame.union, orphan_dfs).toDF(
        "table_name", "column_name", "row_key", "missing_key"
    )


@job
def staff_integrity_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all constraint violations in the staff tables and return the count per constraint."""
    violations_df = violations(
        {table: read_table(spark, input_dir, table) for table in STORED_TABLES}
    )
    with OutputFolder(spark, output_dir).publish() as draft:
        return count_violations(
            draft.replace("staff_violations", violations_df), STORED_TABLES
        )
