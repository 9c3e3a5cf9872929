"""Views over the employees table, and the jobs that write through them."""

from __future__ import annotations

from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.catalog import job
from tallyhouse.functions.logic import first_matching_label
from tallyhouse.operators.inserts import (
    get_accepted_rows,
    raise_on_rejected,
    get_rejected_rows,
)
from tallyhouse.operators.joins import lookup_join, skewed_lookup_join
from tallyhouse.operators.merges import (
    apply_changes,
    validate_changes,
    build_row_versions,
)
from tallyhouse.operators.staging import (
    STAGED_CHANGES,
    get_quarantine_table_name,
    parse_staged_changes,
)
from tallyhouse.operators.views import View, drop_view, publish_view, rename_view
from tallyhouse.plans.staff.tables import DEPARTMENTS, EMPLOYEES
from tallyhouse.sources.output import OutputFolder
from tallyhouse.sources.tables import read_table

_SALARY_COLUMNS = ("emp_id", "emp_name", "salary")
_SALARY_AND_DEPT_COLUMNS = ("emp_id", "emp_name", "dept_id", "salary")

# Department 101 is the main IT department and 102 is the main HR department.
HIGH_EARNERS = View(
    "high_earners", EMPLOYEES, _SALARY_AND_DEPT_COLUMNS, "salary > 55000"
)
LOW_EARNERS = View("temp_view", EMPLOYEES, _SALARY_COLUMNS, "salary < 50000")
HR_EMPLOYEES = View(
    "hr_employee_view", EMPLOYEES, _SALARY_AND_DEPT_COLUMNS, "dept_id = 102"
)
FINANCE_EMPLOYEES = View("finance_employee_view", EMPLOYEES, _SALARY_COLUMNS)
EMPLOYEE_SALARIES = View("employee_salaries", EMPLOYEES, _SALARY_AND_DEPT_COLUMNS)
IT_EMPLOYEES = View(
    "it_employees",
    EMPLOYEES,
    _SALARY_AND_DEPT_COLUMNS,
    "dept_id = 101",
    check_option=True,
)

# Exclusive lower bound of each salary grade.
SALARY_GRADES = {"High": 60_000, "Medium": 50_000}
DEFAULT_GRADE = "Standard"


@job
def employee_details(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish the `employee_details` view: every employee with department, location and salary grade."""
    grade = first_matching_label(
        (
            (name, col("salary") > threshold)
            for name, threshold in SALARY_GRADES.items()
        ),
        DEFAULT_GRADE,
    )
    joined_df = lookup_join(
        read_table(spark, input_dir, EMPLOYEES),
        read_table(spark, input_dir, DEPARTMENTS),
        "dept_id",
    )
    details_df = joined_df.select(
        *_SALARY_COLUMNS,
        "dept_id",
        "dept_name",
        "location",
        grade.alias("salary_grade"),
    )
    return publish_view("employee_details", details_df)


@job
def restricted_employee_views(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish a restricted view for each audience and return the union of their rows, tagged by view name.

    The high earners view is renamed to `top_performers`, and the temporary view is dropped after use.
    """
    employees = read_table(spark, input_dir, EMPLOYEES)
    for view in (HIGH_EARNERS, LOW_EARNERS, HR_EMPLOYEES, FINANCE_EMPLOYEES):
        view.publish(employees)
    rename_view(spark, HIGH_EARNERS.name, "top_performers")
    view_names = (
        "top_performers",
        LOW_EARNERS.name,
        HR_EMPLOYEES.name,
        FINANCE_EMPLOYEES.name,
    )
    view_dfs = [
        spark.table(name).withColumn("view_name", lit(name)) for name in view_names
    ]
    drop_view(spark, LOW_EARNERS.name)
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), view_dfs
    ).select("view_name", *_SALARY_AND_DEPT_COLUMNS)


def merge_salary_changes(
    employees: DataFrame, staged_changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply the salary view's staged inserts and updates, and return the merged employees and validated changes."""
    validated_df = _validate_salary_changes(employees, staged_changes)
    return apply_changes(validated_df, EMPLOYEE_SALARIES.table, employees), validated_df


@job
def employee_view_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the salary view's staged changes, write the employees table, and return each row with its change type."""
    merged_df, validated_df = merge_salary_changes(
        read_table(spark, input_dir, EMPLOYEES),
        read_table(spark, input_dir, STAGED_CHANGES),
    )
    _publish_view_changes(
        OutputFolder(spark, output_dir),
        input_dir,
        merged_df.drop("change"),
        EMPLOYEE_SALARIES,
        validated_df,
    )
    return merged_df.select(*_SALARY_AND_DEPT_COLUMNS, "hire_date", "change")


@job
def employee_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the employee version history (SCD Type 2) produced by the salary view's staged changes.

    A version starts with the existing row, an insert, or an update that actually changes name, department or salary.
    It is valid from that change's `seq` until the next version's; `changed_at` is when the change was issued.
    """
    employees = read_table(spark, input_dir, EMPLOYEES)
    staged_changes = read_table(spark, input_dir, STAGED_CHANGES)
    versions = build_row_versions(
        _validate_salary_changes(employees, staged_changes),
        EMPLOYEE_SALARIES.table,
        employees,
    )
    view_changes = staged_changes.filter(col("target") == EMPLOYEE_SALARIES.name)
    change_timestamps = view_changes.selectExpr(
        "seq AS from_seq", "issued_at AS changed_at"
    ).distinct()
    history = skewed_lookup_join(versions, change_timestamps, "from_seq").selectExpr(
        "emp_id",
        "version",
        *_SALARY_AND_DEPT_COLUMNS[1:],
        "previous.salary AS old_salary",
        "from_seq",
        "to_seq",
        "changed_at",
    )
    with OutputFolder(spark, output_dir).publish() as draft:
        return draft.replace("employee_history", history)


@job
def it_view_checked_insert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Apply the IT view's staged inserts, write the employees table, and return each insert's outcome.

    Rows that don't satisfy the view's filter are rejected. With `strict`, any rejected row fails the job.
    """
    employees = read_table(spark, input_dir, EMPLOYEES)
    inserts = parse_staged_changes(
        read_table(spark, input_dir, STAGED_CHANGES), IT_EMPLOYEES.table
    )
    validated_df = IT_EMPLOYEES.judge_inserts(inserts, employees)
    if strict:
        raise_on_rejected(validated_df, IT_EMPLOYEES.name)
    updated_df = employees.unionByName(
        get_accepted_rows(validated_df, EMPLOYEES).drop("seq")
    )
    _publish_view_changes(
        OutputFolder(spark, output_dir),
        input_dir,
        updated_df,
        IT_EMPLOYEES,
        validated_df,
    )
    return validated_df.selectExpr(
        "seq",
        "IF(readable, emp_id, NULL) AS emp_id",
        "IF(readable, dept_id, NULL) AS dept_id",
        "outcome",
    )


@job
def it_view_salary_floor(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    floor: Decimal = Decimal(52_000),
) -> DataFrame:
    """Apply a minimum salary through the IT view, write the employees table, and return the updated view.

    The update has no department predicate: the view's filter restricts it to IT employees.
    """
    employees = read_table(spark, input_dir, EMPLOYEES)
    updated_df = IT_EMPLOYEES.update(
        employees, col("salary") < floor, {"salary": lit(floor)}
    )
    with OutputFolder(spark, output_dir).publish_change(
        f"a salary floor of {floor}", input_dir
    ) as draft:
        return IT_EMPLOYEES.select(draft.replace(EMPLOYEES.name, updated_df))


def _validate_salary_changes(
    employees: DataFrame, staged_changes: DataFrame
) -> DataFrame:
    target = EMPLOYEE_SALARIES.table
    return validate_changes(
        parse_staged_changes(staged_changes, target, ops=None),
        target,
        employees,
        ["insert", "update"],
    )


def _publish_view_changes(
    folder: OutputFolder,
    input_dir: str,
    employees: DataFrame,
    view: View,
    validated_df: DataFrame,
) -> None:
    with folder.publish_change(f"writes through {view.name}", input_dir) as draft:
        draft.write_all(
            replace={
                EMPLOYEES.name: employees,
                get_quarantine_table_name(view.name): get_rejected_rows(validated_df),
            }
        )
