"""Load raw university records and report those that fail validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import job
from tallyhouse.errors import TallyhouseError
from tallyhouse.operators.constraints import find_subsequent_duplicates
from tallyhouse.operators.loads import load_table
from tallyhouse.operators.staging import (
    STAGED_CHANGES,
    find_literal_errors,
    parse_staged_changes,
)
from tallyhouse.plans.campus.tables import (
    CAMPUS_TABLES,
    ENROLLMENTS,
    UNIQUE_ENROLLMENT,
    STUDENTS,
)
from tallyhouse.sources.output import OutputFolder
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table


@job
def campus_table_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    table: str = ENROLLMENTS.name,
    keep_existing: bool = False,
) -> DataFrame:
    """Create or replace a university table from its staged inserts, and return the stored table.

    Omitted columns take their defaults, serial keys are assigned from 1 in insert order, and rows that are
    malformed or violate a constraint are quarantined. With `keep_existing`, an existing table is left unchanged.
    """
    tables_by_name = {table_def.name: table_def for table_def in CAMPUS_TABLES}
    if table not in tables_by_name:
        raise TallyhouseError(
            f"there is no table {table}; choose one of {', '.join(tables_by_name)}"
        )
    with OutputFolder(spark, output_dir).publish() as draft:
        if not (keep_existing and table in draft):
            load_table(
                draft,
                read_table(spark, input_dir, STAGED_CHANGES),
                tables_by_name[table],
            )
    return draft.read(table)


@job
def student_typed_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    keep_existing: bool = False,
) -> DataFrame:
    """Create or replace the students table from raw literals, with defaults and serial keys, and read it back."""
    students = campus_table_load(
        spark, input_dir, output_dir, table=STUDENTS.name, keep_existing=keep_existing
    )
    return students.select("student_id", "seq", *STUDENTS.without_serial().columns)


@job
def type_limit_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return staged student values that are too long, out of range or malformed for their declared type."""
    return find_literal_errors(read_table(spark, input_dir, STAGED_CHANGES), STUDENTS)


@job
def enrollment_unique_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return staged enrollments that duplicate an earlier student, course and semester, with the first `seq`."""
    enrollments = parse_staged_changes(
        read_table(spark, input_dir, STAGED_CHANGES), ENROLLMENTS
    ).filter("readable")
    unique_key = UNIQUE_ENROLLMENT.columns
    return find_subsequent_duplicates(
        materialize(enrollments.select("seq", *unique_key)), unique_key
    ).select("seq", *unique_key, "first_seq")
