"""Range and cross-column check constraints on staged bookings and catalog offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, explode, lit, when

from tallyhouse.catalog import job
from tallyhouse.functions.logic import matching_labels
from tallyhouse.operators.constraints import get_check_violations
from tallyhouse.operators.inserts import (
    ACCEPTED,
    get_accepted_rows,
    judge_inserts,
    get_rejected_rows,
)
from tallyhouse.operators.joins import lookup_join, semi_join
from tallyhouse.operators.reruns import filter_unprocessed_calls
from tallyhouse.operators.staging import (
    STAGED_CHANGES,
    get_quarantine_table_name,
    parse_staged_changes,
)
from tallyhouse.operators.updates import update_where
from tallyhouse.plans.shop.tables import BOOKINGS, CATALOG
from tallyhouse.schema import Table
from tallyhouse.sources.output import Draft, OutputFolder
from tallyhouse.sources.tables import read_table

BOOKING_STATEMENTS = "booking_statements"
VALIDATED_BOOKING_ROWS = "judged_booking_rows"


@job
def check_rule_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per check violated by a staged booking or catalog insert, or `unreadable` if parsing fails."""
    staged = read_table(spark, input_dir, STAGED_CHANGES)
    return _find_rule_violations(staged, BOOKINGS).union(
        _find_rule_violations(staged, CATALOG)
    )


@job
def booking_atomic_append(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each staged booking statement atomically, and return the outcome of every statement.

    If any row is invalid, the whole statement is quarantined and its valid rows get the reason `statement_refused`.
    Processed rows are tracked by `seq`, so reruns are idempotent. A late-arriving row causes its statement to be
    revalidated; because that may remove previously appended rows, the tables are then rewritten in full.
    """
    staged = read_table(spark, input_dir, STAGED_CHANGES)
    with OutputFolder(spark, output_dir).publish() as draft:
        unprocessed = filter_unprocessed_calls(
            staged, draft.read_if_present(VALIDATED_BOOKING_ROWS)
        )
        validated = draft.append(
            VALIDATED_BOOKING_ROWS,
            judge_inserts(parse_staged_changes(unprocessed, BOOKINGS), BOOKINGS),
        )
        existing_statements = draft.read_if_present(BOOKING_STATEMENTS)
        if (
            existing_statements is not None
            and not semi_join(existing_statements, validated, "statement_id").isEmpty()
        ):
            validated = draft.read(VALIDATED_BOOKING_ROWS)
            for name in (
                BOOKING_STATEMENTS,
                BOOKINGS.name,
                get_quarantine_table_name(BOOKINGS.name),
            ):
                draft.drop(name)
        _append_statements(draft, validated)
    return draft.read(BOOKING_STATEMENTS)


def _append_statements(draft: Draft, validated: DataFrame) -> None:
    is_rejected = col("outcome") != ACCEPTED
    statement_outcomes = validated.groupBy("statement_id").agg(
        count("*").alias("row_count"),
        count_if(is_rejected).alias("bad_rows"),
        F.min(when(is_rejected, col("seq"))).alias("first_bad_seq"),
        bool_and(~is_rejected).alias("appended"),
    )
    row_outcomes = lookup_join(
        validated, draft.append(BOOKING_STATEMENTS, statement_outcomes), "statement_id"
    )
    row_outcomes = update_where(
        row_outcomes,
        ~is_rejected & ~col("appended"),
        {"outcome": lit("statement_refused")},
    )
    draft.write_all(
        append={
            BOOKINGS.name: get_accepted_rows(row_outcomes, BOOKINGS).drop("seq"),
            get_quarantine_table_name(BOOKINGS.name): get_rejected_rows(row_outcomes),
        }
    )


def _find_rule_violations(staged: DataFrame, table: Table) -> DataFrame:
    violations = when(
        col("readable"), matching_labels(get_check_violations(table))
    ).otherwise(lit(["unreadable"]))
    return parse_staged_changes(staged, table).select(
        "seq", "target", explode(violations).alias("rule")
    )
