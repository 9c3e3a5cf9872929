"""Streaming ingestion of shop customers with constraint validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyhouse.catalog import job
from tallyhouse.operators.inserts import (
    ACCEPTED,
    get_accepted_rows,
    judge_inserts,
    get_rejected_rows,
)
from tallyhouse.operators.reruns import filter_unprocessed_calls
from tallyhouse.operators.staging import (
    STAGED_CHANGES,
    get_quarantine_table_name,
    parse_staged_changes,
)
from tallyhouse.plans.shop.tables import CUSTOMERS
from tallyhouse.sources.output import Draft, OutputFolder
from tallyhouse.sources.tables import stream_table
from tallyhouse.streaming.runner import Pace, publish_batches

INGEST_OUTCOMES = "ingest_outcomes"


@job
def stream_checked_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Ingest customer inserts arriving in `seq` order, enforcing key and email uniqueness across micro-batches.

    Accepted rows, quarantined rows and outcomes are published together. Returns the outcome of every insert.
    """
    folder = OutputFolder(spark, output_dir)
    staged_df = stream_table(spark, input_dir, STAGED_CHANGES, pace.files_per_batch)
    inserts = staged_df.filter(
        (col("target") == CUSTOMERS.name) & (col("op") == "insert")
    )
    output_tables = [
        CUSTOMERS.name,
        get_quarantine_table_name(CUSTOMERS.name),
        INGEST_OUTCOMES,
    ]
    publish_batches(
        inserts, folder, INGEST_OUTCOMES, pace, _ingest, appends_to=output_tables
    )
    return folder.read(INGEST_OUTCOMES)


def _ingest(inserts: DataFrame, draft: Draft) -> None:
    parsed_df = parse_staged_changes(
        filter_unprocessed_calls(inserts, draft.read_if_present(INGEST_OUTCOMES)),
        CUSTOMERS,
    )
    validated_df = judge_inserts(
        parsed_df, CUSTOMERS, stored=draft.read_if_present(CUSTOMERS.name)
    )
    accepted_id = when(col("outcome") == ACCEPTED, col("customer_id"))
    draft.write_all(
        append={
            CUSTOMERS.name: get_accepted_rows(validated_df, CUSTOMERS).drop("seq"),
            get_quarantine_table_name(CUSTOMERS.name): get_rejected_rows(validated_df),
            INGEST_OUTCOMES: validated_df.select(
                "seq", "outcome", accepted_id.alias("customer_id")
            ),
        }
    )
