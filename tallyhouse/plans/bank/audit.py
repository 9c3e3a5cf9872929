"""Standalone audit jobs: log the outcomes of queued requests and search the logged JSON payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from tallyhouse.catalog import job
from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions import jsontext
from tallyhouse.operators.joins import lookup_join, anti_join
from tallyhouse.operators.running import get_max_serial_key, add_running_totals
from tallyhouse.plans.bank.books import BankState, build_audit_rows
from tallyhouse.plans.bank.payroll import build_payroll_entries
from tallyhouse.plans.bank.tables import PAYROLL_BATCHES, TRANSFER_REQUESTS
from tallyhouse.plans.bank.transfers import build_transfer_entries
from tallyhouse.schema import MONEY
from tallyhouse.sources.layout import cluster_by_range
from tallyhouse.sources.output import Draft, OutputFolder
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table

QUEUE_AUDIT_LOG = "queue_audit_log"
AUDIT_BY_PAYEE = "payroll_audit_by_payee"

_ENTRY_KEY = ["table_name", "seq", "position"]
_AUDIT_COLUMNS = [*_ENTRY_KEY, "action", "new_values", "changed_by", "ip", "called_at"]


@job
def audit_trail(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log the outcome of every queued transfer and payroll item, and return the full audit log.

    Each queue is evaluated independently against the stored tables, and no balances change; the booking jobs
    maintain a separate log. Requests that are already logged are not duplicated. If a late-arriving request
    changes their outcome, their rows are updated and keep their `log_id`.
    """
    bank = BankState(spark, input_dir)
    requests = read_table(spark, input_dir, TRANSFER_REQUESTS)
    batches = read_table(spark, input_dir, PAYROLL_BATCHES)
    transfer_entries, payroll_entries, last_transaction_id = run_concurrently(
        spark,
        lambda: materialize(
            build_transfer_entries(requests, bank).select(*_AUDIT_COLUMNS)
        ),
        lambda: materialize(
            build_payroll_entries(batches, bank).select(*_AUDIT_COLUMNS)
        ),
        lambda: get_max_serial_key(bank.ledger, "transaction_id"),
    )
    with OutputFolder(spark, output_dir).publish() as draft:
        _write_audit_log(
            draft, transfer_entries.union(payroll_entries), last_transaction_id
        )

    payload = jsontext.explode_fields(
        jsontext.tag_scalars(col("new_values")), "amount", "err"
    )
    return (
        draft.read(QUEUE_AUDIT_LOG)
        .withColumn("body", payload)
        .select(
            "log_id",
            "table_name",
            "seq",
            "position",
            "action",
            "record_id",
            "new_values",
            jsontext.tagged_to_decimal(col("body.amount"), MONEY).alias(
                "logged_amount"
            ),
            jsontext.tagged_to_string(col("body.err")).alias("logged_err"),
            "changed_by",
            "ip_address",
            "changed_at",
        )
    )


@job
def audit_payee_search(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the payroll audit rows clustered by payee, and count each payee's entries by action.

    The JSON field `iin` is promoted to a column and used as the sort key; the original JSON is preserved.
    """
    entries = build_payroll_entries(
        read_table(spark, input_dir, PAYROLL_BATCHES), BankState(spark, input_dir)
    )
    audit_rows = entries.select("iin", *_AUDIT_COLUMNS).withColumnsRenamed(
        {"ip": "ip_address", "called_at": "changed_at"}
    )
    with OutputFolder(spark, output_dir).publish() as draft:
        stored_df = draft.replace(
            AUDIT_BY_PAYEE,
            cluster_by_range(materialize(audit_rows), "iin", "seq", "position"),
        )
    return (
        stored_df.filter("iin IS NOT NULL")
        .groupBy("iin", "action")
        .agg(
            count("*").alias("entries"),
            F.min("changed_at").alias("first_at"),
            F.max("changed_at").alias("last_at"),
        )
    )


def read_payee_history(folder: OutputFolder, iin: str) -> DataFrame:
    """Read one payee's audit rows from the table written by `audit_payee_search`."""
    return folder.read(AUDIT_BY_PAYEE).filter(col("iin") == iin)


def _write_audit_log(
    draft: Draft, entries: DataFrame, last_transaction_id: int
) -> None:
    """Upsert entries into the audit log: append new ones, or rewrite the table if an existing one has changed."""
    existing_log = draft.read_if_present(QUEUE_AUDIT_LOG)
    last_log_id = get_max_serial_key(existing_log, "log_id")
    if existing_log is None:
        entries = entries.withColumn("known_id", lit(None))
    else:
        entries = materialize(
            lookup_join(
                entries,
                existing_log.selectExpr(*_ENTRY_KEY, "log_id AS known_id"),
                _ENTRY_KEY,
            )
        )
    is_completed = col("action") == "transfer_completed"
    id_increments = {
        "transaction_id": is_completed.cast("int"),
        "log_id": isnull("known_id").cast("int"),
    }
    entries_with_ids = add_running_totals(
        entries, [], _ENTRY_KEY, id_increments
    ).withColumns(
        {
            "transaction_id": when(
                is_completed, col("transaction_id") + last_transaction_id
            ),
            "log_id": coalesce("known_id", col("log_id") + last_log_id),
        }
    )
    audit_rows = build_audit_rows(entries_with_ids)
    if (
        existing_log is None
        or audit_rows.filter(col("log_id") <= last_log_id)
        .subtract(existing_log)
        .isEmpty()
    ):
        draft.append(QUEUE_AUDIT_LOG, audit_rows.filter(col("log_id") > last_log_id))
    else:
        draft.replace(
            QUEUE_AUDIT_LOG,
            audit_rows.unionByName(anti_join(existing_log, entries, _ENTRY_KEY)),
        )
