"""Jobs that build the web shop tables from staged inserts and deletes."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.catalog import job
from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.dates import timestamp_ntz_or_now
from tallyhouse.operators.deletes import DeleteCascade
from tallyhouse.operators.inserts import ACCEPTED, raise_on_rejected, get_rejected_rows
from tallyhouse.operators.loads import StagedLoad
from tallyhouse.operators.reruns import filter_unprocessed_calls
from tallyhouse.operators.staging import (
    STAGED_CHANGES,
    get_quarantine_table_name,
    parse_staged_changes,
)
from tallyhouse.plans.shop.tables import CUSTOMERS, ORDERS, PRODUCTS, SHOP_TABLES
from tallyhouse.sources.output import Draft, OutputFolder
from tallyhouse.sources.tables import read_table

LOAD_OUTCOMES = "load_outcomes"
QUARANTINE = get_quarantine_table_name("shop")

_TABLE_NAMES = (*(table.name for table in SHOP_TABLES), LOAD_OUTCOMES)
_BATCH = "shop_batch"

# Delete orders before products, so that a product can be deleted in the same run as its last order.
DELETE_ORDER = (CUSTOMERS, ORDERS, PRODUCTS)


@job
def shop_validated_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load the staged inserts that pass validation into the four shop tables, and return each insert's outcome.

    Rejected rows are quarantined with a rejection reason. With `strict`, any rejected row fails the job before
    anything is written.
    """
    with OutputFolder(spark, output_dir).publish_change(
        "loading the shop", input_dir
    ) as draft:
        for name in (*_TABLE_NAMES, QUARANTINE):
            draft.drop(name)
        outcomes = _load_batch(
            draft, read_table(spark, input_dir, STAGED_CHANGES), 1, strict
        )
    return outcomes.select("seq", "target", "outcome", "row_key")


@job
def shop_checked_append(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    stored: str = "",
    cut_off: datetime = datetime(2025, 3, 1),
    strict: bool = False,
) -> DataFrame:
    """Validate staged inserts against the existing shop tables, append the valid rows, and return all outcomes.

    `stored` is the output folder of a previous load or append, and is not modified. If it is omitted, the inserts
    issued before `cut_off` are loaded first, into the `first_load` subfolder. The new batch contains every insert not
    yet accepted, so previously rejected rows are retried. With `strict`, any rejected row fails the append.
    """
    folder = OutputFolder(spark, output_dir)
    staged = read_table(spark, input_dir, STAGED_CHANGES)
    base_folder = OutputFolder(spark, stored or f"{folder.path}/first_load")
    if not stored and LOAD_OUTCOMES not in base_folder.current():
        with base_folder.publish() as draft:
            _load_batch(
                draft,
                staged.filter(col("issued_at") < timestamp_ntz_or_now(cut_off)),
                1,
                strict=False,
            )

    with folder.publish() as draft:
        if LOAD_OUTCOMES not in draft:
            draft.adopt(base_folder.current(), _TABLE_NAMES)
        batch_id = base_folder.current().notes[_BATCH] + 1
        draft.derive_from(base_folder.path)
        processed = draft.read(LOAD_OUTCOMES).filter(
            (col("outcome") == ACCEPTED) | (col("batch") == batch_id)
        )
        _load_batch(
            draft, filter_unprocessed_calls(staged, processed), batch_id, strict
        )
    return draft.read(LOAD_OUTCOMES).select(
        "seq", "target", "batch", "outcome", "row_key"
    )


@job
def shop_referential_delete(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the shop tables, apply the staged deletes, and return every affected row.

    Deleting a customer sets `customer_id` to null on their orders, and deleting an order cascades to its details.
    Deletes of products that are still referenced are skipped without blocking the other deletes.
    """
    staged = read_table(spark, input_dir, STAGED_CHANGES)
    cascade = DeleteCascade(StagedLoad(staged, SHOP_TABLES).accepted)
    for table in DELETE_ORDER:
        cascade.delete_keys(
            table,
            parse_staged_changes(staged, table, ["delete"]).filter("readable"),
            skip_blocked=True,
        )
    with OutputFolder(spark, output_dir).publish_change(
        "loading the shop with its deletes", input_dir
    ) as draft:
        draft.write_all(
            replace={table.name: cascade.remaining(table) for table in SHOP_TABLES}
        )

    effects = (
        cascade.marked(table).select(lit(table.name), *table.primary_key, "effect")
        for table in SHOP_TABLES
    )
    return (
        reduce(DataFrame.union, effects)
        .toDF("table_name", "row_key", "effect")
        .filter("effect IS NOT NULL")
    )


def _load_batch(
    draft: Draft, staged: DataFrame, batch_id: int, strict: bool
) -> DataFrame:
    """Append a batch of inserts to the draft's shop tables, creating any missing ones, and return its outcomes."""
    stored = {
        table.name: draft.read(table.name)
        for table in SHOP_TABLES
        if table.name in draft
    }
    load = StagedLoad(staged, SHOP_TABLES, stored)
    if strict:
        raise_on_rejected(load.outcomes(), "the shop")
    outcomes, _ = run_concurrently(
        staged.sparkSession,
        lambda: draft.append(
            LOAD_OUTCOMES, load.outcomes().withColumn("batch", lit(batch_id))
        ),
        lambda: draft.write_all(
            append={table.name: df for table, df in load.accepted.items()}
        ),
    )
    draft.append(QUARANTINE, get_rejected_rows(outcomes))
    draft.notes[_BATCH] = batch_id
    return outcomes
