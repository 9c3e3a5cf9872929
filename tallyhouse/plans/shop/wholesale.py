"""Primary key checks and bulk deletes on the wholesale order history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.catalog import job
from tallyhouse.functions.dates import timestamp_ntz_or_now
from tallyhouse.operators.constraints import find_key_violations
from tallyhouse.operators.deletes import DeleteCascade
from tallyhouse.operators.updates import delete_where
from tallyhouse.plans.shop.tables import (
    ORDER_LINES,
    PARTS,
    WHOLESALE_CUSTOMERS,
    WHOLESALE_ORDERS,
)
from tallyhouse.schema import Table
from tallyhouse.sources.output import Draft, OutputFolder
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table


@job
def order_line_key_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return violations of the order lines' candidate primary key (order key, line number); empty if it is valid."""
    return find_key_violations(
        read_table(spark, input_dir, ORDER_LINES), ["l_orderkey", "l_linenumber"]
    )


@job
def delete_restrict_parts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    part_type: str = "PROMO",
) -> DataFrame:
    """Delete all parts of a type, or none if any is still referenced, and return each part's blocking line count."""
    parts = read_table(spark, input_dir, PARTS)
    should_delete = col("p_type") == part_type
    candidates = _build_deletion(spark, input_dir, PARTS, ORDER_LINES).with_blockers(
        PARTS, parts.filter(should_delete)
    )
    blocker_counts = materialize(
        candidates.selectExpr("p_partkey", "blockers AS blocking_lines")
    )
    can_delete = blocker_counts.filter("blocking_lines > 0").isEmpty()
    if can_delete:
        with OutputFolder(spark, output_dir).publish_change(
            f"deleting {part_type} parts", input_dir
        ) as draft:
            draft.replace(PARTS.name, delete_where(parts, should_delete))
    return blocker_counts.withColumn("deleted", lit(can_delete))


@job
def delete_cascade_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    before: datetime = datetime(1997, 1, 1),
) -> DataFrame:
    """Delete old finished orders, cascading to their lines, and return removed and remaining line counts per order."""
    cascade = _build_deletion(spark, input_dir, WHOLESALE_ORDERS, ORDER_LINES)
    is_old_and_finished = (col("o_orderstatus") == "F") & (
        col("o_orderdate") < timestamp_ntz_or_now(before)
    )
    cascade.delete_where(WHOLESALE_ORDERS, is_old_and_finished)
    with OutputFolder(spark, output_dir).publish_change(
        f"deleting orders before {before}", input_dir
    ) as draft:
        _write_remaining(draft, cascade, WHOLESALE_ORDERS, ORDER_LINES)

    line_counts = (
        read_table(spark, input_dir, ORDER_LINES)
        .groupBy(col("l_orderkey").alias("o_orderkey"))
        .count()
    )
    return (
        cascade.marked(WHOLESALE_ORDERS)
        .join(line_counts, "o_orderkey", "left")
        .selectExpr(
            "o_orderkey",
            "effect IS NOT NULL AS deleted",
            "nvl2(effect, coalesce(count, 0), 0) AS lines_removed",
            "nvl2(effect, 0, coalesce(count, 0)) AS lines_left",
        )
    )


@job
def delete_set_null_customers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete customers with a negative balance, set their orders' foreign key to null, and return all orders."""
    cascade = _build_deletion(spark, input_dir, WHOLESALE_CUSTOMERS, WHOLESALE_ORDERS)
    cascade.delete_where(WHOLESALE_CUSTOMERS, col("c_acctbal") < 0)
    with OutputFolder(spark, output_dir).publish_change(
        "deleting overdrawn customers", input_dir
    ) as draft:
        _write_remaining(draft, cascade, WHOLESALE_CUSTOMERS, WHOLESALE_ORDERS)
    return cascade.marked(WHOLESALE_ORDERS).selectExpr(
        "o_orderkey", "o_custkey", "effect IS NOT NULL AS cleared"
    )


def _build_deletion(
    spark: SparkSession, input_dir: str, *tables: Table
) -> DeleteCascade:
    return DeleteCascade(
        {table: read_table(spark, input_dir, table) for table in tables}
    )


def _write_remaining(draft: Draft, cascade: DeleteCascade, *tables: Table) -> None:
    draft.write_all(replace={table.name: cascade.remaining(table) for table in tables})
