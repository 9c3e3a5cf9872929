"""Role memberships from a stream of grants and revokes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import job
from tallyhouse.plans.access.roles import get_latest_memberships
from tallyhouse.plans.access.tables import ACCESS_LOG
from tallyhouse.sources.keyed import TOMBSTONE_COLUMN, KeyedTable
from tallyhouse.sources.output import OutputFolder
from tallyhouse.sources.tables import stream_table
from tallyhouse.streaming.runner import Pace, publish_batches

MEMBERSHIPS = KeyedTable("role_memberships", ["role_name", "granted_role"])


@job
def stream_role_memberships(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the table of direct role memberships, handling out-of-order statements.

    The streaming state retains the latest statement for each role pair, even after a revoke deletes its row, so
    a late-arriving grant cannot restore the membership.
    """
    folder = OutputFolder(spark, output_dir)
    changes = get_latest_memberships(
        stream_table(spark, input_dir, ACCESS_LOG, pace.files_per_batch)
    ).selectExpr(
        *MEMBERSHIPS.key,
        "last_seq AS granted_seq",
        f"NOT is_member AS {TOMBSTONE_COLUMN}",
    )
    publish_batches(
        changes,
        folder,
        MEMBERSHIPS.name,
        pace,
        lambda batch_df, draft: MEMBERSHIPS.upsert(draft, batch_df),
    )
    return MEMBERSHIPS.read(folder.current())
