"""Helpers for running a streaming query and publishing its results to an output folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.sources.output import Draft, OutputFolder
from tallyhouse.sources.scratch import materialize, scratch_scope

MERGE_EVERY = 32


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a stream. By default, it processes all available files in one micro-batch and stops.

    Set `every` to an interval such as `"1 minute"` to poll for new files until the query is stopped.
    """

    files_per_batch: int | None = None
    every: str | None = None


def run_stream(
    writer: DataStreamWriter, folder: OutputFolder, name: str, pace: Pace
) -> None:
    """Run a streaming query with the given trigger, checkpointing under `name` in the output folder."""
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", f"{folder.path}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def publish_batches(
    stream_df: DataFrame,
    folder: OutputFolder,
    name: str,
    pace: Pace,
    process_batch: Callable[[DataFrame, Draft], None],
    appends_to: Sequence[str] = (),
) -> None:
    """Call `process_batch` on each micro-batch of new or updated rows and publish its writes as one release.

    Spark can replay the last micro-batch after a restart, so `process_batch` must be idempotent: it either upserts
    final values by key, or skips rows that already have an outcome (see `operators.reruns`). The tables in
    `appends_to` are compacted periodically, so their subfolder count grows logarithmically with the batch count.
    """

    def publish_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(folder.spark), folder.publish() as draft:
            # Read the batch back in the caller's session, because AQE is disabled in a stateful stream's session.
            process_batch(materialize(batch_df, folder.spark), draft)
            for table in appends_to:
                draft.merge_recent(table, _count_releases_to_merge(draft.number))

    run_stream(
        stream_df.writeStream.outputMode("update").foreachBatch(publish_batch),
        folder,
        name,
        pace,
    )


def _count_releases_to_merge(number: int) -> int:
    """Return the highest power of `MERGE_EVERY` that divides the release number."""
    release_count = 1
    while number % (release_count * MERGE_EVERY) == 0:
        release_count *= MERGE_EVERY
    return release_count
