"""Merge-on-read tables that support upserts by key without a full rewrite for every change."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

from tallyhouse.sources.output import Draft, Release

TOMBSTONE_COLUMN = "_deleted"
_RELEASE_COLUMN = "_release"


@dataclass(frozen=True)
class KeyedTable:
    """A table stored as a snapshot plus deltas, where reads return the latest row for each key.

    An upsert writes only a delta. After `max_parts` upserts, the deltas are compacted into a new snapshot, so a
    key never has more than `max_parts` stored rows. Key columns may be null.
    """

    name: str
    key: Sequence[str]
    max_parts: int = 16

    def read(self, release: Release, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows as of a release, optionally semi-joined to `among` on a subset of the key columns."""
        stored_df = release.read(self.name)
        if among is not None:
            stored_df = stored_df.join(
                among.distinct(), among.columns, "left_semi"
            ).select(*stored_df.columns)
        if len(release.tables[self.name].parts) == 1:
            return stored_df.drop(_RELEASE_COLUMN, TOMBSTONE_COLUMN)
        key = struct(*self.key)
        latest_changes = (
            stored_df.filter(col(_RELEASE_COLUMN) > 0)
            .groupBy(key.alias("changed_key"))
            .agg(max_by(struct(*stored_df.columns), _RELEASE_COLUMN).alias("newest"))
        )
        unchanged_df = stored_df.filter(col(_RELEASE_COLUMN) == 0).join(
            latest_changes, key == col("changed_key"), "left_anti"
        )
        upserted_df = latest_changes.select("newest.*").filter(~col(TOMBSTONE_COLUMN))
        return unchanged_df.unionByName(upserted_df).drop(
            _RELEASE_COLUMN, TOMBSTONE_COLUMN
        )

    def replace(self, draft: Draft, df: DataFrame) -> None:
        """Overwrite the table with `df` as its new snapshot."""
        draft.replace(
            self.name,
            df.withColumns({_RELEASE_COLUMN: lit(0), TOMBSTONE_COLUMN: lit(False)}),
        )

    def upsert(self, draft: Draft, changes: DataFrame) -> None:
        """Upsert `changes`, deleting the keys whose `TOMBSTONE_COLUMN` is true.

        Pass one row per key, and call this at most once per release.
        """
        if TOMBSTONE_COLUMN not in changes.columns:
            changes = changes.withColumn(TOMBSTONE_COLUMN, lit(False))
        if self.name not in draft:
            self.replace(
                draft, changes.filter(~col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
            )
            return
        draft.append(self.name, changes.withColumn(_RELEASE_COLUMN, lit(draft.number)))
        if len(draft.tables[self.name].parts) > self.max_parts:
            self.replace(draft, self.read(draft))
