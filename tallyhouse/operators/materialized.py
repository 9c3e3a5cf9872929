"""Materialized views: persisted query results that change only when refreshed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnull, struct

from tallyhouse.functions.logic import first_matching_label
from tallyhouse.operators.constraints import find_key_violations, raise_on_violations
from tallyhouse.sources.keyed import TOMBSTONE_COLUMN, KeyedTable
from tallyhouse.sources.output import OutputFolder
from tallyhouse.sources.scratch import materialize


def diff_by_key(old_df: DataFrame, new_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per unique `key` that differs, with its `change` type and the `old` and `new` rows as structs."""

    def to_keyed_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            struct(*key).alias("_key"), struct(*new_df.columns).alias(name)
        )

    change_type = first_matching_label(
        [("added", isnull("old")), ("removed", isnull("new"))], "changed"
    )
    joined_df = to_keyed_struct(old_df, "old").join(
        to_keyed_struct(new_df, "new"), "_key", "full"
    )
    return joined_df.filter("NOT old <=> new").select(
        "_key.*", change_type.alias("change"), "old", "new"
    )


class MaterializedView:
    """A persisted query result with a unique `key`. Readers see the previous rows until a refresh completes."""

    def __init__(self, folder: OutputFolder, name: str, key: Sequence[str]) -> None:
        self.folder = folder
        self.table = KeyedTable(name, key)

    def declare(self, query: DataFrame) -> None:
        """Register the view, if it is new, without running its query. Reads fail until the first refresh."""
        with self.folder.publish() as draft:
            if self.table.name not in draft:
                draft.declare(self.table.name, query.schema)

    def create(self, query: DataFrame) -> None:
        """Persist the query result unless the view already exists."""
        if self.table.name not in self.folder.current():
            self.refresh(query)

    def read(self) -> DataFrame:
        return self.table.read(self.folder.current())

    def refresh(self, query: DataFrame) -> DataFrame:
        """Overwrite the view with the query result and return the rows read back from storage."""
        with self.folder.publish() as draft:
            self.table.replace(draft, query)
            self._require_unique(self.table.read(draft))
        return self.table.read(draft)

    def refresh_changed(self, query: DataFrame) -> DataFrame:
        """Write only the rows that differ between the query and the stored view, and return the `diff_by_key` result."""
        stored_df = self.read()
        new_df = materialize(query)
        self._require_unique(new_df)
        changes_df = materialize(diff_by_key(stored_df, new_df, self.table.key))
        if not changes_df.isEmpty():
            upserts_df = changes_df.select(
                coalesce("new", "old").alias("row"),
                isnull("new").alias(TOMBSTONE_COLUMN),
            )
            with self.folder.publish() as draft:
                self.table.upsert(draft, upserts_df.select("row.*", TOMBSTONE_COLUMN))
        return changes_df

    def _require_unique(self, df: DataFrame) -> None:
        duplicate_keys_df = find_key_violations(df, self.table.key).filter(
            "row_count > 1"
        )
        raise_on_violations(
            duplicate_keys_df, f"the key of {self.table.name} isn't unique"
        )
