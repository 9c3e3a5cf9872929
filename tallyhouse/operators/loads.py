"""Load staged inserts into a single table or into multiple tables related by foreign keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.inserts import (
    ACCEPTED,
    get_accepted_rows,
    judge_inserts,
    get_rejected_rows,
)
from tallyhouse.operators.staging import get_quarantine_table_name, parse_staged_changes
from tallyhouse.schema import Table
from tallyhouse.sources.output import Draft


def load_table(draft: Draft, changes: DataFrame, table: Table) -> None:
    """Overwrite a table with its accepted staged inserts, including `seq`, and quarantine the rejected rows."""
    validated = judge_inserts(parse_staged_changes(changes, table), table)
    draft.write_all(
        replace={
            table.name: get_accepted_rows(validated, table),
            get_quarantine_table_name(table.name): get_rejected_rows(validated),
        }
    )


class StagedLoad:
    """Validates staged inserts for related tables in dependency order, parents first.

    `stored` maps table names to their existing rows, which take precedence in every key conflict. A child row requires
    a stored or accepted parent, regardless of which was staged first. Independent tables are validated concurrently.
    """

    def __init__(
        self,
        changes: DataFrame,
        tables: Sequence[Table],
        stored: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self._stored = stored or {}
        self.judged: dict[Table, DataFrame] = {}
        self.accepted: dict[Table, DataFrame] = {}
        tables_by_name = {table.name: table for table in tables}
        sorter = TopologicalSorter(
            {
                table: [tables_by_name[key.parent] for key in table.foreign_keys]
                for table in tables
            }
        )
        sorter.prepare()
        while ready := sorter.get_ready():
            parents = {table.name: self._all_rows(table) for table in self.accepted}
            run_concurrently(
                changes.sparkSession,
                *(partial(self._judge, changes, table, parents) for table in ready),
            )
            sorter.done(*ready)

    def outcomes(self) -> DataFrame:
        """Return one row per insert with its `target` and `outcome`, plus `row_key` if accepted or `payload` if not.

        `row_key` is the submitted value of the first primary key column.
        """
        return reduce(
            DataFrame.union,
            (_select_outcomes(table, df) for table, df in self.judged.items()),
        )

    def _all_rows(self, table: Table) -> DataFrame:
        stored = self._stored.get(table.name)
        return (
            self.accepted[table]
            if stored is None
            else stored.unionByName(self.accepted[table])
        )

    def _judge(
        self, changes: DataFrame, table: Table, parents: Mapping[str, DataFrame]
    ) -> None:
        stored = self._stored.get(table.name)
        self.judged[table] = judge_inserts(
            parse_staged_changes(changes, table), table, stored, parents
        )
        self.accepted[table] = get_accepted_rows(
            self.judged[table], table, stored
        ).drop("seq")


def _select_outcomes(table: Table, validated: DataFrame) -> DataFrame:
    is_accepted = col("outcome") == ACCEPTED
    primary_key = table.without_serial().primary_key
    return validated.select(
        "seq",
        "statement_id",
        "op",
        "target",
        "outcome",
        when(
            is_accepted, col(primary_key[0]) if primary_key else lit(None).cast("long")
        ).alias("row_key"),
        when(~is_accepted, col("payload")).alias("payload"),
    )
