"""The bank's books: balances, ledger and audit log, updated atomically.

Transfers and payroll both record their outcomes as *entries*, one per request or item. Entries are assigned IDs
and written once, and the three tables are derived from the written rows, so they stay consistent even if tasks
are retried. All four tables are published in a single release of the output folder.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, to_date, when, zeroifnull

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.money import total
from tallyhouse.operators.constraints import raise_on_violations
from tallyhouse.operators.joins import semi_join
from tallyhouse.operators.running import get_max_serial_key, add_running_totals
from tallyhouse.plans.bank.tables import (
    ACCOUNTS,
    CUSTOMERS,
    EXCHANGE_RATES,
    LEDGER,
    LEDGER_WITH_DAY,
)
from tallyhouse.sources import files
from tallyhouse.sources.layout import arrange_for_partitioned_write
from tallyhouse.sources.output import Draft, OutputFolder, Release
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import (
    list_file_patterns,
    locate_table,
    read_table,
    get_table_path,
)

AUDIT_LOG = "audit_log"
# Each request is written several times during posting and the books are never truncated, so use a high-ratio codec.
COMPRESSION = "zstd"

# Release metadata keys: the last assigned IDs, and the input files already ingested into the ledger.
LAST_TRANSACTION_ID = "last_transaction_id"
LAST_LOG_ID = "last_log_id"
LEDGER_FILES = "ledger_files"

ENTRY_COLUMNS = (
    # The request and its outcome. Only `booked` entries affect balances.
    "seq",
    "position",
    "called_at",
    "changed_by",
    "ip",
    "outcome",
    "booked",
    # The debit and credit legs, each in its account's currency.
    "from_account_id",
    "debit",
    "to_account_id",
    "credit",
    # Remaining ledger columns.
    "amount",
    "currency",
    "exchange_rate",
    "amount_kzt",
    "type",
    "description",
    # Remaining audit log columns.
    "table_name",
    "action",
    "new_values",
)


class BankState:
    """The state that requests are evaluated against, read from an input folder or previously published books."""

    def __init__(self, spark: SparkSession, input_dir: str) -> None:
        self.spark = spark
        self.source = OutputFolder(spark, input_dir).current()

    @cached_property
    def customers(self) -> DataFrame:
        return read_table(self.spark, self.source, CUSTOMERS)

    @cached_property
    def quotes(self) -> DataFrame:
        return read_table(self.spark, self.source, EXCHANGE_RATES)

    @cached_property
    def accounts(self) -> DataFrame:
        return read_table(self.spark, self.source, ACCOUNTS)

    @property
    def ledger(self) -> DataFrame:
        return self._stored_ledger().select(*LEDGER.columns)

    def ledger_since(self, start_date: date) -> DataFrame:
        """Return transactions on or after `start_date`, pruning earlier partitions if the ledger has a `day` column."""
        stored_df = self._stored_ledger()
        if "day" in stored_df.columns:
            stored_df = stored_df.filter(isnull("day") | (col("day") >= start_date))
        return stored_df.filter(to_date("created_at") >= start_date).select(
            *LEDGER.columns
        )

    def limited_to(self, account_keys: DataFrame) -> BankState:
        """Return a copy filtered to the given accounts and their customers. A small key set shuffles neither table.

        `opened_at` and `closed_at` are dropped because they are not used to evaluate requests.
        """
        filtered_state = copy.copy(self)
        matched_accounts = semi_join(
            self.accounts, account_keys, account_keys.columns
        ).drop("opened_at", "closed_at")
        filtered_state.accounts = materialize(matched_accounts, compression=COMPRESSION)
        filtered_state.customers = semi_join(
            self.customers, filtered_state.accounts, "customer_id"
        )
        return filtered_state

    def _stored_ledger(self) -> DataFrame:
        location = locate_table(self.spark, self.source, LEDGER)
        return (
            location.read(LEDGER.name)
            if isinstance(location, Release)
            else read_table(self.spark, location, LEDGER_WITH_DAY)
        )


class Books(BankState):
    """The bank state including all entries posted to one output folder.

    The first run initializes the books from the input's balances and ledger, or resumes from the input if it holds
    previously published books; their files are referenced, not copied. Later runs read from the input only the data
    that postings don't modify, plus newly arrived ledger files.
    """

    def __init__(self, draft: Draft, input_dir: str) -> None:
        super().__init__(draft.folder.spark, input_dir)
        self.draft = draft
        self._postings: list[DataFrame] = []
        draft.compression = COMPRESSION
        resume_from_source = LEDGER.name not in draft and AUDIT_LOG in self.source
        if resume_from_source:
            draft.adopt(self.source, self.source.tables)
            draft.notes |= self.source.notes
        draft.derive_from(input_dir)
        self._take_in_ledger()
        # An accounts table just inherited from the input already has the posted balances, so it needs no join.
        if ACCOUNTS.name in draft and not (
            resume_from_source and ACCOUNTS.name in self.source
        ):
            posted_balances = draft.read(ACCOUNTS.name).selectExpr(
                "account_id", "struct(balance) AS posted"
            )
            self.accounts = (
                self.accounts.join(posted_balances, "account_id", "left")
                .withColumn("balance", expr("nvl2(posted, posted.balance, balance)"))
                .drop("posted")
            )
        self._written_accounts = self.accounts

    def post(
        self,
        decisions: DataFrame,
        enrich: Callable[[DataFrame], DataFrame],
        outcomes_table: str,
    ) -> None:
        """Append one entry per decision to `outcomes_table`. `accounts` and `ledger` reflect them immediately.

        IDs are assigned from `seq`, `position` and `booked`. `enrich` derives the remaining `ENTRY_COLUMNS`
        afterwards, so those columns are neither materialized nor shuffled in the intermediate steps.
        """
        draft, metadata = self.draft, self.draft.notes
        decisions, last_transaction_id = run_concurrently(
            self.spark,
            partial(materialize, decisions, compression=COMPRESSION),
            self._last_transaction_id,
        )
        entry_count, booked_count = decisions.selectExpr(
            "count(*)", "count_if(booked)"
        ).first()
        if outcomes_table in draft and not entry_count:
            return
        last_log_id = metadata.get(LAST_LOG_ID, 0)
        entries = enrich(assign_entry_ids(decisions, last_transaction_id, last_log_id))
        self._postings.append(
            draft.append(
                outcomes_table,
                entries.select(*ENTRY_COLUMNS, "transaction_id", "log_id"),
            )
        )
        metadata |= {
            LAST_TRANSACTION_ID: last_transaction_id + booked_count,
            LAST_LOG_ID: last_log_id + entry_count,
        }
        account_movements = add_account_movements(
            self._written_accounts, reduce(DataFrame.union, self._postings)
        )
        self.accounts = account_movements.withColumn(
            "balance", col("closing_balance")
        ).select(*ACCOUNTS.columns)

    def write(self) -> None:
        """Flush all pending postings to the balances, ledger and audit log, with one write per table."""
        if not self._postings:
            return
        entries, self._postings = reduce(DataFrame.union, self._postings), []
        self._written_accounts, _, _ = run_concurrently(
            self.spark,
            partial(self.draft.replace, ACCOUNTS.name, self.accounts),
            partial(
                self.draft.append,
                LEDGER.name,
                _add_day_column(build_ledger_rows(entries)),
                ["day"],
            ),
            partial(self.draft.append, AUDIT_LOG, build_audit_rows(entries)),
        )
        self.accounts = self._written_accounts

    def store_ledger_by_day(self) -> None:
        """Rewrite the ledger partitioned by day if it references unpartitioned input files, to enable pruning."""
        if not all("/day=" in path for path in self.draft.tables[LEDGER.name].linked):
            partitioned_df = arrange_for_partitioned_write(
                _add_day_column(self.ledger), "day", "created_at", "transaction_id"
            )
            self.draft.replace(LEDGER.name, partitioned_df, ["day"])

    def _stored_ledger(self) -> DataFrame:
        pending_dfs = (
            _add_day_column(build_ledger_rows(entries)) for entries in self._postings
        )
        return reduce(DataFrame.unionByName, pending_dfs, self.draft.read(LEDGER.name))

    def _last_transaction_id(self) -> int:
        """Return the highest transaction ID, scanning the large ledger only if the ID isn't in the metadata yet."""
        if LAST_TRANSACTION_ID in self.draft.notes:
            return self.draft.notes[LAST_TRANSACTION_ID]
        return get_max_serial_key(
            self.draft.read_if_present(LEDGER.name), "transaction_id"
        )

    def _take_in_ledger(self) -> None:
        draft = self.draft
        location = locate_table(self.spark, self.source, LEDGER)
        if isinstance(location, Release):
            if LEDGER.name not in draft:
                draft.replace(
                    LEDGER.name, _add_day_column(location.read(LEDGER.name)), ["day"]
                )
            return
        path = get_table_path(location, LEDGER)
        input_files = (
            list_file_patterns(read_table(self.spark, location, LEDGER))
            if files.exists(self.spark, path)
            else []
        )
        ingested_files = draft.notes.get(LEDGER_FILES, [])
        new_files = sorted({*input_files} - {*ingested_files})
        if new_files and LEDGER.name not in draft:
            draft.link(LEDGER.name, path, new_files, LEDGER_WITH_DAY.schema, ["day"])
        elif new_files:
            late_transactions = self.spark.read.schema(LEDGER.schema).parquet(
                *new_files
            )
            duplicate_ids = semi_join(
                self.ledger, late_transactions, "transaction_id"
            ).select("transaction_id")
            raise_on_violations(
                duplicate_ids,
                "new files of the input's ledger hold ids that the books have already",
            )
            draft.notes[LAST_TRANSACTION_ID] = max(
                self._last_transaction_id(),
                get_max_serial_key(late_transactions, "transaction_id"),
            )
            draft.append(LEDGER.name, _add_day_column(late_transactions))
        draft.notes[LEDGER_FILES] = [*ingested_files, *new_files]


@contextmanager
def open_books(
    spark: SparkSession, input_dir: str, output_dir: str | None
) -> Iterator[Books]:
    """Yield the books and publish all postings atomically on exit. Nothing is published if the block raises."""
    with OutputFolder(spark, output_dir).publish() as draft:
        books = Books(draft, input_dir)
        yield books
        books.write()


def _add_day_column(ledger: DataFrame) -> DataFrame:
    return ledger.select(*LEDGER.columns, to_date("created_at").alias("day"))


def assign_entry_ids(
    entries: DataFrame, last_transaction_id: int, last_log_id: int
) -> DataFrame:
    """Assign consecutive IDs in request order: a `log_id` to every entry and a `transaction_id` to booked ones."""
    id_increments = {"transaction_id": col("booked").cast("int"), "log_id": lit(1)}
    return add_running_totals(
        entries, [], ["seq", "position"], id_increments
    ).withColumns(
        {
            "transaction_id": when(
                col("booked"), col("transaction_id") + last_transaction_id
            ),
            "log_id": col("log_id") + last_log_id,
        }
    )


def aggregate_account_movements(entries: DataFrame) -> DataFrame:
    """Sum booked entries into `debits` and `credits` per account. A side with no entries is null."""
    legs = entries.filter("booked").selectExpr(
        "stack(2, from_account_id, debit, NULL, to_account_id, NULL, credit) AS (account_id, debit, credit)"
    )
    return legs.groupBy("account_id").agg(
        total("debit").alias("debits"), total("credit").alias("credits")
    )


def add_account_movements(accounts: DataFrame, entries: DataFrame) -> DataFrame:
    """Add `debits`, `credits` and `closing_balance` to every account. A null balance stays null."""
    return (
        accounts.join(aggregate_account_movements(entries), "account_id", "left")
        .withColumns({side: zeroifnull(side) for side in ("debits", "credits")})
        .withColumn("closing_balance", expr("balance - debits + credits"))
    )


def build_ledger_rows(entries: DataFrame) -> DataFrame:
    """Build a ledger row for each booked entry, including its request's `seq`. IDs must already be assigned."""
    booked_entries = entries.filter("booked").withColumns(
        {
            "status": lit("completed"),
            "created_at": col("called_at"),
            "completed_at": col("called_at"),
        }
    )
    return booked_entries.select(
        "transaction_id", "seq", *LEDGER.without_serial().columns
    )


def build_audit_rows(entries: DataFrame) -> DataFrame:
    """Build an audit row for each entry from its assigned IDs. `record_id` is set only for the `transactions` table."""
    return entries.selectExpr(
        "log_id",
        "table_name",
        "seq",
        "position",
        "action",
        "IF(table_name = 'transactions', transaction_id, NULL) AS record_id",
        *("new_values", "changed_by", "ip AS ip_address", "called_at AS changed_at"),
    )
