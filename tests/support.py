"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.operators.staging import STAGED_CHANGES
from tallyhouse.schema import Table
from tallyhouse.sources import scratch
from tallyhouse.sources.output import Draft


class InputFolder:
    """An input directory populated by a test. Each `add` writes a new Parquet file with a later modification time."""

    def __init__(self, root: Path) -> None:
        self.path = str(root)
        self._files = 0
        self._last_seq = 0

    def add(self, table: Table, rows: Iterable[Mapping] = ()) -> None:
        """Write the rows to a new Parquet file for the table.

        Omitted columns are null. Decimals may be given as numbers or strings, dates and timestamps as ISO strings.
        """
        schema = to_arrow_schema(table.schema)
        typed_rows = [
            {
                name: _coerce_to_arrow_type(value, schema.field(name).type)
                for name, value in row.items()
            }
            for row in rows
        ]
        self._files += 1
        file = Path(
            self.path, f"{table.name}.parquet", f"part-{self._files:04d}.parquet"
        )
        file.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.Table.from_pylist(typed_rows, schema), file)
        os.utime(file, (1_700_000_000 + self._files,) * 2)

    def add_values(self, table: Table, columns: str, *rows: tuple) -> None:
        self.add(table, [dict(zip(columns.split(), row, strict=True)) for row in rows])

    def stage(
        self, target: str, *payloads: Mapping | str | None, op: str = "insert"
    ) -> list[dict]:
        """Stage one statement, continuing `seq` from the last staged row. String payloads are written verbatim."""
        first_seq = self._last_seq + 1
        self._last_seq += len(payloads)
        statement = {
            "statement_id": first_seq,
            "issued_at": "2025-01-01",
            "op": op,
            "target": target,
        }
        rows = [
            {**statement, "seq": seq, "payload": _serialize_payload(payload)}
            for seq, payload in enumerate(payloads, first_seq)
        ]
        self.add(STAGED_CHANGES, rows)
        return rows


def _coerce_to_arrow_type(value, arrow_type: pa.DataType):
    if value is not None and pa.types.is_decimal(arrow_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_temporal(arrow_type):
        return datetime.fromisoformat(value)
    return value


def _serialize_payload(payload: Mapping | str | None) -> str | None:
    if not isinstance(payload, Mapping):
        return payload
    return json.dumps(
        {name: None if value is None else str(value) for name, value in payload.items()}
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_multiset(data: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return the rows as a multiset for order-insensitive comparison. Doubles are rounded to 12 significant digits."""
    rows = collect_tuples(data, *columns) if isinstance(data, DataFrame) else data
    return Counter(
        tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def collect_dict(df: DataFrame, key: str, value: str) -> dict:
    pairs = collect_tuples(df, key, value)
    assert len(dict(pairs)) == len(pairs), f"{key} repeats"
    return dict(pairs)


def collect_in_seq_order(df: DataFrame, column: str = "outcome") -> list:
    return [value for _, value in sorted(collect_dict(df, "seq", column).items())]


def run_sql(sql: str, input_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in an input directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. Once the DataFrame has been collected, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def stopped_after_writing(table: str) -> Iterator[None]:
    """Inject a failure right after the given table's files are written, and assert that the block raises it."""
    original_write = Draft._write

    def write_then_fail(draft, name, *args):
        result = original_write(draft, name, *args)
        if name == table:
            raise RuntimeError("stopped by the test")
        return result

    with mock.patch.object(Draft, "_write", write_then_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def live_scratch_tables() -> Iterator[list[int]]:
    """Yield a list that records, after each scratch table write, how many of the block's scratch tables are on disk."""
    original_store = scratch._stored
    table_dirs = []
    counts = []

    def store_and_count(*args):
        table = original_store(*args)
        table_dirs.append(Path(urlparse(scratch._table_folders[table].path).path))
        counts.append(sum(table_dir.exists() for table_dir in table_dirs))
        return table

    with mock.patch.object(scratch, "_stored", store_and_count):
        yield counts


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Yield a Counter of the block's stage metrics, populated when the block exits.

    The keys are `read` (input records), `shuffled` (shuffle write records) and `shuffled_bytes` (shuffle write bytes).
    """
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    first_stage_id = context.dagScheduler().nextStageId()
    metrics = Counter()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    empty_list = jvm.java.util.ArrayList()
    no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
    stages_newest_first = (
        context.statusStore()
        .stageList(empty_list, False, False, no_quantiles, empty_list)
        .iterator()
    )
    while (
        stages_newest_first.hasNext()
        and (stage := stages_newest_first.next()).stageId() >= first_stage_id
    ):
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())
        metrics.update(shuffled_bytes=stage.shuffleWriteBytes())
