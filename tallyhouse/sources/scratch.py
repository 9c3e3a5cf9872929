"""Intermediate tables materialized to shared storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import TallyhouseError
from tallyhouse.sources import files

_scratch_roots: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_table_folders: WeakKeyDictionary[DataFrame, files.TemporaryFolder] = (
    WeakKeyDictionary()
)
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise TallyhouseError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc not in _scratch_roots:
        _scratch_roots[sc] = files.TemporaryFolder(
            spark, get_checkpoint_dir(spark)
        ).path
    return _scope.get() or _scratch_roots[sc]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage, cleaned up when the enclosing `scratch_scope` or Spark itself exits."""
    return f"{_get_scratch_root(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so they don't accumulate in a long-running session."""
    folder = files.TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Compute `rows` once, truncate the lineage, and read the result back in `spark` or the original session.

    Unlike a checkpoint, a Parquet table gives downstream steps column pruning, filter pushdown and accurate size
    statistics, which Spark uses to choose broadcast joins. `compression` defaults to the session's codec.
    """
    spark = spark or rows.sparkSession
    return _stored(rows, spark, _get_scratch_root(spark), compression)


def materialize_step(
    step: Callable[..., DataFrame], rows: DataFrame, *args: object
) -> DataFrame:
    """Materialize `step(rows, *args)` and delete any intermediate tables that the step created."""
    spark = rows.sparkSession
    root = _get_scratch_root(spark)
    with scratch_scope(spark):
        return _stored(step(rows, *args), spark, root)


def _stored(
    rows: DataFrame, spark: SparkSession, root: str, compression: str | None = None
) -> DataFrame:
    folder = files.TemporaryFolder(spark, root, remove_on_exit=False)
    rows.write.parquet(f"{folder.path}/rows", compression=compression)
    table = spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    _table_folders[table] = folder
    return table


def union_materialized(*tables: DataFrame) -> DataFrame:
    """Union tables returned by `materialize` in a single scan. They must share the same schema."""
    paths = (f"{_table_folders[table].path}/rows" for table in tables)
    return tables[0].sparkSession.read.schema(tables[0].schema).parquet(*paths)


def release(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by `materialize`. Other DataFrames are ignored."""
    for table in tables:
        if folder := _table_folders.pop(table, None):
            folder.remove()


def replace_materialized(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize `rows`, which may depend on `table`, then release `table` so that a loop keeps only one copy."""
    new_table = materialize(rows)
    release(table)
    return new_table
