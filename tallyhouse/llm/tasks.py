"""Running NumPy code over the documents of a partition, a bounded run of whole texts at a time."""

from __future__ import annotations

import ctypes
import gc
import io
import platform
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from importlib import import_module
from pathlib import Path
from typing import NamedTuple, TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import tallyhouse
from tallyhouse.llm.arrays import hash_slices
from tallyhouse.sources import files
from tallyhouse.sources.scratch import get_checkpoint_dir

CHUNK_BYTES = 1 << 19

# M_TRIM_THRESHOLD and M_MMAP_THRESHOLD of mallopt(3).
_MALLOC_OPTIONS = {-1: 256 << 20, -3: 32 << 20}

Batches = Iterable[pa.RecordBatch]
Built = TypeVar("Built")

_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_worker_cache: dict[str, object] = {}


class Texts(NamedTuple):
    """Byte strings laid end to end: text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """A view of an Arrow column of strings or binaries without nulls."""
        wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(
            column.type
        )
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[
            column.offset :
        ][: len(column) + 1]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds.astype(np.int64) - bounds[0],
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.bounds) - 1, buffers
        ).cast(pa.binary())

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every run without ASCII white space, and the bounds of each text among those runs."""
        solid = np.zeros(len(self.data) + 2, bool)
        solid[1:-1] = (self.data != 0x20) & (self.data - np.uint8(0x09) > 4)
        edge = solid[1:] != solid[:-1]
        edge[self.bounds] = True
        starts = np.flatnonzero(edge & solid[1:])
        return (
            starts,
            np.flatnonzero(edge & solid[:-1]),
            np.searchsorted(starts, self.bounds),
        )

    def word_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every word with A-Z in lower case, and the bounds of each text among the words."""
        starts, ends, bounds = self.words()
        is_capital = self.data - np.uint8(ord("A")) < 26
        return hash_slices(self.data + is_capital * np.uint8(32), starts, ends), bounds


def iter_text_chunks(
    batches: Batches, column: str = "text", chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that `column` holds at most `chunk_bytes` in each. A longer value comes whole, and alone."""
    for batch in filter(len, batches):
        bounds = Texts.of(batch[column]).bounds
        first = 0
        while first < len(batch):
            after = max(
                first + 1,
                np.searchsorted(bounds, bounds[first] + chunk_bytes, "right") - 1,
            )
            yield batch.slice(first, after - first)
            first = after


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """`mapInArrow` for a function of this package, which need not be installed on the executors."""
    ship_package(rows.sparkSession)

    def in_worker(batches: Batches) -> Batches:
        tune_worker()
        return function(batches)

    in_worker.__name__ = getattr(function, "func", function).__name__
    return rows.mapInArrow(in_worker, schema)


@cache
def tune_worker() -> None:
    """Spare a Python worker two costs that can be as large as its arithmetic.

    Spark collects garbage after every task, which needn't look through the imported libraries each time. And the
    C library should keep freed arrays for the next ones, rather than fault in fresh memory for each.
    """
    # Arrow would load pandas only on first use.
    import_module("pandas")
    gc.freeze()
    if platform.libc_ver()[0] == "glibc":
        for option, value in _MALLOC_OPTIONS.items():
            ctypes.CDLL(None).mallopt(option, value)


def ship_package(spark: SparkSession) -> None:
    """Send the library's source to the executors, once for each Spark context."""
    if spark.sparkContext in _contexts_with_package:
        return
    package = Path(tallyhouse.__file__).parent
    packed = io.BytesIO()
    with zipfile.ZipFile(
        packed, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in package.rglob("*.py"):
            archive.write(source, source.relative_to(package.parent))
    folder = files.TemporaryFolder(spark, get_checkpoint_dir(spark)).path
    path = f"{folder}/{folder.rpartition('/')[2]}.zip"
    files.create(spark, path, packed.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


def get_or_create_in_worker(key: str, build: Callable[[], Built]) -> Built:
    """An object that outlives the task in its Python worker, until one with another key is asked for."""
    if key not in _worker_cache:
        _worker_cache.clear()
        _worker_cache[key] = build()
    return _worker_cache[key]
