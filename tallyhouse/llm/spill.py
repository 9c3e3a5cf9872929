"""Arrays, buffers and a priority queue that spill to the executor's local disk when they exceed a task's memory budget.

Spill files are anonymous, so they are cleaned up however the task ends, and nothing outside the task depends on them.
"""

from __future__ import annotations

import os
import tempfile
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

from tallyhouse.llm.arrays import runs

_FAN_OUT_BITS = 9


@dataclass(frozen=True)
class MemoryBudget:
    """Per-task limits: each structure holds up to `memory_rows` in memory, processed `block_rows` at a time."""

    memory_rows: int = 1 << 20
    block_rows: int = 1 << 16

    def file(self) -> BinaryIO:
        """Open a temporary file, in one of Spark's local spill directories when running in a task."""
        local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
        return tempfile.TemporaryFile(
            dir=local_dirs[os.getpid() % len(local_dirs)] or None
        )

    def array(self, length: int, dtype: np.dtype | type) -> np.ndarray:
        """Allocate a zero-filled array, backed by a memory-mapped file if it exceeds the budget."""
        if length * np.dtype(dtype).itemsize <= 16 * self.memory_rows:
            return np.zeros(length, dtype)
        with self.file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def steps(self, length: int) -> Iterator[slice]:
        return (
            slice(start, min(start + self.block_rows, length))
            for start in range(0, length, self.block_rows)
        )


class _BlockStore:
    """Block storage for one buffer or queue. Blocks that don't fit in the memory budget spill to a file."""

    def __init__(self, space: MemoryBudget) -> None:
        self._space = space
        self._rows_held = 0
        self._file: BinaryIO | None = None

    def put(self, block: np.ndarray) -> np.ndarray | tuple:
        if self._rows_held + block.shape[-1] <= self._space.memory_rows:
            self._rows_held += block.shape[-1]
            return block.copy()
        self._file = self._file or self._space.file()
        offset = self._file.seek(0, os.SEEK_END)
        return offset, self._file.write(block.tobytes()), block.dtype, block.shape

    def take(self, handle: np.ndarray | tuple) -> np.ndarray:
        if isinstance(handle, np.ndarray):
            self._rows_held -= handle.shape[-1]
            return handle
        offset, size, dtype, shape = handle
        self._file.seek(offset)
        return np.frombuffer(bytearray(self._file.read(size)), dtype).reshape(shape)

    def __del__(self) -> None:
        if self._file:
            self._file.close()


class SpillableBuffer:
    """A sequence of blocks that is consumed once, from either end. A block's last axis indexes its rows."""

    def __init__(self, space: MemoryBudget, store: _BlockStore | None = None) -> None:
        self.rows = 0
        self._block_rows = space.block_rows
        self._store = store or _BlockStore(space)
        self._tickets: deque = deque()

    def push(self, block: np.ndarray) -> None:
        self.rows += block.shape[-1]
        self._tickets.append(self._store.put(block))

    def put_back(self, block: np.ndarray) -> None:
        self.rows += block.shape[-1]
        self._tickets.appendleft(self._store.put(block))

    def pop(self, backwards: bool = False) -> np.ndarray:
        """Remove and concatenate the next blocks until they total at least `block_rows` rows or the buffer is empty."""
        parts = []
        target_rows = max(self.rows - self._block_rows, 0)
        while self.rows > target_rows:
            block = self._store.take(
                self._tickets.pop() if backwards else self._tickets.popleft()
            )
            parts.append(block[..., ::-1] if backwards else block)
            self.rows -= block.shape[-1]
        return parts[0] if len(parts) == 1 else np.concatenate(parts, axis=-1)

    def drain(self, backwards: bool = False) -> Iterator[np.ndarray]:
        while self.rows:
            yield self.pop(backwards)


class PriorityQueue:
    """A radix priority queue of tuples with integer keys below `key_count`. Equal keys are popped in FIFO order.

    A block is a matrix with one column per tuple and the keys in its first row. The key range is partitioned into
    buckets, each a `SpillableBuffer`. If the first bucket spans several keys and is too large to sort, it is
    converted to a nested queue.
    """

    def __init__(
        self, space: MemoryBudget, key_count: int, store: _BlockStore | None = None
    ) -> None:
        self.rows = 0
        self._space = space
        self._store = store or _BlockStore(space)
        self._shift = max((key_count - 1).bit_length() - _FAN_OUT_BITS, 0)
        self._buckets: dict[int, SpillableBuffer | PriorityQueue] = {}

    def push(self, block: np.ndarray) -> None:
        """Add a block, which must be sorted by key."""
        self.rows += block.shape[1]
        for bucket, part in self._by_bucket(block):
            bucket.push(part)

    def put_back(self, block: np.ndarray) -> None:
        """Return the trailing tuples of the last popped block to the front of the queue."""
        self.rows += block.shape[1]
        for bucket, part in self._by_bucket(block):
            bucket.put_back(part)

    def pop(self) -> np.ndarray:
        """Remove and return a block of the smallest tuples, sorted by key."""
        index = min(self._buckets)
        bucket = self._buckets[index]
        if (
            self._shift
            and isinstance(bucket, SpillableBuffer)
            and bucket.rows > self._space.block_rows
        ):
            self._buckets[index] = PriorityQueue(
                self._space, 1 << self._shift, self._store
            )
            for block in bucket.drain():
                self._buckets[index].push(sort_block_by_key(block))
            bucket = self._buckets[index]

        block = bucket.pop()
        self.rows -= block.shape[1]
        if not bucket.rows:
            del self._buckets[index]
        return (
            sort_block_by_key(block)
            if self._shift and isinstance(bucket, SpillableBuffer)
            else block
        )

    def _by_bucket(
        self, block: np.ndarray
    ) -> Iterator[tuple[SpillableBuffer | PriorityQueue, np.ndarray]]:
        indices = block[0] >> self._shift
        starts, counts = runs(indices)
        for index, start, count in zip(
            indices[starts].tolist(), starts.tolist(), counts.tolist(), strict=True
        ):
            if index not in self._buckets:
                self._buckets[index] = SpillableBuffer(self._space, self._store)
            yield self._buckets[index], block[:, start : start + count]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return stable sort indices, downcasting keys to 16 bits when they fit to use NumPy's much faster radix sort."""
    return np.argsort(
        keys.astype(np.uint16) if keys.max(initial=0) < 1 << 16 else keys, kind="stable"
    )


def sort_block_by_key(block: np.ndarray) -> np.ndarray:
    return block.take(stable_argsort(block[0]), axis=1)
