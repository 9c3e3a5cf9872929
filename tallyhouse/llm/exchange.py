"""Shuffle small NumPy records in compressed blocks.

One Spark row per token would add overhead many times the size of the token. Instead, each task sorts its records by
destination shard and emits one row per shard, and Spark's built-in shuffle moves those rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.llm.arrays import runs
from tallyhouse.llm.tasks import Batches, map_batches

BLOCK_SCHEMA = "address int, kind int, records int, width int, planes binary"
RECORDS_PER_BATCH = 1 << 19

# The records of one shard as (kind, array) pairs, sorted by kind. Each array has a bounded length.
RecordBatches = Iterator[tuple[int, np.ndarray]]


def make_record_dtype(**fields: str | tuple) -> np.dtype:
    """Build a structured dtype for shuffled records. The first field is the destination `shard`."""
    return np.dtype([("shard", "<u4"), *fields.items()])


def make_records(
    kind: np.dtype, shard: np.ndarray, **fields: np.ndarray | int
) -> np.ndarray:
    records = np.zeros(len(shard), kind)
    for name, values in {"shard": shard, **fields}.items():
        records[name] = values
    return records


def concat_records(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate arrays in row-major order. Copying records as raw bytes is much faster than field by field."""
    result = np.empty((sum(map(len, arrays)), *arrays[0].shape[1:]), arrays[0].dtype)
    raw_dtype = (
        np.dtype((np.void, result.itemsize)) if result.dtype.names else result.dtype
    )
    np.concatenate(
        [array.view(raw_dtype) for array in arrays], out=result.view(raw_dtype)
    )
    return result


def coalesce_arrays(
    arrays: Iterable[np.ndarray], min_rows: int = RECORDS_PER_BATCH
) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays, without splitting any, until each batch reaches `min_rows` or the input ends."""
    pending, num_rows = [], 0
    for array in arrays:
        pending.append(array)
        num_rows += len(array)
        if num_rows >= min_rows:
            batch = concat_records(pending)
            pending = []
            num_rows = 0
            yield batch
    if num_rows:
        yield concat_records(pending)


def group_by_kind(batches: RecordBatches) -> Iterator[tuple[int, Iterable[np.ndarray]]]:
    for kind, group in groupby(batches, lambda batch: batch[0]):
        yield kind, (records for _, records in group)


def compute_shard_count(
    spark: SparkSession, total_size: int, max_shard_size: int
) -> int:
    """Return enough shards to average at most `max_shard_size` each, with at least one per shuffle partition."""
    return max(
        -(-total_size // max_shard_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


@dataclass(frozen=True)
class ShuffleExchange:
    """Routes records to shards 0 through `shards - 1`.

    To keep blocks large at any scale, each task sends to at most `fan_out` addresses. If there are more shards than
    that, records are first routed to a group of shards and redistributed from there, over as many hops as needed.
    Records that a task sends to one shard in a single call arrive contiguously and in their original order.
    """

    shards: int
    fan_out: int = 1 << 10
    shards_per_task: int = 64

    def scatter(self, records: np.ndarray, kind: int = 0) -> pa.RecordBatch:
        """Encode records as `BLOCK_SCHEMA` rows. Must be called inside a Spark task."""
        record_bytes = (
            np.ascontiguousarray(records)
            .view(np.uint8)
            .reshape(len(records), records.itemsize)
        )
        return self._blocks(
            record_bytes, kind, self._spans()[0], TaskContext.get().partitionId()
        )

    def gather(
        self,
        blocks_df: DataFrame,
        dtypes: Mapping[int, np.dtype],
        func: Callable[[int, RecordBatches], Batches],
        schema: str,
    ) -> DataFrame:
        """Call `func(shard, batches)` once per non-empty shard. `dtypes` maps each record kind to its dtype."""

        def process_shard(shard: int, raw_batches: RecordBatches) -> Batches:
            return func(
                shard,
                (
                    (kind, record_bytes.view(dtypes[kind]).ravel())
                    for kind, record_bytes in raw_batches
                ),
            )

        for group_size in self._spans()[1:]:
            blocks_df = self._by_address(
                blocks_df, partial(self._pass_on, group_size), BLOCK_SCHEMA
            )
        return self._by_address(blocks_df, process_shard, schema)

    def _spans(self) -> list[int]:
        """Return the number of consecutive shards grouped together at each hop."""
        group_sizes = [1]
        while group_sizes[0] * self.fan_out < self.shards:
            group_sizes.insert(0, group_sizes[0] * self.fan_out)
        return group_sizes

    def _blocks(
        self, record_bytes: np.ndarray, kind: int, group_size: int, sender_id: int
    ) -> pa.RecordBatch:
        group_ids = record_bytes[:, :4].view("<u4").ravel() // np.uint32(group_size)
        sort_indices = np.argsort(
            (group_ids % np.uint32(self.fan_out)).astype(np.uint16), kind="stable"
        )
        starts, counts = runs(group_ids[sort_indices])
        # Transpose into byte planes (byte n of every record), which compress far better than whole records.
        planes = [
            pa.compress(
                record_bytes.take(
                    sort_indices[start : start + count], axis=0
                ).T.ravel(),
                "zstd",
                asbytes=True,
            )
            for start, count in zip(starts.tolist(), counts.tolist(), strict=True)
        ]
        addresses = (
            group_ids[sort_indices[starts]] * group_size + sender_id % group_size
        )
        header_columns = np.array(
            np.broadcast_arrays(addresses, kind, counts, record_bytes.shape[1]),
            np.int32,
        )
        column_names = ["address", "kind", "records", "width", "planes"]
        return pa.record_batch(
            [*header_columns, pa.array(planes, pa.binary())], column_names
        )

    def _pass_on(
        self, group_size: int, address: int, raw_batches: RecordBatches
    ) -> Batches:
        return (
            self._blocks(record_bytes, kind, group_size, address)
            for kind, record_bytes in raw_batches
        )

    def _by_address(
        self,
        blocks_df: DataFrame,
        func: Callable[[int, RecordBatches], Batches],
        schema: str,
    ) -> DataFrame:
        def process_partition(batches: Batches) -> Batches:
            rows = (row for batch in batches for row in _block_rows(batch))
            for address, group in groupby(rows, lambda row: row[0]):
                yield from func(address, _decode_blocks(group))

        num_tasks = min(
            compute_shard_count(
                blocks_df.sparkSession, self.shards, self.shards_per_task
            ),
            self.shards,
        )
        partitioned_df = blocks_df.repartitionById(
            num_tasks, col("address")
        ).sortWithinPartitions("address", "kind")
        return map_batches(partitioned_df, process_partition, schema)


def _block_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(
        *(column.to_pylist() for column in batch.columns[:-1]),
        batch["planes"],
        strict=True,
    )


def _decode_blocks(rows: Iterable[tuple]) -> RecordBatches:
    for kind, group in groupby(rows, lambda row: row[1]):
        decompressed_blocks = (
            np.frombuffer(
                pa.decompress(planes.as_buffer(), count * width, "zstd"), np.uint8
            ).reshape(width, count)
            for _, _, count, width, planes in group
        )
        for batch in coalesce_arrays(block.T for block in decompressed_blocks):
            yield kind, batch
