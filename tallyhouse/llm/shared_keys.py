"""Find hashed keys that occur in two or more documents, at scale.

Almost all keys are unique, so keys are shuffled in compact blocks and only occurrences of shared keys become Spark
rows. There are no false negatives, but there are a few false positives: keys repeated many times within a single
document, and hash collisions, since a key is identified only by its shard and a 32-bit fingerprint.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import chain, run_start_mask, mix64, runs
from tallyhouse.llm.exchange import (
    BLOCK_SCHEMA,
    RecordBatches,
    ShuffleExchange,
    coalesce_arrays,
    concat_records,
    make_record_dtype,
    make_records,
)
from tallyhouse.llm.tasks import Batches, map_batches, iter_text_chunks

# Maps a chunk of documents to parallel arrays of row indices, keys, and integer payloads (the `note` field).
KeyExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]
# Builds output rows from the doc ids and payloads of shared-key occurrences, and the addresses of the hot keys.
EmitFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], Batches]

_OCCURRENCE_DTYPE = make_record_dtype(
    name="<u4", doc_id="<i8", note="<i8", weight="<u4", is_shared="?"
)
_MANY = 32
_HALF = np.uint64(32)
_LOW_HALF = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class SharedKeyFinder:
    """Find shared keys across `shards` shards. Keys with at least `hot_weight` occurrences are reported as hot."""

    shards: int
    hot_weight: float = np.inf

    def find(
        self, docs_df: DataFrame, input_col: str, extract_keys: KeyExtractor
    ) -> DataFrame:
        """Return the `doc_id` and `note` of every occurrence of a shared key. Keys are extracted from `input_col`."""

        def emit_occurrences(
            doc_ids: np.ndarray, payloads: np.ndarray, _: np.ndarray
        ) -> Batches:
            yield pa.record_batch([doc_ids, payloads], ["doc_id", "note"])

        return self.report(
            docs_df, input_col, extract_keys, emit_occurrences, "doc_id long, note long"
        )

    def report(
        self,
        docs_df: DataFrame,
        input_col: str,
        extract_keys: KeyExtractor,
        emit: EmitFunction,
        schema: str,
    ) -> DataFrame:
        """Like `find`, but use `emit` to build the output rows from each shard's results."""
        # Tasks combine records map-side, so their input order must be deterministic across retries.
        sorted_df = docs_df.sortWithinPartitions(docs_df.drop(input_col).columns)
        blocks_df = map_batches(
            sorted_df, partial(self._send, input_col, extract_keys), BLOCK_SCHEMA
        )
        return ShuffleExchange(self.shards).gather(
            blocks_df, {0: _OCCURRENCE_DTYPE}, partial(self._pick, emit), schema
        )

    def addresses(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's 64-bit address: its shard in the high 32 bits and its fingerprint in the low 32 bits."""
        hashes = mix64(keys)
        return (
            (hashes >> _HALF) * np.uint64(self.shards) & ~_LOW_HALF | hashes & _LOW_HALF
        ).view(np.int64)

    def _send(
        self, input_col: str, extract_keys: KeyExtractor, batches: Batches
    ) -> Batches:
        """Extract key occurrences and route them to shards.

        If a task already sees a key in two documents, it sends one occurrence flagged as shared to the key's shard
        and spreads the rest uniformly. This avoids skew, as no shard receives every occurrence of a frequent key.
        """

        def extract_occurrences(chunk: pa.RecordBatch) -> np.ndarray:
            row_indices, keys, payloads = extract_keys(chunk)
            addresses = self.addresses(keys)
            doc_ids = chunk["doc_id"].to_numpy()[row_indices]
            return make_records(
                _OCCURRENCE_DTYPE,
                addresses >> 32,
                name=addresses,
                doc_id=doc_ids,
                note=payloads,
            )

        for occurrences in coalesce_arrays(
            map(extract_occurrences, iter_text_chunks(batches, input_col))
        ):
            addresses = (
                occurrences["shard"].astype(np.uint64) << _HALF | occurrences["name"]
            )
            order = np.argsort(addresses)
            occurrences, (starts, counts) = occurrences.take(order), runs(
                addresses[order]
            )
            occurrences["weight"][starts] = counts
            occurrences["is_shared"] = np.repeat(
                _occurs_in_multiple_documents(occurrences, starts) | (counts > _MANY),
                counts,
            )
            to_rebalance = np.flatnonzero(
                occurrences["is_shared"] & (occurrences["weight"] == 0)
            )
            occurrences["shard"][to_rebalance] = assign_uniform_shards(
                occurrences["doc_id"][to_rebalance],
                occurrences["note"][to_rebalance],
                self.shards,
            )
            yield ShuffleExchange(self.shards).scatter(occurrences)

    def _pick(
        self, emit: EmitFunction, shard: int, record_batches: RecordBatches
    ) -> Batches:
        occurrences = concat_records([records for _, records in record_batches])
        occurrences = occurrences.take(np.argsort(occurrences["name"]))
        starts, counts = runs(occurrences["name"])
        hot_key_starts = starts[
            np.add.reduceat(occurrences["weight"], starts, dtype=np.int64)
            >= self.hot_weight
        ]
        shared = occurrences.compress(
            np.repeat(_occurs_in_multiple_documents(occurrences, starts), counts)
        )
        return emit(
            shared["doc_id"],
            shared["note"],
            occurrences["name"][hot_key_starts].astype(np.int64) | shard << 32,
        )


def assign_uniform_shards(
    doc_ids: np.ndarray, payloads: np.ndarray, num_shards: int
) -> np.ndarray:
    """Hash records uniformly across shards, for records that don't need to be co-located by key."""
    return chain(doc_ids.astype(np.uint64), payloads.astype(np.uint64)) % np.uint64(
        num_shards
    )


def _occurs_in_multiple_documents(
    occurrences: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    is_new_doc = run_start_mask(occurrences["doc_id"])
    is_new_doc[starts] = False
    return np.logical_or.reduceat(is_new_doc | occurrences["is_shared"], starts)
