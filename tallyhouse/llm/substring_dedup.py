"""Exact substring deduplication: remove long byte strings that occur in an earlier document, using suffix arrays.

Sharding must co-locate equal strings. A *window* is a string of `min_bytes` bytes, and its *anchor* (minimizer) is the
minimum hash of its substrings of about half that length, so equal windows have equal anchors. Adjacent windows
usually share an anchor and are shuffled together as one *segment*.

1. Shuffle only the anchors to find those that occur in multiple documents. Other segments cannot contain duplicates.
2. Partition the remaining segments by anchor. Each shard concatenates its segments and builds a suffix array by
   external induced sorting. Suffixes with a common prefix of at least `min_bytes` are occurrences of the same window,
   and those outside its earliest document are marked for removal.
3. Apply the removals to the texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    run_start_mask,
    hash_slices,
    mix64,
    sliding_uint64_view,
    concat_ranges,
    runs,
)
from tallyhouse.llm.documents import (
    select_id_and_text,
    deduplicate_by_id,
    checkpoint_to_storage,
    count_text_bytes,
)
from tallyhouse.llm.exchange import (
    BLOCK_SCHEMA,
    RecordBatches,
    ShuffleExchange,
    coalesce_arrays,
    group_by_kind,
    concat_records,
    make_record_dtype,
    make_records,
    compute_shard_count,
)
from tallyhouse.llm.induced_sort import sort_suffixes
from tallyhouse.llm.shared_keys import SharedKeyFinder, assign_uniform_shards
from tallyhouse.llm.spill import SpillableBuffer, MemoryBudget
from tallyhouse.llm.tasks import (
    Batches,
    Texts,
    to_list_array,
    map_batches,
    iter_text_chunks,
)
from tallyhouse.sources.scratch import release

# Upper bound on the number of hot (skewed) anchors, which limits the size of the list broadcast to every task.
MAX_HOT_ANCHORS = 1 << 20

# A location (`place`) bit-packs a segment's offset in its text with its window count, which is below 2 ** _COUNT_BITS.
_COUNT_BITS = 5
_MAX_WINDOWS = (1 << _COUNT_BITS) - 1
_HASH_BATCH_SIZE = 1 << 15
_NO_OWNER = np.iinfo(np.int64).max

_LOCATION_DTYPE = make_record_dtype(doc_id="<i8", place="<i8")
_SEGMENTS, _PLACES, _HOT_ANCHORS = range(3)


def remove_duplicate_substrings(
    docs: DataFrame,
    *,
    min_bytes: int = 50,
    shard_segments: int = 1 << 16,
    space: MemoryBudget = MemoryBudget(),
) -> DataFrame:
    """Return one row per document: `doc_id`, `n_bytes`, the maximal removed `spans`, and the remaining bytes `kept`.

    A byte of the UTF-8 text is removed if it is part of a `min_bytes`-byte substring that also occurs in a document
    with a smaller id. All matches are evaluated against the original input. A span has a `start` and an exclusive
    `end`, and may split a multi-byte character. Null text is treated as empty. Rows with a null id are dropped, and
    for duplicate ids the greatest text is used. Shards average `shard_segments` segments, and stay within the memory
    budget `space` regardless of their size.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be 8 or more")
    spark = docs.sparkSession
    docs = deduplicate_by_id(select_id_and_text(docs))
    total_bytes = count_text_bytes(docs)

    hot_threshold = max(shard_segments, total_bytes // MAX_HOT_ANCHORS + 1)
    key_finder = SharedKeyFinder(
        compute_shard_count(spark, total_bytes, 128 * shard_segments), hot_threshold
    )
    collector = _LocationCollector(ShuffleExchange(key_finder.shards))
    candidate_blocks = key_finder.report(
        docs,
        "text",
        partial(_split_segments_by_anchor, min_bytes),
        collector.send_marks,
        BLOCK_SCHEMA,
    )
    candidates_df = checkpoint_to_storage(collector.by_document(candidate_blocks))
    hot_anchors = Texts.of(
        candidates_df.filter("doc_id IS NULL").toArrow()["places"].combine_chunks()
    ).data.view(np.int64)

    exchange = ShuffleExchange(
        compute_shard_count(
            spark, candidates_df.agg(F.sum("count")).first()[0] or 0, shard_segments
        )
    )
    sharder = _SegmentSharder(
        min_bytes,
        key_finder,
        spark.sparkContext.broadcast(hot_anchors),
        exchange,
        collector,
        space,
    )
    segment_blocks = map_batches(
        docs.join(candidates_df, "doc_id").sortWithinPartitions("doc_id"),
        sharder.send_segments,
        BLOCK_SCHEMA,
    )
    dtypes = {_SEGMENTS: sharder.segment_type, _PLACES: _LOCATION_DTYPE}
    removals_df = checkpoint_to_storage(
        collector.by_document(
            exchange.gather(segment_blocks, dtypes, sharder.find_cuts, BLOCK_SCHEMA)
        )
    )
    release(candidates_df)

    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_batches(
        docs.join(removals_df.hint("shuffle_hash"), "doc_id", "left"),
        partial(_apply_removals, min_bytes),
        schema,
    )


@dataclass(frozen=True)
class _LocationCollector:
    """Groups the locations emitted by the shards by document."""

    exchange: ShuffleExchange

    def send(
        self, doc_ids: np.ndarray, locations: np.ndarray, kind: int = _PLACES
    ) -> pa.RecordBatch:
        shards = mix64(doc_ids.astype(np.uint64)) % np.uint64(self.exchange.shards)
        return self.exchange.scatter(
            make_records(_LOCATION_DTYPE, shards, doc_id=doc_ids, place=locations), kind
        )

    def send_marks(
        self, doc_ids: np.ndarray, locations: np.ndarray, hot_anchors: np.ndarray
    ) -> Batches:
        return [
            self.send(doc_ids, locations),
            self.send(hot_anchors, hot_anchors, _HOT_ANCHORS),
        ]

    def by_document(self, blocks: DataFrame) -> DataFrame:
        """Return each `doc_id` with its location `count` and binary-packed `places`. Hot anchors have a null id."""

        def group_locations(_: int, record_batches: RecordBatches) -> Batches:
            for kind, parts in group_by_kind(record_batches):
                records = concat_records(list(parts))
                order = np.argsort(records["doc_id"])
                starts, counts = runs(records["doc_id"][order])
                doc_ids = pa.array(
                    records["doc_id"][order[starts]],
                    mask=np.full(len(starts), kind == _HOT_ANCHORS),
                )
                packed = Texts(
                    records["place"][order].view(np.uint8),
                    8 * lengths_to_offsets(counts),
                )
                yield pa.record_batch(
                    [doc_ids, counts, packed.to_arrow()], ["doc_id", "count", "places"]
                )

        dtypes = dict.fromkeys([_PLACES, _HOT_ANCHORS], _LOCATION_DTYPE)
        return self.exchange.gather(
            blocks, dtypes, group_locations, "doc_id long, count long, places binary"
        )


def _unpack_locations(
    chunk: pa.RecordBatch, texts: Texts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack a chunk's `places` into row indices, start offsets in `texts` and window counts, sorted by offset."""
    packed = Texts.of(chunk["places"].fill_null(b""))
    row_indices = np.repeat(np.arange(len(chunk)), np.diff(packed.bounds) // 8)
    locations = np.sort(
        packed.data.view(np.int64) + (texts.bounds[row_indices] << _COUNT_BITS)
    )
    return row_indices, locations >> _COUNT_BITS, locations & _MAX_WINDOWS


def _compute_anchors(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """Return the anchor for every position where a full window starts."""
    ngram_bytes = 8 * max(min_bytes // 16, 1)
    anchors = np.empty(max(len(data) - min_bytes + 1, 0), np.uint64)
    for start in range(0, len(anchors), _HASH_BATCH_SIZE):
        part = data[start : start + _HASH_BATCH_SIZE + min_bytes - 1]
        mixed = mix64(sliding_uint64_view(part).copy())
        ngram_count = len(part) - ngram_bytes + 1
        hashes = mixed[:ngram_count]
        for offset in range(8, ngram_bytes, 8):
            hashes = hashes * GOLDEN_RATIO_64 + mixed[offset : offset + ngram_count]
        covered = 1
        while step := min(covered, min_bytes - ngram_bytes + 1 - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        anchors[start : start + _HASH_BATCH_SIZE] = hashes
    return anchors


def _split_segments_by_anchor(
    min_bytes: int, chunk: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, anchor and location of every segment in a chunk's texts."""
    data, bounds = Texts.of(chunk["text"])
    anchors = _compute_anchors(data, min_bytes)
    last_starts = bounds[1:] - min_bytes
    is_boundary = np.append(run_start_mask(anchors), True)
    is_boundary[np.clip(np.append(bounds, last_starts + 1), 0, len(anchors))] = True
    boundaries = np.flatnonzero(is_boundary)
    segment_counts = -(-np.diff(boundaries) // _MAX_WINDOWS)
    starts = (
        np.repeat(boundaries[:-1], segment_counts)
        + concat_ranges(0, segment_counts) * _MAX_WINDOWS
    )
    row_indices = np.searchsorted(bounds, starts, "right") - 1
    locations = (starts - bounds[row_indices]) << _COUNT_BITS | np.diff(
        starts, append=len(anchors)
    )
    within_text = starts <= last_starts[row_indices]
    return (
        row_indices[within_text],
        anchors[starts[within_text]],
        locations[within_text],
    )


@dataclass(frozen=True)
class _SegmentSharder:
    """Shuffles candidate segments to their shards and finds the duplicates within each shard."""

    min_bytes: int
    search: SharedKeyFinder
    hot_anchors: Broadcast
    exchange: ShuffleExchange
    places: _LocationCollector
    space: MemoryBudget

    @property
    def width(self) -> int:
        return self.min_bytes + _MAX_WINDOWS - 1

    @property
    def segment_type(self) -> np.dtype:
        return make_record_dtype(
            doc_id="<i8", place="<i8", content=("u1", (self.width,))
        )

    def send_segments(self, batches: Batches) -> Batches:
        """Shuffle segments with map-side deduplication, since a shard only needs the earliest document's copy."""
        for segments in coalesce_arrays(
            map(self._segments_of, iter_text_chunks(batches)), 1 << 17
        ):
            first_indices, owners = _deduplicate_segments(segments)
            is_duplicate = segments["doc_id"] > owners[first_indices]
            duplicates = segments.compress(is_duplicate)
            shards = assign_uniform_shards(
                duplicates["doc_id"], duplicates["place"], self.exchange.shards
            )
            removals = make_records(
                _LOCATION_DTYPE,
                shards,
                doc_id=duplicates["doc_id"],
                place=duplicates["place"],
            )
            yield self.exchange.scatter(segments.compress(~is_duplicate), _SEGMENTS)
            yield self.exchange.scatter(removals, _PLACES)

    def _segments_of(self, chunk: pa.RecordBatch) -> np.ndarray:
        """Build a chunk's segment records.

        A hot anchor would fill a shard on its own, so to avoid skew each of its windows is partitioned by its own hash.
        """
        texts = Texts.of(chunk["text"])
        row_indices, starts, window_counts = _unpack_locations(chunk, texts)
        shard_keys = _compute_anchors(texts.data, self.min_bytes)[starts]
        is_hot = np.isin(self.search.addresses(shard_keys), self.hot_anchors.value)

        split_counts = np.where(is_hot, window_counts, 1)
        row_indices, window_counts, shard_keys, is_hot = (
            np.repeat(values, split_counts)
            for values in (row_indices, window_counts, shard_keys, is_hot)
        )
        starts, window_counts[is_hot] = concat_ranges(starts, split_counts), 1
        shard_keys[is_hot] = hash_slices(
            texts.data, starts[is_hot], starts[is_hot] + self.min_bytes
        )

        content = sliding_window_view(np.pad(texts.data, (0, self.width)), self.width)[
            starts
        ]
        return make_records(
            self.segment_type,
            mix64(shard_keys) % np.uint64(self.exchange.shards),
            doc_id=chunk["doc_id"].to_numpy()[row_indices],
            place=(starts - texts.bounds[row_indices]) << _COUNT_BITS | window_counts,
            content=content * self._filled(window_counts),
        )

    def _filled(self, window_counts: np.ndarray) -> np.ndarray:
        """Return a mask of the non-padding `content` bytes for segments with the given window counts."""
        return (
            np.arange(self.width)
            < np.arange(_MAX_WINDOWS + 1)[:, None] + self.min_bytes - 1
        ).take(window_counts, axis=0)

    def find_cuts(self, _: int, record_batches: RecordBatches) -> Batches:
        """Yield the locations to remove: runs of windows that also occur in a document with a smaller id."""
        segment_bytes = SpillableBuffer(self.space)
        segment_owners = SpillableBuffer(self.space)
        occurrences = SpillableBuffer(self.space)
        for kind, records in record_batches:
            if kind == _PLACES:
                yield self.places.send(records["doc_id"], records["place"])
                continue
            # Store identical segments once, with their earliest document as the owner.
            first_indices, owners = _deduplicate_segments(records)
            window_counts = records["place"] & _MAX_WINDOWS
            is_first = first_indices == np.arange(len(records))
            offsets = (
                segment_bytes.rows
                + lengths_to_offsets((window_counts + self.min_bytes - 1) * is_first)[
                    :-1
                ]
            )
            segment_bytes.push(
                records["content"][is_first][self._filled(window_counts[is_first])]
            )
            segment_owners.push(
                np.stack([offsets, window_counts, owners]).compress(is_first, axis=1)
            )
            for part in self.space.steps(len(records)):
                occurrences.push(
                    np.stack(
                        [
                            offsets[first_indices[part]],
                            records["doc_id"][part],
                            records["place"][part],
                        ]
                    )
                )

        owners = self.space.array(segment_bytes.rows, np.int64)
        owners[:] = _NO_OWNER
        for offsets, window_counts, doc_ids in segment_owners.drain():
            owners[concat_ranges(offsets, window_counts)] = np.repeat(
                doc_ids, window_counts
            )
        suffixes = sort_suffixes(
            _concat_segments(segment_bytes, self.space), 256, self.min_bytes, self.space
        )
        _propagate_min_owner(owners, suffixes, self.min_bytes, self.space)
        for offsets, doc_ids, locations in occurrences.drain():
            yield self.places.send(
                *_find_removal_ranges(owners, offsets, doc_ids, locations)
            )


def _deduplicate_segments(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each segment's first occurrence, and an array with its minimum `doc_id` at that index."""
    keys = np.hstack(
        [
            segments["content"],
            (segments["place"] & _MAX_WINDOWS).astype(np.uint8)[:, None],
        ]
    )
    binary_keys = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(keys.shape[1]), len(keys), [None, pa.py_buffer(keys)]
    )
    codes = binary_keys.dictionary_encode().indices.to_numpy()
    first_indices = np.flatnonzero(run_start_mask(np.maximum.accumulate(codes)))[codes]
    owners = np.full(len(segments), _NO_OWNER)
    np.minimum.at(owners, first_indices, segments["doc_id"].copy())
    return first_indices, owners


def _concat_segments(segment_bytes: SpillableBuffer, space: MemoryBudget) -> np.ndarray:
    text = space.array(segment_bytes.rows, np.uint8)
    offset = 0
    for block in segment_bytes.drain():
        text[offset : offset + len(block)] = block
        offset += len(block)
    return text


def _propagate_min_owner(
    owners: np.ndarray,
    suffixes: Iterable[np.ndarray],
    min_bytes: int,
    space: MemoryBudget,
) -> None:
    """Set each position's owner to the minimum among all positions that start with the same `min_bytes` bytes.

    Such positions are adjacent in the suffix array. A group may span blocks, so a forward pass carries its running
    minimum and a backward pass propagates the final value.
    """
    forward_results = SpillableBuffer(space)
    carry = _NO_OWNER
    for positions, lcp in suffixes:
        continues_group = lcp >= min_bytes
        in_group = continues_group | np.append(continues_group[1:], True)
        positions = positions[in_group]
        continues_group = continues_group[in_group]
        min_owners = _segmented_min(owners[positions], continues_group, carry)
        forward_results.push(np.stack([positions, continues_group, min_owners]))
        carry = min_owners[-1]

    spans_blocks = False
    for positions, continues_group, min_owners in forward_results.drain(backwards=True):
        owners[positions] = min_owners = _segmented_min(
            min_owners, np.append(spans_blocks, continues_group[:-1] > 0), carry
        )
        carry = min_owners[-1]
        spans_blocks = continues_group[-1] > 0


def _segmented_min(
    values: np.ndarray, continues_group: np.ndarray, carry: int
) -> np.ndarray:
    is_group_start = np.append(True, ~continues_group)
    return np.minimum.reduceat(
        np.append(carry, values), np.flatnonzero(is_group_start)
    )[np.cumsum(is_group_start)[1:] - 1]


def _find_removal_ranges(
    owners: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, locations: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    window_counts = locations & _MAX_WINDOWS
    bounds = lengths_to_offsets(window_counts)
    is_duplicate = owners[concat_ranges(offsets, window_counts)] < np.repeat(
        doc_ids, window_counts
    )
    is_run_start = run_start_mask(is_duplicate)
    is_run_start[bounds[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    starts, counts = (
        starts[is_duplicate[starts]],
        np.diff(starts, append=len(is_duplicate))[is_duplicate[starts]],
    )
    segment_indices = np.searchsorted(bounds, starts, "right") - 1
    text_offsets = (
        (locations[segment_indices] >> _COUNT_BITS) + starts - bounds[segment_indices]
    )
    return doc_ids[segment_indices], text_offsets << _COUNT_BITS | counts


def _apply_removals(min_bytes: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        texts = Texts.of(chunk["text"])
        row_indices, starts, window_counts = _unpack_locations(chunk, texts)
        ends = np.maximum.accumulate(starts + window_counts + min_bytes - 1)
        is_span_start = run_start_mask(row_indices)
        is_span_start[1:] |= starts[1:] > ends[:-1]
        row_indices = row_indices[is_span_start]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]

        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(texts.data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        span_bounds = np.searchsorted(row_indices, np.arange(len(chunk) + 1))
        deduplicated = Texts(
            texts.data[keep_mask],
            texts.bounds - lengths_to_offsets(ends - starts)[span_bounds],
        )
        spans = pa.StructArray.from_arrays(
            [starts - texts.bounds[row_indices], ends - texts.bounds[row_indices]],
            ["start", "end"],
        )
        columns = [
            chunk["doc_id"],
            np.diff(texts.bounds),
            to_list_array(spans, span_bounds),
            deduplicated.to_arrow(),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "spans", "kept"])
