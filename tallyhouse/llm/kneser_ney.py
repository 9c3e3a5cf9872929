"""Train an interpolated modified Kneser-Ney model (Chen and Goodman, 1998) on all n-grams of a corpus.

The highest-order n-grams are counted in one shuffle. Each then contributes to the counts of its history and adds one
to the continuation count of its suffix. The next shuffle aggregates those, and so on down to unigrams. Every shuffle
partitions by the hash of the full key and uses map-side aggregation, so frequent words and phrases do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import ngrams
from tallyhouse.llm.arrays import lengths_to_offsets, run_start_mask
from tallyhouse.llm.documents import (
    select_id_and_text,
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
from tallyhouse.llm.hash_arrays import HashTableStore
from tallyhouse.llm.ngrams import (
    END,
    START,
    ShardLayout,
    NgramModel,
    gram_keys,
    make_ngram_dtype,
    history_keys,
)
from tallyhouse.llm.tasks import Batches, Texts, map_batches, iter_text_chunks
from tallyhouse.sources import files
from tallyhouse.sources.scratch import release, new_scratch_path

# Used when an order's counts are too sparse or irregular for the standard discount estimate.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]

_GRAMS, _HISTORIES, _WORDS, _CENSUS = range(4)
_UNIGRAM_DTYPE = make_ngram_dtype(1, ngrams.WORD_WIDTH)
# Per-table statistics, summed for each order: size in bytes, token count, sum of counts, and the count-of-counts
# (the number of entries with a count of one, two, three, four, or more than four).
_STATS_FIELDS = ("bytes", "tokens", "total", "n1", "n2", "n3", "n4", "more")
_STATS_DTYPE = make_record_dtype(order="<i8", totals=("<i8", (len(_STATS_FIELDS),)))

_KeyFunction = Callable[[np.ndarray, int], np.ndarray]


def train_model(
    docs_df: DataFrame,
    output_dir: str | None = None,
    *,
    order: int = 3,
    passes: int = 5,
    shard_bytes: int = 6 << 20,
) -> NgramModel:
    """Count all n-grams without pruning, and save the model to a new `output_dir` or to scratch space.

    Every row is counted regardless of its ID, and a null text contributes only the end token. A model trained on an
    empty DataFrame assigns probability one to every token. There is one shard per `shard_bytes` of text, which bounds
    task memory. The corpus is read in multiple `passes`, each covering a subset of the words, so only that fraction of
    the shuffle data is on disk at a time.
    """
    if order < 3:
        raise ValueError("the order must be 3 or more")
    spark = docs_df.sparkSession
    texts_df = select_id_and_text(docs_df).select("text")
    if output_dir and files.exists(spark, output_dir):
        raise FileExistsError(output_dir)
    layout = ShardLayout(
        order,
        passes,
        -(
            -compute_shard_count(spark, count_text_bytes(texts_df), shard_bytes)
            // passes
        ),
    )
    counter = _NgramCounter(
        layout,
        HashTableStore(
            files.qualify_path(spark, output_dir)
            if output_dir
            else new_scratch_path(spark)
        ),
    )

    pass_dfs = [
        checkpoint_to_storage(counter.run_pass(texts_df, pass_index))
        for pass_index in range(passes)
    ]
    unigram_blocks_df = reduce(
        DataFrame.union,
        pass_dfs,
        map_batches(texts_df, counter.send_words, BLOCK_SCHEMA),
    )
    schema = ", ".join(f"`{name}` long" for name in ("order", *_STATS_FIELDS))
    dtypes = {_WORDS: _UNIGRAM_DTYPE, _CENSUS: _STATS_DTYPE}
    stats_df = ShuffleExchange(layout.shards).gather(
        unigram_blocks_df, dtypes, counter.store_words, schema
    )
    totals = np.zeros((order, len(_STATS_FIELDS)), np.int64)
    for row in stats_df.groupBy("order").agg(*map(F.sum, _STATS_FIELDS)).collect():
        totals[row[0] - 1] = row[1:]
    release(*pass_dfs)

    _, num_tokens, total, *count_of_counts = totals[0].tolist()
    root_counts = [total, *count_of_counts[:2], sum(count_of_counts[2:])]
    discounts_by_order = [discounts(*row[3:7]) for row in totals.tolist()]
    model = NgramModel(
        counter.folder,
        layout,
        num_tokens,
        sum(count_of_counts),
        int(totals[:, 0].sum()),
        root_counts,
        discounts_by_order,
    )
    model.save(spark)
    return model


def discounts(*count_of_counts: int) -> list[float]:
    """Estimate the discounts D1, D2 and D3+ from the number of n-grams with counts one through four."""
    if not all(count_of_counts):
        return FALLBACK_DISCOUNTS
    base_discount = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    estimates = [
        count
        - (count + 1)
        * base_discount
        * count_of_counts[count]
        / count_of_counts[count - 1]
        for count in (1, 2, 3)
    ]
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class _NgramCounter:
    """The training steps that run on executors."""

    layout: ShardLayout
    folder: HashTableStore

    def run_pass(self, texts_df: DataFrame, pass_index: int) -> DataFrame:
        """Write the tables for one pass and return its contributions to the unigram counts."""
        blocks_df = map_batches(
            texts_df, partial(self._send_grams, pass_index), BLOCK_SCHEMA
        )
        for order in range(self.layout.order, 1, -1):
            dtypes = {
                _GRAMS: make_ngram_dtype(order),
                _HISTORIES: make_ngram_dtype(order + 1, ngrams.HISTORY_WIDTH),
            }
            write_shard = partial(self._store_order, pass_index, order)
            blocks_df = self._exchange(order).gather(
                blocks_df, dtypes | {_CENSUS: _STATS_DTYPE}, write_shard, BLOCK_SCHEMA
            )
        return blocks_df

    def send_words(self, batches: Batches) -> Batches:
        streams = (
            ngrams.build_token_stream(Texts.of(chunk["text"]), 1)[0]
            for chunk in iter_text_chunks(batches)
        )
        for stream in coalesce_arrays(streams, 1 << 21):
            yield self._word_blocks(
                *np.unique(stream, return_counts=True), ngrams.OCCURRENCES
            )

    def store_words(self, shard: int, batches: RecordBatches) -> Batches:
        for kind, arrays in group_by_kind(batches):
            if kind == _WORDS:
                unigrams, keys = _sum_counts_incrementally(arrays, history_keys, 2)
                size_bytes = self.folder.write(shard, keys, unigrams["counts"])
                num_tokens = unigrams["counts"][:, ngrams.OCCURRENCES].sum()
                arrays = [
                    _build_count_stats(
                        shard,
                        1,
                        size_bytes,
                        unigrams["counts"][:, ngrams.PREDECESSORS],
                        num_tokens,
                    )
                ]
            for stats in arrays:
                yield pa.record_batch(
                    [stats["order"], *stats["totals"].T], ["order", *_STATS_FIELDS]
                )

    def _exchange(self, order: int) -> ShuffleExchange:
        return ShuffleExchange(
            self.layout.pass_shards if order > 1 else self.layout.shards
        )

    def _send_grams(self, pass_index: int, batches: Batches) -> Batches:
        order = self.layout.order

        def extract_chunk_ngrams(chunk: pa.RecordBatch) -> np.ndarray:
            stream, _ = ngrams.build_token_stream(Texts.of(chunk["text"]), order)
            grams = ngrams.extract_ngrams(
                stream, np.flatnonzero(self.layout.pass_of(stream) == pass_index), order
            )
            # An end token has no successor, but its n-gram is still shuffled with a zero count to record its predecessor.
            is_padding = (grams["word"] == START) & (
                grams["next"] == START.astype(np.uint32)
            )
            grams["counts"][:, 0] = (grams["word"] != END) & ~is_padding
            return grams

        for grams in coalesce_arrays(
            map(extract_chunk_ngrams, iter_text_chunks(batches))
        ):
            yield self._gram_blocks(grams, order)

    def _store_order(
        self, pass_index: int, order: int, shard: int, batches: RecordBatches
    ) -> Batches:
        """Write one shard of the n-gram table for `order` and of the history table for `order + 1`."""
        offset = pass_index * self.layout.pass_shards + shard
        for kind, arrays in group_by_kind(batches):
            if kind == _GRAMS:
                grams, keys = _sum_counts_incrementally(arrays, gram_keys, order)
                if order > 2:
                    yield self._gram_blocks(
                        _to_lower_order_ngrams(grams, order), order - 1
                    )
                    unpadded_indices = np.flatnonzero(~_is_padded_ngram(grams, order))
                    grams = grams.take(unpadded_indices)
                    keys = keys[unpadded_indices]
                size_bytes = self._write(
                    self.layout.first_gram_table(order) + offset, keys, grams
                )
                arrays = [
                    _build_count_stats(shard, order, size_bytes, grams["counts"][:, 0])
                ]
                yield self._history_blocks(grams, order)
            elif kind == _HISTORIES:
                histories, keys = _sum_counts_incrementally(
                    arrays, history_keys, order + 1
                )
                size_bytes = self._write(
                    self.layout.first_history_table(order + 1) + offset, keys, histories
                )
                arrays = [_build_count_stats(shard, order, size_bytes)]
                if order == 2:
                    yield self._word_blocks(
                        *np.unique(histories["word"], return_counts=True),
                        ngrams.PREDECESSORS,
                    )
            for stats in arrays:
                yield self._exchange(order - 1).scatter(stats, _CENSUS)

    def _write(self, table_id: int, keys: np.ndarray, records: np.ndarray) -> int:
        nonzero_indices = np.flatnonzero(records["counts"][:, 0])
        return self.folder.write(
            table_id,
            keys[nonzero_indices],
            records["counts"].take(nonzero_indices, axis=0),
        )

    def _gram_blocks(self, grams: np.ndarray, order: int) -> pa.RecordBatch:
        aggregated, keys = _sum_counts_by_key(grams, gram_keys(grams, order))
        aggregated["shard"] = self.layout.shard_in_pass(keys)
        return self._exchange(order).scatter(aggregated, _GRAMS)

    def _history_blocks(self, grams: np.ndarray, order: int) -> pa.RecordBatch:
        sort_indices, starts, keys = _group_by_key(grams, history_keys(grams, order))
        counts = grams["counts"][:, 0].take(sort_indices)
        first_grams = grams.take(sort_indices[starts])
        sums = np.column_stack(
            [
                _sum_segments(values, starts)
                for values in (counts, counts == 1, counts == 2, counts > 2)
            ]
        )
        if order == 2:
            return self._word_blocks(keys, sums, ngrams.AS_HISTORY)
        dtype = make_ngram_dtype(order, ngrams.HISTORY_WIDTH)
        shards = self.layout.shard_in_pass(keys)
        histories = make_records(
            dtype,
            shards,
            word=first_grams["word"],
            older=first_grams["older"],
            counts=sums,
        )
        return self._exchange(order).scatter(histories, _HISTORIES)

    def _word_blocks(
        self, words: np.ndarray, counts: np.ndarray, columns: int | slice
    ) -> pa.RecordBatch:
        records = make_records(
            _UNIGRAM_DTYPE, self.layout.shard_of(words, words), word=words
        )
        records["counts"][:, columns] = counts
        return self._exchange(1).scatter(records, _WORDS)


def _is_padded_ngram(grams: np.ndarray, order: int) -> np.ndarray:
    """Flag n-grams that begin with two start tokens, which are only placeholders for shorter n-grams."""
    return (
        grams["word"] == START
        if order == 3
        else grams["older"][:, order - 4] == START.astype(np.uint32)
    )


def _to_lower_order_ngrams(grams: np.ndarray, order: int) -> np.ndarray:
    """Drop the first word of each n-gram. Each counts once, except padded ones, which have no predecessor and keep raw counts."""
    counts = np.where(
        _is_padded_ngram(grams, order)[:, None], grams["counts"], grams["counts"] > 0
    )
    word_fields = {
        "word": grams["word"],
        "next": grams["next"],
        "older": grams["older"][:, :-1],
    }
    return make_records(
        make_ngram_dtype(order - 1), grams["shard"], **word_fields, counts=counts
    )


def _group_by_key(
    records: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sort indices that make equal keys adjacent, the start offset of each group, and the group keys.

    The sort also clusters records by word, which improves compression.
    """
    sort_indices = np.argsort(records["word"] << np.uint64(48) | keys >> np.uint64(16))
    keys = keys.take(sort_indices)
    starts = np.flatnonzero(run_start_mask(keys))
    return sort_indices, starts, keys.take(starts)


def _sum_segments(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    prefix_sums = lengths_to_offsets(values)
    return np.diff(prefix_sums.take(starts), append=prefix_sums[-1])


def _sum_counts_by_key(
    records: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one record per key with its counts summed, along with the keys."""
    sort_indices, starts, keys = _group_by_key(records, keys)
    aggregated = records.take(sort_indices.take(starts))
    for column, counts in enumerate(records["counts"].T):
        aggregated["counts"][:, column] = _sum_segments(
            counts.take(sort_indices), starts
        )
    return aggregated, keys


def _sum_counts_incrementally(
    arrays: Iterable[np.ndarray], key_func: _KeyFunction, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate records as they arrive, so that memory usage scales with the number of distinct keys."""
    acc = None
    for batch in coalesce_arrays(arrays, 1 << 21):
        records = batch if acc is None else concat_records([acc[0], batch])
        acc = _sum_counts_by_key(records, key_func(records, order))
    return acc


def _build_count_stats(
    shard: int,
    order: int,
    size_bytes: int,
    counts: np.ndarray | None = None,
    num_tokens: int = 0,
) -> np.ndarray:
    counts = np.zeros(0, np.int64) if counts is None else counts
    count_of_counts = np.bincount(np.minimum(counts, 5), minlength=6)[1:]
    return make_records(
        _STATS_DTYPE,
        np.array([shard]),
        order=order,
        totals=[size_bytes, num_tokens, counts.sum(), *count_of_counts],
    )
