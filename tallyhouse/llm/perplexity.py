"""Score documents with a stored Kneser-Ney model."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tallyhouse.llm import ngrams
from tallyhouse.llm.arrays import lengths_to_offsets, run_start_mask, runs
from tallyhouse.llm.documents import select_id_and_text, count_text_bytes
from tallyhouse.llm.exchange import (
    BLOCK_SCHEMA,
    RecordBatches,
    ShuffleExchange,
    coalesce_arrays,
    make_record_dtype,
    make_records,
    compute_shard_count,
)
from tallyhouse.llm.hash_arrays import PackedHashTable, pack_table
from tallyhouse.llm.ngrams import END, START, ShardLayout, NgramModel
from tallyhouse.llm.tasks import Batches, Texts, map_batches, iter_text_chunks

MAX_MAPPED_BYTES = 32 << 30

_CHUNK_BYTES = 3 << 20
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)

_REQUESTS, _REPLIES, _TOKENS = range(3)
_REQUEST_DTYPE = make_record_dtype(key="<u8", asker="<u4")
_RESPONSE_DTYPE = make_record_dtype(key="<u8", counts=("<i8", (ngrams.WORD_WIDTH,)))
_TOKEN_RECORD_DTYPE = make_record_dtype(token="<u8", doc_id="<i8", lacks_id="?")


def score_documents(
    docs: DataFrame, model: NgramModel, *, max_mapped_bytes: int = MAX_MAPPED_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training), two scores and `perplexity` for each row.

    `score` is the text's log10 probability under the model. `unigram_score` is the same under a unigram model with
    add-0.5 smoothing, a baseline that ignores word order. Null text is scored as just the end marker. Rows are scored
    independently, so null and duplicate ids pass through.

    If the model's folder is mounted and its size is at most `max_mapped_bytes`, every worker memory-maps the tables and
    no shuffle is needed. Otherwise lookups are shuffled to the tables, and each task has only one table open at a time.
    """
    docs = select_id_and_text(docs)
    if model.folder.is_mounted and model.stored_bytes <= max_mapped_bytes:
        scores = map_batches(docs, partial(_score_map_side, model), _SCORE_SCHEMA)
    else:
        scores = _score_with_shuffle(docs, model)
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


class _KeyLookup(NamedTuple):
    """Lookup keys for one table type, sorted by table and mostly deduplicated. `needed` maps each token to its key."""

    tables: np.ndarray
    keys: np.ndarray
    needed: np.ndarray
    width: int


def _build_lookups(stream: np.ndarray, layout: ShardLayout) -> Iterator[_KeyLookup]:
    """Yield the lookups needed to score a stream: words, bigrams, then histories and n-grams for each higher order."""

    def build_lookup(
        first_table: int, words: np.ndarray, keys: np.ndarray, width: int
    ) -> _KeyLookup:
        shards = layout.shard_of(words, keys)
        shard_bits = np.uint64(layout.shards.bit_length())
        sort_order = np.argsort(
            shards.view(np.uint64) << (np.uint64(64) - shard_bits) | keys >> shard_bits
        )
        is_run_start = run_start_mask(keys.take(sort_order))
        inverse_indices = np.empty(len(keys), np.int64)
        first_indices = sort_order.compress(is_run_start)
        inverse_indices[sort_order] = np.cumsum(is_run_start) - 1
        return _KeyLookup(
            first_table + shards.take(first_indices),
            keys.take(first_indices),
            inverse_indices,
            width,
        )

    yield build_lookup(0, stream, stream, ngrams.WORD_WIDTH)
    grams = ngrams.extract_ngrams(
        stream, np.flatnonzero(stream[1:] != START), layout.order
    )
    for order in range(2, layout.order + 1):
        if order > 2:
            histories = ngrams.history_keys(grams, order)
            yield build_lookup(
                layout.first_history_table(order),
                grams["word"],
                histories,
                ngrams.HISTORY_WIDTH,
            )
        yield build_lookup(
            layout.first_gram_table(order),
            grams["word"],
            ngrams.gram_keys(grams, order),
            1,
        )


def _fetch_counts(
    lookups: Iterable[_KeyLookup], open_table: Callable[[int], PackedHashTable | None]
) -> Iterator[np.ndarray]:
    for lookup in lookups:
        # Row 0 is the all-zero default for missing keys.
        counts = [np.zeros((1, lookup.width), np.int64)]
        row_indices = np.zeros(len(lookup.keys), np.int64)
        next_row = 1
        for start, length in zip(
            *(values.tolist() for values in runs(lookup.tables)), strict=True
        ):
            if table := open_table(int(lookup.tables[start])):
                matched_indices, matched_counts = table.find(
                    lookup.keys[start : start + length]
                )
                row_indices[start + matched_indices] = np.arange(
                    next_row, next_row + len(matched_indices)
                )
                next_row += len(matched_indices)
                counts.append(matched_counts[:, : lookup.width])
        yield np.concatenate(counts).take(row_indices.take(lookup.needed), axis=0)


def _compute_scores(
    model: NgramModel,
    doc_ids: pa.Array,
    stream: np.ndarray,
    open_table: Callable[[int], PackedHashTable | None],
) -> pa.RecordBatch:
    def interpolate(
        order: int,
        counts: np.ndarray,
        history_counts: np.ndarray,
        lower_order_probs: np.ndarray | float,
    ) -> np.ndarray:
        discounts = np.array([0, *model.discounts[order - 1]])
        total = history_counts[..., 0]
        mass = (
            counts
            - discounts.take(counts, mode="clip")
            + np.einsum("...i,i", history_counts, discounts) * lower_order_probs
        )
        return np.where(total > 0, mass / np.maximum(total, 1), lower_order_probs)

    lookup_results = _fetch_counts(_build_lookups(stream, model.layout), open_table)
    positions = np.flatnonzero(stream != START)
    word_counts = next(lookup_results)
    occurrences, predecessors = (
        word_counts[:, column].take(positions)
        for column in (ngrams.OCCURRENCES, ngrams.PREDECESSORS)
    )
    probs = interpolate(
        1, predecessors, np.array(model.root), 1 / (model.vocabulary + 1)
    )
    for order in range(2, model.layout.order + 1):
        history_counts = (
            next(lookup_results)
            if order > 2
            else word_counts.take(positions - 1, axis=0)[:, ngrams.AS_HISTORY]
        )
        probs = interpolate(order, next(lookup_results)[:, 0], history_counts, probs)

    unigram_probs = (occurrences + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1))
    lengths = np.diff(np.flatnonzero(stream[positions] == END), prepend=-1)
    token_metrics = (
        (occurrences > 0).astype(np.int64),
        np.log10(unigram_probs),
        np.log10(probs),
    )
    doc_totals = [
        np.add.reduceat(values, lengths_to_offsets(lengths)[:-1])
        for values in token_metrics
    ]
    return pa.record_batch(
        [doc_ids, lengths, *doc_totals],
        ["doc_id", "n_tokens", "n_known", "unigram_score", "score"],
    )


def _score_map_side(model: NgramModel, batches: Batches) -> Batches:
    open_table = cache(model.folder.open)
    for chunk in iter_text_chunks(batches, chunk_bytes=_CHUNK_BYTES):
        stream, _ = ngrams.build_token_stream(
            Texts.of(chunk["text"]), model.layout.order
        )
        yield _compute_scores(model, chunk["doc_id"], stream, open_table)


def _score_with_shuffle(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Hash-partition the documents, send each shard's key lookups to the tables, and score it from the responses."""
    doc_exchange = ShuffleExchange(
        compute_shard_count(docs.sparkSession, count_text_bytes(docs), _CHUNK_BYTES)
    )
    table_exchange = ShuffleExchange(model.layout.tables)

    def build_token_records(chunk: pa.RecordBatch) -> np.ndarray:
        stream, lengths = ngrams.build_token_stream(
            Texts.of(chunk["text"]), model.layout.order
        )
        doc_columns = (
            chunk["shard"],
            chunk["doc_id"].fill_null(0),
            chunk["doc_id"].is_null(),
        )
        shards, doc_ids, is_null_id = (
            np.repeat(column.to_numpy(zero_copy_only=False), lengths)
            for column in doc_columns
        )
        return make_records(
            _TOKEN_RECORD_DTYPE,
            shards,
            token=stream,
            doc_id=doc_ids,
            lacks_id=is_null_id,
        )

    def scatter_tokens(batches: Batches) -> Batches:
        return (
            doc_exchange.scatter(tokens, _TOKENS)
            for tokens in coalesce_arrays(
                map(build_token_records, iter_text_chunks(batches))
            )
        )

    def send_requests(shard: int, record_batches: RecordBatches) -> Batches:
        for _, tokens in record_batches:
            for lookup in _build_lookups(tokens["token"], model.layout):
                yield table_exchange.scatter(
                    make_records(
                        _REQUEST_DTYPE, lookup.tables, key=lookup.keys, asker=shard
                    ),
                    _REQUESTS,
                )

    def handle_requests(table_id: int, record_batches: RecordBatches) -> Batches:
        if table := model.folder.open(table_id):
            for _, requests in record_batches:
                matched_indices, counts = table.find(requests["key"])
                responses = make_records(
                    _RESPONSE_DTYPE,
                    requests["asker"][matched_indices],
                    key=requests["key"][matched_indices],
                )
                responses["counts"][:, : counts.shape[1]] = counts
                yield doc_exchange.scatter(responses, _REPLIES)

    def score_shard(_: int, record_batches: RecordBatches) -> Batches:
        responses = np.zeros(0, _RESPONSE_DTYPE)
        for record_type, records in record_batches:
            if record_type == _REPLIES:
                responses = np.concatenate([responses, records])
                continue
            keys, first_indices = np.unique(responses["key"], return_index=True)
            lookup_table = PackedHashTable(
                pack_table(keys, responses["counts"][first_indices])
            )
            end_records = records[records["token"] == END]
            yield _compute_scores(
                model,
                pa.array(end_records["doc_id"], mask=end_records["lacks_id"]),
                records["token"],
                lambda _: lookup_table,
            )

    sharded = docs.withColumn(
        "shard", pmod(xxhash64("doc_id", "text"), lit(doc_exchange.shards))
    )
    tokens = map_batches(sharded, scatter_tokens, BLOCK_SCHEMA)
    requests = doc_exchange.gather(
        tokens, {_TOKENS: _TOKEN_RECORD_DTYPE}, send_requests, BLOCK_SCHEMA
    )
    responses = table_exchange.gather(
        requests, {_REQUESTS: _REQUEST_DTYPE}, handle_requests, BLOCK_SCHEMA
    )
    return doc_exchange.gather(
        responses.union(tokens),
        {_REPLIES: _RESPONSE_DTYPE, _TOKENS: _TOKEN_RECORD_DTYPE},
        score_shard,
        _SCORE_SCHEMA,
    )
