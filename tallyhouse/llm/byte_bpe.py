"""Byte-level BPE encoding and decoding using the merge ranks from a `.tiktoken` file."""

from __future__ import annotations

import heapq
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges
from tallyhouse.llm.documents import select_id_and_text
from tallyhouse.llm.pretokenizer import code_point_classes, find_pretoken_offsets
from tallyhouse.llm.tasks import (
    Batches,
    Texts,
    get_or_create_in_worker,
    map_batches,
    iter_text_chunks,
)
from tallyhouse.llm.vocabularies import TOKEN_DTYPE, TokenCache, read_ranks

_ENCODED_SCHEMA = "doc_id long, n_tokens long, ids binary, offsets binary"


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `n_tokens`, the token `ids` and the tokens' starting byte `offsets`.

    Ids and offsets are little-endian unsigned 32-bit integers. Special tokens are not recognized and are encoded as
    ordinary text. Null text yields no tokens, and invalid UTF-8 is read as replacement characters. Rows are encoded
    independently, so null and duplicate document ids pass through.
    """
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        (read_ranks(ranks_path), code_point_classes())
    )
    run_id = uuid.uuid4().hex

    def encode(batches: Batches) -> Iterator[pa.RecordBatch]:
        encoder = get_or_create_in_worker(
            run_id, lambda: Encoder(*broadcast_tables.value)
        )
        for chunk in iter_text_chunks(batches):
            ids, offsets, bounds = encoder.encode(Texts.of(chunk["text"]))
            packed = [
                Texts(values.view(np.uint8), bounds * TOKEN_DTYPE.itemsize).to_arrow()
                for values in (ids, offsets)
            ]
            yield pa.record_batch(
                [chunk["doc_id"], np.diff(bounds), *packed],
                ["doc_id", "n_tokens", "ids", "offsets"],
            )

    return map_batches(
        select_id_and_text(docs).withColumn("text", make_valid_utf8("text")),
        encode,
        _ENCODED_SCHEMA,
    )


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's token ids, returning `doc_id`, `ids` and the `decoded` bytes.

    Any contiguous range of a document's ids can be decoded; its `offsets` give the matching byte range of the text.
    Null `ids` are treated as empty, and an out-of-vocabulary id fails the job.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(
        tuple(_build_decode_table(read_ranks(ranks_path)))
    )

    def decode(batches: Batches) -> Iterator[pa.RecordBatch]:
        vocab_bytes, vocab_offsets = broadcast_vocab.value
        vocab_lengths = np.diff(vocab_offsets)
        for chunk in iter_text_chunks(batches, "ids"):
            packed = Texts.of(chunk["ids"])
            ids = packed.data.view(TOKEN_DTYPE)
            token_lengths = vocab_lengths.take(ids)
            bounds = lengths_to_offsets(token_lengths)[
                packed.bounds // TOKEN_DTYPE.itemsize
            ]
            decoded = Texts(
                vocab_bytes[concat_ranges(vocab_offsets.take(ids), token_lengths)],
                bounds,
            )
            yield chunk.append_column("decoded", decoded.to_arrow())

    input_df = encoded.select(
        col("doc_id").cast("long"), coalesce("ids", lit(b"")).alias("ids")
    )
    return map_batches(input_df, decode, "doc_id long, ids binary, decoded binary")


def _build_decode_table(ranks: dict[bytes, int]) -> Texts:
    id_to_token = {rank: token for token, rank in ranks.items()}
    tokens = [id_to_token.get(rank, b"") for rank in range(max(id_to_token) + 1)]
    return Texts(
        np.frombuffer(b"".join(tokens), np.uint8),
        lengths_to_offsets(np.array(list(map(len, tokens)))),
    )


class Encoder:
    """BPE encoder that splits texts into pre-tokens and runs merges only on cache misses."""

    def __init__(self, ranks: dict[bytes, int], char_classes: np.ndarray) -> None:
        self._classes = char_classes
        self._lengths = np.diff(_build_decode_table(ranks).bounds)
        self._cache = TokenCache(
            lambda pretokens: _encode_pretokens(pretokens, ranks), slot_bits=21
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flat token ids, each token's byte offset in its text, and each text's bounds in the id array."""
        pretoken_offsets = np.append(
            find_pretoken_offsets(texts, self._classes), len(texts.data)
        )
        ids, pretoken_id_bounds = self._cache.tokenize(
            texts.data, pretoken_offsets[:-1], pretoken_offsets[1:]
        )
        bounds = pretoken_id_bounds[np.searchsorted(pretoken_offsets, texts.bounds)]
        offsets = lengths_to_offsets(self._lengths.take(ids))[:-1] - np.repeat(
            texts.bounds[:-1], np.diff(bounds)
        )
        return ids, offsets.astype(TOKEN_DTYPE), bounds


def _encode_pretokens(
    pretokens: Texts, ranks: dict[bytes, int]
) -> tuple[np.ndarray, np.ndarray]:
    id_lists = [
        merge_pairs(pretoken, ranks) for pretoken in pretokens.to_arrow().to_pylist()
    ]
    return np.array([rank for ids in id_lists for rank in ids], TOKEN_DTYPE), np.array(
        list(map(len, id_lists))
    )


def merge_pairs(pretoken: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode one pre-token by repeatedly merging the lowest-ranked adjacent pair, taking the leftmost on ties.

    Symbols are stored in a linked list and candidate pairs in a heap, so even very long pre-tokens take O(n log n).
    """
    if pretoken in ranks:
        return [ranks[pretoken]]
    size, get_rank = len(pretoken), ranks.get
    ends = list(range(1, size + 2))
    starts = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(pretoken[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], starts[end] = end, 0, start
        if start and (rank := get_rank(pretoken[starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, starts[start], start, end))
        if end < size and (rank := get_rank(pretoken[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, end, ends[end]))
    return [ranks[pretoken[start:end]] for start, end in enumerate(ends[:size]) if end]
