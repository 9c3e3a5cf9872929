"""Pack tokenized documents into fixed-length training sequences with little padding and few splits.

A document is split into chunks only if it exceeds the sequence length. A cutting-stock plan over the histogram of chunk
lengths decides which lengths share a sequence, and the n-th chunk of each length fills the plan's n-th slot for that
length. Only the histogram and the plan, both bounded by the sequence length, are held on the driver.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
    when,
)
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges
from tallyhouse.llm.cutting_stock import CuttingPattern, plan_bins
from tallyhouse.llm.documents import (
    select_id_and_text,
    deduplicate_by_id,
    checkpoint_to_storage,
)
from tallyhouse.llm.tasks import (
    Batches,
    Texts,
    get_or_create_in_worker,
    map_batches,
    iter_text_chunks,
)
from tallyhouse.llm.vocabularies import TOKEN_DTYPE, TokenCache
from tallyhouse.operators.running import add_running_totals

SEQUENCE_LENGTH = 2048

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_COLUMNS = ("size", "first_rank", "end_rank", "first_sequence", "copies")
_TOKENIZER_BATCH_SIZE = 256


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into chunks of at most `sequence_length` tokens.

    Each chunk has a `doc_id`, a `start` offset within the document's `doc_tokens` tokens, a `length`, and its `ids` as
    little-endian unsigned 32-bit integers. Null or empty text yields one chunk containing only `end_id`. Rows with a
    null id are dropped, and duplicate ids resolve to the greatest text.

    `tokenizer_path` points to a `tokenizers` library file. The tokenizer must discard whitespace and split letters from
    punctuation, since words are tokenized individually and cached. Invalid UTF-8 is decoded as replacement characters.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    run_id = uuid.uuid4().hex

    def tokenize_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        cache = get_or_create_in_worker(
            run_id,
            lambda: _build_token_cache(Tokenizer.from_str(tokenizer_broadcast.value)),
        )
        for batch in iter_text_chunks(batches):
            texts = Texts.of(batch["text"])
            starts, ends = _find_pretoken_bounds(texts)
            token_ids, word_offsets = cache.tokenize(texts.data, starts, ends)
            doc_offsets = word_offsets[np.searchsorted(starts, texts.bounds)]
            yield _build_chunk_batch(
                batch["doc_id"],
                np.insert(token_ids, doc_offsets[1:], end_id),
                np.diff(doc_offsets) + 1,
                sequence_length,
            )

    return map_batches(
        deduplicate_by_id(select_id_and_text(docs)), tokenize_batches, _CHUNK_SCHEMA
    )


def _find_pretoken_bounds(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets, splitting off a trailing comma or period after a-z so a word is cached once."""
    starts, ends, _ = texts.words()
    last_byte = texts.data.take(ends - 1)
    previous_byte = texts.data.take(ends - 2)
    ends_with_punctuation = (last_byte == ord(",")) | (last_byte == ord("."))
    split_indices = np.flatnonzero(
        ends_with_punctuation
        & (previous_byte - np.uint8(ord("a")) < 26)
        & (ends - starts > 1)
    )
    return np.insert(starts, split_indices + 1, ends[split_indices] - 1), np.insert(
        ends, split_indices, ends[split_indices] - 1
    )


def _validate_tokenizer(tokenizer: Tokenizer) -> None:
    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    if encode("one  two,\nthree.") != [
        token for part in ("one", "two", ",", "three", ".") for token in encode(part)
    ]:
        raise ValueError(
            "packing needs a tokenizer that drops white space and parts letters from punctuation"
        )


def _build_token_cache(tokenizer: Tokenizer) -> TokenCache:
    tokenizer.no_truncation()
    tokenizer.no_padding()
    _validate_tokenizer(tokenizer)

    def tokenize(pretokens: Texts) -> tuple[np.ndarray, np.ndarray]:
        words = [
            word.decode(errors="replace") for word in pretokens.to_arrow().to_pylist()
        ]
        token_ids, token_counts = [], []
        for start in range(0, len(words), _TOKENIZER_BATCH_SIZE):
            word_batch = words[start : start + _TOKENIZER_BATCH_SIZE]
            encoded = tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            token_ids += encoded.ids
            token_counts.append(
                np.bincount(
                    np.array(encoded.word_ids, np.int64), minlength=len(word_batch)
                )
            )
        return np.array(token_ids, TOKEN_DTYPE), np.concatenate(token_counts)

    return TokenCache(tokenize)


def _build_chunk_batch(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_tokens: np.ndarray,
    sequence_length: int,
) -> pa.RecordBatch:
    chunk_counts = -(-doc_tokens // sequence_length)
    doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    starts = concat_ranges(0, chunk_counts) * sequence_length
    lengths = np.minimum(doc_tokens[doc_indices] - starts, sequence_length)
    serialized_ids = Texts(
        token_ids.view(np.uint8), lengths_to_offsets(lengths) * TOKEN_DTYPE.itemsize
    ).to_arrow()
    columns = [
        doc_ids.take(doc_indices),
        starts,
        lengths,
        doc_tokens[doc_indices],
        serialized_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])


def pack_chunks(
    chunks: DataFrame, *, sequence_length: int = SEQUENCE_LENGTH, grain: int = 8
) -> DataFrame:
    """Add a `sequence_id` and an `offset` within that sequence to each chunk, both zero-based and without gaps.

    Each chunk must have a `length` from 1 to `sequence_length`. Chunks are keyed and ranked by `doc_id` and `start`, so
    the result doesn't depend on partitioning. For planning, lengths are rounded up to a multiple of `grain` tokens,
    which keeps the linear program small but wastes about `grain / 2` tokens per chunk on average.
    """
    if sequence_length % grain:
        raise ValueError(
            f"the grain, {grain}, must divide the sequence length, {sequence_length}"
        )
    chunks = checkpoint_to_storage(chunks.drop("sequence_id", "offset"))
    chunk_sizes = chunks.select(
        "doc_id", "start", "length", ceil(col("length") / grain).alias("size")
    )

    demand = np.zeros(sequence_length // grain, np.int64)
    valid_size = when(col("length").between(1, sequence_length), col("size"))
    for size, count in chunk_sizes.groupBy(valid_size).count().collect():
        if size is None:
            raise ValueError(
                f"{count} pieces don't have a length from 1 to {sequence_length}"
            )
        demand[size - 1] = count
    slots = _build_slot_table(chunks.sparkSession, plan_bins(demand))

    ranked = add_running_totals(
        chunk_sizes, ["size"], ["doc_id", "start"], {"rank": lit(1)}
    )
    assigned = (
        ranked.join(broadcast(slots), "size")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "doc_id",
            "start",
            "length",
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        )
    )
    cumulative_window = (
        Window.partitionBy("sequence_id")
        .orderBy("doc_id", "start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = assigned.withColumn(
        "offset", F.sum("length").over(cumulative_window) - col("length")
    ).drop("length")
    return chunks.join(with_offsets, ["doc_id", "start"])


def _build_slot_table(spark: SparkSession, plan: Counter[CuttingPattern]) -> DataFrame:
    """Map each size in each pattern to the range of one-based ranks that fills its sequences, `copies` per sequence."""
    rows = []
    assigned_counts = Counter()
    next_sequence_id = 0
    for pattern, num_bins in sorted(plan.items(), reverse=True):
        for size, copies in Counter(pattern).items():
            rows.append(
                (
                    size,
                    assigned_counts[size] + 1,
                    assigned_counts[size] + 1 + copies * num_bins,
                    next_sequence_id,
                    copies,
                )
            )
            assigned_counts[size] += copies * num_bins
        next_sequence_id += num_bins
    return spark.createDataFrame(
        pa.table(
            list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
            list(_SLOT_COLUMNS),
        )
    )


def assemble_sequences(
    packed_chunks: DataFrame, *, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per `sequence_id` with `ids` padded to full length and chunk metadata (`pieces`) for attention masks."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, TOKEN_DTYPE).tobytes())
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            rpad(
                concatenated_ids, sequence_length * TOKEN_DTYPE.itemsize, padding
            ).alias("ids"),
            transform("parts", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
        )
    )
