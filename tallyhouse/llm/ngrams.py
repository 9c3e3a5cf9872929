"""Hashed word n-grams, and the metadata and shard layout of a stored Kneser-Ney model.

Tokens are the words of a text with A-Z lowercased, followed by an end marker. An n-gram is stored as a 64-bit hash of
`word`, the last word of its history, and 32-bit hashes of the `next` token and the `older` words. The shorter hashes
only need to distinguish n-grams with the same `word`.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import SparkSession

from tallyhouse.llm.arrays import lengths_to_offsets, chain, hash_slices, concat_ranges
from tallyhouse.llm.exchange import make_record_dtype
from tallyhouse.llm.hash_arrays import HashTableStore
from tallyhouse.llm.tasks import Texts
from tallyhouse.sources import files

# The start and end markers are the hashes of a space and a line feed, neither of which can be a word.
START, END = hash_slices(
    np.frombuffer(b" \n", np.uint8), np.array([0, 1]), np.array([1, 2])
)

# A history stores the total count of the n-grams that extend it, and how many of them have a count of 1, 2 and 3+.
# A word stores its occurrence count and its number of distinct predecessors, followed by its history counts.
HISTORY_WIDTH = 4
OCCURRENCES = 0
PREDECESSORS = 1
AS_HISTORY = slice(2, None)
WORD_WIDTH = 2 + HISTORY_WIDTH


def make_ngram_dtype(order: int, width: int = 1) -> np.dtype:
    return make_record_dtype(
        word="<u8",
        next="<u4",
        older=("<u4", (max(order - 2, 0),)),
        counts=("<i8", (width,)),
    )


def build_token_stream(texts: Texts, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens, each text left-padded with `order - 1` start markers, and the padded lengths."""
    word_hashes, word_offsets = texts.word_hashes()
    lengths = np.diff(word_offsets) + order
    offsets = lengths_to_offsets(lengths)
    stream = np.full(offsets[-1], START)
    stream[concat_ranges(offsets[:-1] + order - 1, lengths - order)] = word_hashes
    stream[offsets[1:] - 1] = END
    return stream, lengths


def extract_ngrams(stream: np.ndarray, positions: np.ndarray, order: int) -> np.ndarray:
    """Return the n-grams whose histories end at `positions`, with counts initialized to zero."""
    grams = np.zeros(len(positions), make_ngram_dtype(order))
    grams["word"], grams["next"] = stream[positions], stream.take(
        positions + 1, mode="wrap"
    )
    for lag in range(order - 2):
        grams["older"][:, lag] = stream[positions - 1 - lag]
    return grams


def history_keys(grams: np.ndarray, order: int) -> np.ndarray:
    """Hash the `order - 1` words that precede each n-gram's next token."""
    keys = grams["word"]
    for lag in range(order - 2):
        keys = chain(keys, grams["older"][:, lag])
    return keys


def gram_keys(grams: np.ndarray, order: int) -> np.ndarray:
    return chain(~history_keys(grams, order), grams["next"])


@dataclass(frozen=True)
class ShardLayout:
    """Splits each table type into `passes` partitions by word, and each partition into `pass_shards` shards by key."""

    order: int
    passes: int
    pass_shards: int

    @property
    def shards(self) -> int:
        return self.passes * self.pass_shards

    @property
    def tables(self) -> int:
        return self.first_gram_table(self.order) + self.shards

    def pass_of(self, words: np.ndarray) -> np.ndarray:
        return (
            (words >> np.uint64(32)) * np.uint64(self.passes) >> np.uint64(32)
        ).view(np.int64)

    def shard_in_pass(self, keys: np.ndarray) -> np.ndarray:
        return (
            (keys & np.uint64(0xFFFFFFFF)) * np.uint64(self.pass_shards)
            >> np.uint64(32)
        ).view(np.int64)

    def shard_of(self, words: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return self.pass_of(words) * self.pass_shards + self.shard_in_pass(keys)

    def first_history_table(self, order: int) -> int:
        """Return the id of the first history table for `order`. Words (bigram histories) come first, then bigrams, etc."""
        return (2 * order - 4) * self.shards

    def first_gram_table(self, order: int) -> int:
        return (2 * order - 3) * self.shards


@dataclass(frozen=True)
class NgramModel:
    """A trained model's table location and global statistics."""

    folder: HashTableStore
    layout: ShardLayout
    tokens: int
    vocabulary: int
    stored_bytes: int
    # The counts for the empty history, and the discounts for counts of 1, 2 and 3+ at each order, starting from 1.
    root: list[int]
    discounts: list[list[float]]

    def save(self, spark: SparkSession) -> None:
        """Write the metadata file that `load` reads. It is written last, so its presence marks the model as complete."""
        files.create(
            spark, f"{self.folder.path}/model.json", json.dumps(asdict(self)).encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NgramModel:
        metadata = json.loads(files.read_text(spark, f"{folder}/model.json"))
        overrides = {
            "folder": HashTableStore(files.qualify_path(spark, folder)),
            "layout": ShardLayout(**metadata["layout"]),
        }
        return cls(**metadata | overrides)
