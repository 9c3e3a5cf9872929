"""Load the vocabulary files of public tokenizers and cache tokenization results."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, hash_slices, concat_ranges
from tallyhouse.llm.tasks import Texts

# Token ids are stored as little-endian unsigned 32-bit integers, which a trainer can memory-map without parsing.
TOKEN_DTYPE = np.dtype("<u4")

# Maps byte strings to their concatenated token ids and the token count of each string.
TokenizeFunction = Callable[[Texts], tuple[np.ndarray, np.ndarray]]


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a `.tiktoken` file into a mapping from token to rank. A token's rank is also its id."""
    lines = filter(None, Path(path).read_bytes().splitlines())
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


class TokenCache:
    """Caches the token ids of recent text slices by 64-bit hash, so that repeated words are rarely tokenized again.

    The cache is direct-mapped: each hash has one slot, and a new entry evicts the previous one. The whole cache is
    cleared when the token id pool is full.
    """

    def __init__(
        self, tokenize: TokenizeFunction, slot_bits: int = 22, pool_size: int = 1 << 23
    ) -> None:
        self._tokenize = tokenize
        self._shift = np.uint64(64 - slot_bits)
        self._slots = np.zeros(
            1 << slot_bits, [("hash", "u8"), ("place", "i4"), ("count", "i4")]
        )
        self._pool_size = pool_size
        self._pool = np.empty(2 * pool_size, TOKEN_DTYPE)
        self._used = 0

    def tokenize(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the slices `data[start:end]`, and each slice's offsets into them."""
        if self._used > self._pool_size:
            self._slots[:], self._used = 0, 0
        hashes = hash_slices(data, starts, ends)
        entries = self._slots.take((hashes >> self._shift).view(np.int64))
        misses = np.flatnonzero(entries["hash"] != hashes)
        if len(misses):
            new_hashes, first_indices, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            entries.put(
                misses,
                self._learn(
                    new_hashes,
                    data,
                    starts[misses[first_indices]],
                    ends[misses[first_indices]],
                ).take(inverse),
            )
        return self._pool[
            concat_ranges(entries["place"], entries["count"])
        ], lengths_to_offsets(entries["count"])

    def _learn(
        self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        ids, counts = self._tokenize(
            Texts(
                data[concat_ranges(starts, ends - starts)],
                lengths_to_offsets(ends - starts),
            )
        )
        entries = np.empty(len(hashes), self._slots.dtype)
        entries["hash"], entries["place"], entries["count"] = (
            hashes,
            self._used + lengths_to_offsets(counts)[:-1],
            counts,
        )
        if self._used + len(ids) > len(self._pool):
            self._pool = np.resize(self._pool, self._used + len(ids))
        self._pool[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        self._slots.put((hashes >> self._shift).view(np.int64), entries)
        return entries
