"""NumPy helpers for ragged arrays, stored as slices of one flat array, and for 64-bit hashing of the slices."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous slices with the given lengths, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from its predecessor."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    starts = np.flatnonzero(run_start_mask(values))
    return starts, np.diff(starts, append=len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def chain(hashes: np.ndarray, values: np.ndarray | np.uint64) -> np.ndarray:
    """Combine each running sequence hash with the next value in its sequence."""
    return mix64(hashes * GOLDEN_RATIO_64 + values)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded, little-endian uint64 at every byte offset of `data`, including the end offset."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each `data[start:end]`."""
    words = sliding_uint64_view(data)
    lengths = ends - starts
    hashes = (
        mix64(words[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
        + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )

    long_indices = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_indices] - 1) >> 3
    offsets = concat_ranges(1, tail_counts) << 3
    positions = np.repeat(starts[long_indices], tail_counts) + offsets
    tail_words = words[positions] & _LOW_BYTE_MASKS.take(
        np.repeat(ends[long_indices], tail_counts) - positions, mode="clip"
    )
    hashes[long_indices] += np.add.reduceat(
        chain(mix64(tail_words), ~offsets.astype(np.uint64)),
        lengths_to_offsets(tail_counts)[:-1],
    )
    return hashes
