"""Word shingle sets and their bottom-k sketches (the k smallest values under a single hash function).

The k smallest values across two sketches are a uniform sample of the union of the two sets, and any sampled value
that is in both sets is also in both sketches. The fraction found in both therefore estimates the Jaccard similarity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import floor, least, lit

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    chain,
    run_start_mask,
    mix64,
    concat_ranges,
)
from tallyhouse.llm.tasks import Texts

_PADDING = np.iinfo(np.int64).max

NumericLike = int | np.ndarray | Column


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria, and the false negative probability allowed when filtering pairs by their sketches."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    sketch_size: int = 96
    miss_chance: float = 1e-9

    def __post_init__(self) -> None:
        if not isinstance(self.threshold, Fraction) or not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be a Fraction above 0, and at most 1")
        if self.unlucky_mismatches >= self.sketch_size:
            raise ValueError(
                f"sketches of {self.sketch_size} values are too small for this threshold"
            )

    @cached_property
    def unlucky_mismatches(self) -> int:
        """Binomial tail bound on the number of mismatches in a union sketch.

        A pair exactly at the threshold exceeds this bound with probability at most `miss_chance`.
        """
        size = self.sketch_size
        match_prob = self.threshold
        tail_prob = 0
        for mismatches in range(size, 0, -1):
            tail_prob += (
                math.comb(size, mismatches)
                * (1 - match_prob) ** mismatches
                * match_prob ** (size - mismatches)
            )
            if tail_prob > self.miss_chance:
                return mismatches
        return 0

    def least_overlap(self, set_size: Column) -> Column:
        """Return the minimum sketch overlap between a set of this size and any of its near duplicates."""
        numerator, denominator = self.threshold.as_integer_ratio()

        def min_overlap_for_union(union_size: Column) -> Column:
            max_mismatches = least(
                floor(union_size * (denominator - numerator) / denominator),
                lit(self.unlucky_mismatches),
            )
            return least(union_size, lit(self.sketch_size)) - max_mismatches

        return least(
            min_overlap_for_union(set_size),
            min_overlap_for_union(floor(set_size * denominator / numerator)),
        )

    def may_be_alike(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the pairs that may be near duplicates, based on their sketches.

        `left` and `right` are sketch matrices from `to_padded_matrix`, and the sizes are those of the full shingle
        sets. A pair is rejected if its union sketch has more mismatches than sampling error allows, or more than
        two near duplicates of these sizes can have in total.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        merged, is_duplicate = _merge_sorted_rows(left, right)
        is_first = ~is_duplicate & (merged != _PADDING)
        in_sketch = np.cumsum(is_first, axis=1, dtype=np.int32) <= self.sketch_size
        mismatches = np.count_nonzero(in_sketch & is_first, axis=1) - np.count_nonzero(
            in_sketch & is_duplicate, axis=1
        )
        max_mismatches = np.minimum(
            (left_sizes + right_sizes)
            * (denominator - numerator)
            // (denominator + numerator),
            self.unlucky_mismatches,
        )
        return (mismatches <= max_mismatches) & self.is_enough(
            np.minimum(left_sizes, right_sizes), left_sizes, right_sizes
        )

    def is_enough(
        self, overlap: NumericLike, left_size: NumericLike, right_size: NumericLike
    ) -> NumericLike:
        """Return whether sets of these sizes with `overlap` shingles in common meet the Jaccard threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * denominator >= (left_size + right_size - overlap) * numerator

    def are_alike(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two full shingle sets meets the threshold."""
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return overlap > 0 and self.is_enough(overlap, len(left), len(right))

    def shingle_sets(self, texts: Texts) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text.

        A text with fewer than `shingle_words` words yields a single shingle, and a text with no words yields none.
        """
        word_hashes, bounds = texts.word_hashes()
        word_counts = np.diff(bounds)
        shingle_counts = np.maximum(
            word_counts - self.shingle_words + 1, word_counts > 0
        )
        shingle_starts = concat_ranges(bounds[:-1], shingle_counts)
        text_ends = np.repeat(bounds[1:], shingle_counts)
        hashes = mix64(word_hashes[shingle_starts])
        for offset in range(1, self.shingle_words):
            hashes = chain(
                hashes,
                word_hashes.take(shingle_starts + offset, mode="clip")
                * (shingle_starts + offset < text_ends),
            )
        sorted_hashes = (
            np.sort(hashes[start:end].view(np.int64))
            for start, end in pairwise(lengths_to_offsets(shingle_counts))
        )
        return [values[run_start_mask(values)] for values in sorted_hashes]


def to_padded_matrix(column: pa.Array) -> np.ndarray:
    """Convert a list or packed binary column of hash values to a right-padded matrix with one row per entry."""
    if pa.types.is_list(column.type):
        values = column.flatten().to_numpy()
        lengths = column.value_lengths().to_numpy()
    else:
        values, lengths = unpack_sketches(column)
    matrix = np.full((len(column), lengths.max(initial=0)), _PADDING)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def unpack_sketches(sketches: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the lengths of binary-encoded sketches.

    Sketches are stored as binary because Spark transfers it much faster than arrays.
    """
    packed = Texts.of(sketches)
    return packed.data.view(np.int64), np.diff(packed.bounds) // 8


def has_common_value(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _merge_sorted_rows(left, right)[1].any(axis=1)


def _merge_sorted_rows(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each pair of rows in sorted order, and flag non-padding values that duplicate the previous value."""
    merged = np.sort(np.hstack([left, right]), axis=1)
    is_duplicate = np.zeros(merged.shape, bool)
    is_duplicate[:, 1:] = (merged[:, 1:] == merged[:, :-1]) & (
        merged[:, 1:] != _PADDING
    )
    return merged, is_duplicate
