"""Build suffix and longest common prefix (LCP) arrays by induced sorting, using priority queues that spill to disk.

This follows SA-IS (Nong, Zhang and Chan, 2009) and its external-memory variant (Bingmann, Fischer and Osipov, 2013).
A suffix is L-type if it is larger than the next suffix and S-type otherwise. An S-type suffix that follows an L-type
one is leftmost S-type (LMS). Given the sorted LMS suffixes, an ascending pass sorts all L-type suffixes, since each is
one symbol followed by an already sorted suffix. A descending pass does the same for the S-type suffixes. The LMS
suffixes are sorted by recursing on a reduced text, at most half as long, with one symbol per LMS substring.

Suffixes are processed in blocks of tuples, each holding its LCP with the preceding suffix. The texts themselves are
memory-mapped. Blockwise passes work well on input made of many short texts, as is the case here. A very long run of
a single symbol would be processed one tuple at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from tallyhouse.llm.arrays import run_start_mask
from tallyhouse.llm.spill import (
    PriorityQueue,
    SpillableBuffer,
    MemoryBudget,
    stable_argsort,
)

_UNKNOWN = -1
_SMALL_PAIR_COUNT = 200


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, max_lcp: int, budget: MemoryBudget
) -> Iterator[np.ndarray]:
    """Yield all suffixes in ascending order, in blocks of two rows: positions, and LCPs capped at `max_lcp`."""
    if not len(text):
        return
    lms_positions = _find_lms_positions(text, budget)
    reduced_text, num_ranks = _build_reduced_text(
        text, alphabet_size, lms_positions, budget
    )
    if len(reduced_text) <= budget.memory_rows:
        sorted_blocks = _sort_suffixes_in_memory(reduced_text, max_lcp, budget)
    else:
        sorted_blocks = sort_suffixes(reduced_text, num_ranks, max_lcp, budget)
    yield from _induced_sort(
        text,
        alphabet_size,
        _map_to_original_text(sorted_blocks, text, lms_positions, max_lcp),
        max_lcp,
        budget,
    )


def _get_index_dtype(text: np.ndarray) -> type:
    return np.int32 if len(text) < 1 << 30 else np.int64


def _find_lms_positions(text: np.ndarray, budget: MemoryBudget) -> np.ndarray:
    """Return the LMS positions, followed by the end of the text as a sentinel that sorts before every symbol."""
    lms_positions = budget.array(len(text) // 2 + 1, _get_index_dtype(text))
    count, last_transition = 0, np.zeros(0, np.int64)
    for chunk in budget.steps(len(text) - 1):
        transitions = np.append(
            last_transition,
            np.flatnonzero(text[chunk] != text[1:][chunk]) + chunk.start,
        )
        is_l_type = text[transitions] > text[transitions + 1]
        chunk_lms = transitions[:-1].compress(is_l_type[:-1] & ~is_l_type[1:]) + 1
        lms_positions[count : count + len(chunk_lms)] = chunk_lms
        count = count + len(chunk_lms)
        last_transition = transitions[-1:]
    lms_positions[count] = len(text)
    return lms_positions[: count + 1]


def _build_reduced_text(
    text: np.ndarray,
    alphabet_size: int,
    lms_positions: np.ndarray,
    budget: MemoryBudget,
) -> tuple[np.ndarray, int]:
    """Replace each LMS substring with its rank, and return the reduced text and the number of distinct ranks.

    Induced sorting from LMS positions in arbitrary order sorts them by their LMS substrings only.
    """
    # LMS positions are never adjacent, so position // 2 is a unique key.
    lms_index_lookup = budget.array(len(text) // 2 + 1, lms_positions.dtype)
    reduced_text = budget.array(len(lms_positions) - 1, lms_positions.dtype)

    def iter_seeds() -> Iterator[np.ndarray]:
        for chunk in budget.steps(len(reduced_text)):
            lms_index_lookup[lms_positions[chunk] >> 1] = np.arange(
                chunk.start, chunk.stop
            )
            yield lms_positions[chunk][stable_argsort(text[lms_positions[chunk]])][None]

    num_ranks, prev_index = 0, len(reduced_text) - 1
    for (positions,) in _induced_sort(text, alphabet_size, iter_seeds(), 0, budget):
        lms_indices = lms_index_lookup.take(positions >> 1)
        lms_indices = lms_indices.compress(lms_positions.take(lms_indices) == positions)
        if not len(lms_indices):
            continue
        indices_with_prev = np.append(prev_index, lms_indices)
        starts = lms_positions[indices_with_prev]
        lengths = lms_positions[indices_with_prev + 1] + 1 - starts
        limits = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
        is_new = _compute_lcps(text, starts[:-1], starts[1:], 0, limits) < lengths[1:]
        reduced_text[lms_indices] = num_ranks + np.cumsum(is_new) - 1
        num_ranks = num_ranks + int(is_new.sum())
        prev_index = lms_indices[-1]
    return reduced_text, num_ranks


def _map_to_original_text(
    sorted_blocks: Iterable[np.ndarray],
    text: np.ndarray,
    lms_positions: np.ndarray,
    max_lcp: int,
) -> Iterator[np.ndarray]:
    """Map sorted suffixes of the reduced text to LMS positions, converting LCPs from LMS substrings to symbols."""
    prev_position = len(text)
    for lms_indices, reduced_lcps in sorted_blocks:
        positions = lms_positions[lms_indices]
        min_lcps = np.minimum(
            lms_positions[lms_indices + reduced_lcps] - positions, max_lcp
        )
        lcps = _compute_lcps(
            text, np.append(prev_position, positions[:-1]), positions, min_lcps, max_lcp
        )
        yield np.stack([positions, lcps], dtype=lms_positions.dtype)
        prev_position = positions[-1]


def _induced_sort(
    text: np.ndarray,
    alphabet_size: int,
    seeds: Iterable[np.ndarray],
    max_lcp: int,
    budget: MemoryBudget,
) -> Iterator[np.ndarray]:
    """Run both induction passes. If `max_lcp` is zero, blocks have no LCP row."""
    l_type_suffixes = SpillableBuffer(budget)
    for block in _induction_pass(
        text, alphabet_size, seeds, max_lcp, budget, upward=True
    ):
        l_type_suffixes.push(_drop_seeds_and_keys(block))
    all_suffixes = SpillableBuffer(budget)
    for block in _induction_pass(
        text,
        alphabet_size,
        _reverse_suffix_order(l_type_suffixes),
        max_lcp,
        budget,
        upward=False,
    ):
        all_suffixes.push(block[1:])
    return _reverse_suffix_order(all_suffixes)


def _induction_pass(
    text: np.ndarray,
    alphabet_size: int,
    seeds: Iterable[np.ndarray],
    max_lcp: int,
    budget: MemoryBudget,
    upward: bool,
) -> Iterator[np.ndarray]:
    """Pop suffixes in order, pushing the suffix that starts one position earlier if it sorts later in this pass.

    Each tuple is (key, position, LCP). The key is twice the rank of the first symbol in the direction of the pass,
    plus one for a seed, because seeds sort after induced suffixes with the same first symbol.
    """
    index_dtype = _get_index_dtype(text)

    def compute_keys(positions: np.ndarray) -> np.ndarray:
        doubled = text.take(positions).astype(index_dtype) * 2
        return doubled if upward else 2 * (alphabet_size - 1) - doubled

    queue = PriorityQueue(budget, 2 * alphabet_size)
    if upward:
        last_suffix = np.array([[len(text) - 1], [_UNKNOWN]], index_dtype)[
            : 2 if max_lcp else 1
        ]
        queue.push(np.vstack([compute_keys(last_suffix[0]), last_suffix]))
    for block in seeds:
        queue.push(np.vstack([compute_keys(block[0]) + 1, block]))

    prev_position = len(text)
    while queue.rows:
        block = queue.pop()
        new_keys = compute_keys(block[1] - 1)
        should_induce = (new_keys >= block[0]) & (block[1] > 0)
        if block[0, 0] != block[0, -1]:
            # Defer a tuple if an earlier one induces a suffix that sorts between the two.
            min_induced_keys = np.minimum.accumulate(
                np.where(should_induce, new_keys, 2 * alphabet_size)
            )
            num_ready = 1 + np.count_nonzero(block[0, 1:] <= min_induced_keys[:-1])
            queue.put_back(block[:, num_ready:])
            block = block[:, :num_ready]
            should_induce = should_induce[:num_ready]

        source_indices = np.flatnonzero(should_induce)
        source_indices = source_indices.take(
            stable_argsort(new_keys.take(source_indices))
        )
        induced = np.empty((len(block), len(source_indices)), index_dtype)
        induced[0], induced[1] = (
            new_keys.take(source_indices),
            block[1].take(source_indices) - 1,
        )
        if max_lcp:
            _fill_boundary_lcps(text, block, prev_position, max_lcp)
            induced[2] = _compute_induced_lcps(
                block[2], source_indices, induced[0], max_lcp
            )
        queue.push(induced)
        prev_position = block[1, -1]
        yield block


def _fill_boundary_lcps(
    text: np.ndarray, block: np.ndarray, prev_position: int, max_lcp: int
) -> None:
    """Compute LCPs directly from the text for the few adjacent suffixes that were not enqueued together."""
    boundaries = np.flatnonzero(run_start_mask(block[0]) | (block[2] == _UNKNOWN))
    predecessors = np.where(boundaries > 0, block[1][boundaries - 1], prev_position)
    block[2][boundaries] = _compute_lcps(
        text, predecessors, block[1][boundaries], 0, max_lcp
    )


def _compute_induced_lcps(
    lcps: np.ndarray, source_indices: np.ndarray, new_keys: np.ndarray, max_lcp: int
) -> np.ndarray:
    """Compute the LCP of suffixes induced with the same key as one plus the minimum LCP between their sources."""
    induced_lcps = np.full(len(source_indices), _UNKNOWN)
    if len(source_indices) > 1:
        range_minima = np.minimum.reduceat(
            np.append(lcps, 0).astype(np.min_scalar_type(max_lcp)), source_indices + 1
        )[:-1]
        induced_lcps[1:] = np.minimum(range_minima, max_lcp - 1) + 1
        induced_lcps[run_start_mask(new_keys)] = _UNKNOWN
    return induced_lcps


def _drop_seeds_and_keys(block: np.ndarray) -> np.ndarray:
    """Drop the seeds and the key row. LCPs stay valid because the suffix after a seed starts with a different symbol."""
    return block[1:].compress(block[0] & 1 == 0, axis=1)


def _reverse_suffix_order(buffer: SpillableBuffer) -> Iterator[np.ndarray]:
    """Yield the buffered suffixes in reverse, shifting LCPs by one so that each still refers to the preceding suffix."""
    carry = 0
    for block in buffer.drain(backwards=True):
        if len(block) > 1:
            block[1], carry = np.append(carry, block[1, :-1]), block[1, -1]
        yield block


def _sort_suffixes_in_memory(
    text: np.ndarray, max_lcp: int, budget: MemoryBudget
) -> Iterator[np.ndarray]:
    """Sort suffixes by prefix doubling, re-sorting only those still tied. This is the base case of the recursion."""
    size = len(text)
    suffix_array = np.arange(size)
    ranks = np.append(text.astype(np.int64) + 1, 0)
    tied = np.arange(size)
    suffixes = np.arange(size)
    prefix_length = 1
    while len(tied):
        keys = ranks.take(suffixes) * (size + 1) + ranks.take(
            suffixes + prefix_length, mode="clip"
        )
        sort_indices = np.argsort(keys)
        suffix_array[tied] = suffixes = suffixes.take(sort_indices)
        is_first = run_start_mask(keys.take(sort_indices))
        ranks[suffixes] = np.maximum.accumulate(tied * is_first) + 1
        still_tied = np.flatnonzero(~(is_first & np.append(is_first[1:], True)))
        tied = tied.take(still_tied)
        suffixes = suffixes.take(still_tied)
        prefix_length = 2 * prefix_length
    for chunk in budget.steps(size):
        predecessors = np.append(
            suffix_array[chunk.start - 1] if chunk.start else size,
            suffix_array[chunk][:-1],
        )
        yield np.stack(
            [
                suffix_array[chunk],
                _compute_lcps(text, predecessors, suffix_array[chunk], 0, max_lcp),
            ]
        )


def _compute_lcps(
    text: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_lcp: np.ndarray | int,
    max_lcp: np.ndarray | int,
) -> np.ndarray:
    """Return the LCP of each pair of suffixes, starting from the known lower bound `min_lcp` and capped at `max_lcp`."""
    limits = np.minimum(len(text) - np.maximum(left, right), max_lcp)
    lcps = np.minimum(min_lcp, limits).astype(np.int64)
    active = np.flatnonzero(lcps < limits)
    cursors, offsets = (left + lcps).take(active), (right - left).take(active)
    ends = (left + limits).take(active)
    # While many pairs are active, advance one symbol at a time and filter out finished pairs every few steps.
    while len(active) > _SMALL_PAIR_COUNT:
        for _ in range(4):
            is_equal = text.take(cursors, mode="clip") == text.take(
                cursors + offsets, mode="clip"
            )
            cursors += is_equal
        lcps[active] = cursors - left.take(active)
        unfinished = np.flatnonzero(is_equal & (cursors < ends))
        active, cursors, offsets, ends = (
            values.take(unfinished) for values in (active, cursors, offsets, ends)
        )

    lookahead = cursors[:, None] + np.arange((ends - cursors).max(initial=0) + 1)
    is_mismatch = text.take(lookahead, mode="clip") != text.take(
        lookahead + offsets[:, None], mode="clip"
    )
    is_mismatch[:, -1] = True
    lcps[active] += is_mismatch.argmax(axis=1)
    return np.minimum(lcps, limits)
