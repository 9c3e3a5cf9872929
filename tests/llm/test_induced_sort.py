from __future__ import annotations

import os
import tracemalloc
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.induced_sort import sort_suffixes
from tallyhouse.llm.spill import PriorityQueue, MemoryBudget, sort_block_by_key
from tests.llm.corpora import generate_prose

SMALL_WORKSPACE = MemoryBudget(memory_rows=3, block_rows=5)


def reference_suffix_sort(text: bytes, max_lcp: int) -> list[list[int]]:
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    pairs = pairwise([len(text), *suffix_array])
    return [
        suffix_array,
        [
            len(os.path.commonprefix([text[a : a + max_lcp], text[b : b + max_lcp]]))
            for a, b in pairs
        ],
    ]


def run_suffix_sort(text: bytes, max_lcp: int, budget: MemoryBudget) -> list[list[int]]:
    blocks = sort_suffixes(np.frombuffer(text, np.uint8), 256, max_lcp, budget)
    return np.hstack([np.zeros((2, 0), int), *blocks]).tolist()


@settings(max_examples=200)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"ab", b"aab", b"\x00", b"\xff", b"abcabc"]),
        max_size=60,
    ).map(b"".join),
    st.sampled_from([1, 4, 300]),
    st.sampled_from([SMALL_WORKSPACE, MemoryBudget()]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(text, max_lcp, budget):
    assert run_suffix_sort(text, max_lcp, budget) == reference_suffix_sort(
        text, max_lcp
    )


@pytest.mark.parametrize(
    "space",
    [
        MemoryBudget(memory_rows=50, block_rows=8),
        MemoryBudget(200, 500),
        MemoryBudget(),
    ],
)
def test_recursion_handles_large_alphabets(space):
    text = (
        generate_prose(900, seed=1)
        + generate_prose(300, seed=2) * 2
        + generate_prose(500, seed=1)
    ).encode()
    assert run_suffix_sort(text, 50, space) == reference_suffix_sort(text, 50)


def test_peak_memory_stays_well_below_suffix_array_size():
    text = np.random.default_rng(1).integers(0, 2, 300_000, np.uint8)
    tracemalloc.start()
    try:
        suffix_count = sum(
            block.shape[1]
            for block in sort_suffixes(text, 256, 50, MemoryBudget(5_000, 1_000))
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert suffix_count == len(text)
    assert peak_bytes < 16 * len(text) / 2


def test_priority_queue_is_stable_and_returns_spilled_rows():
    keys = np.random.default_rng(2).integers(0, 1 << 20, 3_000) >> np.arange(3_000) % 20
    tuples = np.stack([keys, np.arange(len(keys))])
    queue = PriorityQueue(MemoryBudget(memory_rows=100, block_rows=30), 1 << 20)
    for block in np.array_split(tuples, 7, axis=1):
        queue.push(sort_block_by_key(block))
    popped = []
    while queue.rows:
        block = queue.pop()
        queue.put_back(block[:, 20:])
        popped.append(block[:, :20])
    assert np.array_equal(np.hstack(popped), sort_block_by_key(tuples))
