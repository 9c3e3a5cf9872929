from __future__ import annotations

import hashlib
import random
import re

import pytest

from tallyhouse.llm.queries import deduplicated_substrings
from tallyhouse.llm.spill import MemoryBudget
from tallyhouse.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, documents, generate_prose
from tests.support import collect_multiset


def reference_substring_dedup(
    texts: dict[int, str | None], min_bytes: int
) -> dict[int, tuple[int, list[tuple], bytes]]:
    seen_windows, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [
            data[start : start + min_bytes]
            for start in range(len(data) - min_bytes + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen_windows:
                duplicate_mask[start : start + min_bytes] = b"x" * min_bytes
        seen_windows.update(windows)
        deduped = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        result[doc_id] = (
            len(data),
            [run.span() for run in re.finditer(b"x+", duplicate_mask)],
            deduped,
        )
    return result


def run_substring_dedup(
    spark, rows, **options
) -> dict[int, tuple[int, list[tuple], bytes]]:
    rows_by_id = index_by_id(
        remove_duplicate_substrings(documents(spark, rows), **options)
    )
    return {
        doc_id: (row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for doc_id, row in rows_by_id.items()
    }


@pytest.mark.parametrize(
    "options",
    [
        {"min_bytes": 50},
        {"min_bytes": 9},
        {
            "min_bytes": 50,
            "shard_segments": 40,
            "space": MemoryBudget(memory_rows=150, block_rows=20),
        },
    ],
    ids=["usual", "short windows", "hot anchors and spills"],
)
def test_removed_spans_match_reference(spark, options):
    rng = random.Random(6)
    source = generate_prose(150, seed=1)

    def sample_excerpt() -> str:
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(30, 120)] + rng.choice(
            ["", "é", source[:45]]
        )

    texts = [
        *EDGE_CASE_TEXTS[:-2],
        "x" * 300,
        "x" * 49,
        "x" * 50,
        *(sample_excerpt() + sample_excerpt() for _ in range(100)),
    ]
    texts = dict(
        zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts, strict=True)
    )
    assert run_substring_dedup(spark, texts, **options) == reference_substring_dedup(
        texts, options["min_bytes"]
    )


def test_ignores_matches_spanning_documents_and_repeats_within_a_document(spark):
    text = generate_prose(40, seed=3).replace("ä", "a")
    rows = [
        (1, text[:40]),
        (2, text[40:80]),
        (3, text[:80] * 2),
        (3, text[:80] * 2),
        (None, text),
        (9, text),
    ]
    spans_by_doc = {
        doc_id: spans
        for doc_id, (_, spans, _) in run_substring_dedup(spark, rows).items()
    }
    assert spans_by_doc == {1: [], 2: [], 3: [], 9: [(0, 80)]}


def test_very_long_texts(spark):
    long_text = generate_prose(110_000, seed=4)
    texts = {
        1: long_text[:400_000] + "y" * 100_000,
        2: None,
        3: "y" * 70_000 + long_text,
    }
    assert run_substring_dedup(spark, texts) == reference_substring_dedup(texts, 50)


def test_empty_table(spark):
    assert run_substring_dedup(spark, {}) == {}


def test_report_text_hashes_and_counts_match_reference(
    spark, sample_folder, sample_texts
):
    assert collect_multiset(
        deduplicated_substrings(spark, sample_folder)
    ) == collect_multiset(
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, (n_bytes, spans, deduped) in reference_substring_dedup(
            sample_texts, 50
        ).items()
    )
