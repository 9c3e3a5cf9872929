from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tallyhouse.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tallyhouse.llm.queries import near_duplicate_groups
from tallyhouse.llm.sketches import SimilarityConfig
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lowercase_ascii,
    generate_prose,
    split_words,
)
from tests.support import collect_multiset


def reference_near_dedup(texts: dict[int, str | None]) -> list[tuple]:
    def build_shingles(words: list[str]) -> set:
        return (
            {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
            if words
            else set()
        )

    shingles = {
        doc_id: build_shingles(split_words(lowercase_ascii(text)))
        for doc_id, text in texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        if shingles[a] and 4 * len(shingles[a] & shingles[b]) >= 3 * len(
            shingles[a] | shingles[b]
        ):
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return [
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def test_groups_match_all_pairs_reference(spark):
    rng = random.Random(7)

    def replace_random_words(text: str, n_edits: int) -> str:
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
        return " ".join(words)

    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "one two", "to and fro " * 3]
    for size in (12, 40, 130, 600):
        variants = [generate_prose(size, seed=size)]
        for _ in range(40):
            variants.append(
                replace_random_words(
                    rng.choice(variants), rng.randrange(size // 25 + 2)
                )
            )
        texts += variants
    texts += [
        f"{generate_prose(60, seed=1)} {generate_prose(suffix_size, seed=100 + suffix_size)}"
        for suffix_size in range(1, 40)
    ]
    texts = dict(
        zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts, strict=True)
    )

    assert collect_multiset(
        find_near_duplicates(documents(spark, texts), tile_rows=8)
    ) == collect_multiset(reference_near_dedup(texts))


def test_threshold_is_inclusive_and_nulls_and_duplicate_rows_are_handled(spark):
    first = generate_prose(404, seed=1).split()
    second = generate_prose(404, seed=2).split()
    rows = [
        (1, " ".join(first)),
        (2, " ".join(first[:304])),
        (3, " ".join(second)),
        (4, " ".join(second[:303])),
    ]
    docs = documents(spark, [*rows, rows[0], (None, "no id"), (5, None), (6, None)])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_multiset(deduped_df) == collect_multiset(
        docs.filter("doc_id <> 2").distinct()
    )


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, {})).collect() == []


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(threshold=Fraction(1, 10), sketch_size=16)


def test_report_matches_all_pairs_reference(spark, sample_folder, sample_texts):
    assert collect_multiset(
        near_duplicate_groups(spark, sample_folder)
    ) == collect_multiset(reference_near_dedup(sample_texts))
