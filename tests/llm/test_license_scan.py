from __future__ import annotations

import random
import re

import pytest

from tallyhouse.llm.license_scan import (
    LICENSE_TEMPLATES,
    LicenseTemplate,
    scan_licenses,
)
from tallyhouse.llm.queries import BASE_PHRASES, license_labels
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    lowercase_ascii,
    generate_prose,
)

GPL_TEMPLATE = next(
    template for template in LICENSE_TEMPLATES if template.label == "gpl"
)


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def reference_phrase_positions(text: str | None, phrases: tuple[str, ...]) -> list[int]:
    words = split_normalized_words(text)
    tokenized_phrases = [phrase.split() for phrase in phrases]
    return [
        i
        for i in range(len(words))
        for phrase in tokenized_phrases
        if words[i : i + len(phrase)] == phrase
    ]


def test_finds_all_exact_matches_including_overlaps(spark):
    rng = random.Random(5)
    phrases = ("a b a b", "a a a", "b k a a b")
    random_texts = [
        "".join(
            rng.choices(["a ", "A-", "b\n", "K_", "K ", "é"], [5, 5, 8, 2, 1, 1], k=80)
        )
        for _ in range(60)
    ]
    texts = dict(enumerate(EDGE_CASE_TEXTS + random_texts))
    rows = index_by_id(
        scan_licenses(
            documents(spark, texts),
            [LicenseTemplate("any", phrase) for phrase in phrases],
        )
    )
    for doc_id, text in texts.items():
        assert rows[doc_id].n_words == len(split_normalized_words(text))
        assert [
            span.start for span in rows[doc_id].spans
        ] == reference_phrase_positions(text, phrases)


def test_finds_edited_notices_across_nearby_alignment_diagonals(spark):
    words = GPL_TEMPLATE.words
    variants = {
        1: words,
        2: [*words[:9], "really", "truly", *words[9:18], *words[19:]],
        3: words + words,
        4: words[:14],
        5: words[14:] + words[:14],
        6: [*words[:14], generate_prose(100, seed=1), *words[14:]],
    }
    texts = {
        doc_id: f"{generate_prose(20, seed=2)} {' '.join(variant)} {generate_prose(9, seed=3)}"
        for doc_id, variant in variants.items()
    }
    rows = index_by_id(scan_licenses(documents(spark, texts), [GPL_TEMPLATE]))
    n_words = len(words)
    assert {
        doc_id: [(span.start, span.end, span.score) for span in row.spans]
        for doc_id, row in rows.items()
    } == {
        1: [(20, 20 + n_words, 1.0)],
        2: [(20, 21 + n_words, (n_words - 1) / n_words)],
        3: [(20, 20 + n_words, 1.0), (20 + n_words, 20 + 2 * n_words, 1.0)],
        4: [],
        5: [],
        6: [],
    }


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    rows = index_by_id(
        scan_licenses(
            documents(
                spark, [(1, "CC BY-NC"), (1, "CC BY-NC"), (1, None), (None, "CC BY-SA")]
            )
        )
    )
    assert {
        doc_id: [span.label for span in row.spans] for doc_id, row in rows.items()
    } == {1: ["cc-by-nc"]}
    assert scan_licenses(documents(spark, {})).collect() == []


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="3 words or more"):
        scan_licenses(documents(spark, {}), [LicenseTemplate("short", "public domain")])


def test_report_base_phrase_positions_match_reference(
    spark, sample_folder, sample_texts
):
    rows = index_by_id(license_labels(spark, sample_folder))
    assert any(row.n_base for row in rows.values())
    for doc_id, text in sample_texts.items():
        row, positions = rows[doc_id], reference_phrase_positions(text, BASE_PHRASES)
        assert row.n_base == len(positions)
        assert (row.first_word, row.last_word) == (
            min(positions, default=None),
            max(positions, default=None),
        )
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert bool(row.base_labels) == bool(positions)
        assert bool(row.labels) == (row.score > 0)
