"""Tests for secret scanning. All keys, passwords and digests in this file are fake."""

from __future__ import annotations

import hashlib
import random
import re
import string

import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm.queries import secret_spans
from tallyhouse.llm.secret_scan import (
    RandomnessTest,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tallyhouse.llm.vocabularies import read_ranks
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, documents
from tests.support import collect_multiset

FAKE_API_KEY = "q7Xv2LmZ9pR4tKc8WbN1yHs6"


def reference_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.ASCII | re.I)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def randomness(ranks_path):
    return RandomnessTest(ranks_path)


@pytest.fixture(scope="module")
def scanner(ranks_path, randomness):
    return SecretScanner(read_ranks(ranks_path), randomness)


def test_pattern_spans_match_regex_reference(spark, randomness):
    rng = random.Random(3)
    fragments = [
        "ToKen",
        "toKen",
        "ſecret",
        "api_key=",
        "passwd",
        ": ",
        "=",
        '"',
        "😀",
        "ab12",
        "AKIA",
        "Z9" * 8,
        "0f" * 11,
    ]
    texts = dict(
        enumerate(
            EDGE_CASE_TEXTS
            + ["".join(rng.choices(fragments, k=25)) for _ in range(300)]
        )
    )
    for doc_id, row in index_by_id(
        find_secrets(documents(spark, texts), randomness)
    ).items():
        assert [
            tuple(span) for span in row.spans if span.kind != "random"
        ] == reference_secret_spans(texts[doc_id])
        assert [span.start for span in row.spans] == sorted(
            span.start for span in row.spans
        )


@pytest.mark.parametrize(
    "alphabet",
    [string.ascii_letters + string.digits + extra for extra in ("", "+/", "-_")]
    + [string.ascii_lowercase + string.digits],
)
def test_detects_random_keys_with_high_recall(scanner, alphabet):
    rng = random.Random(4)
    assert (
        sum(
            scanner.is_random("".join(rng.choices(alphabet, k=32))) for _ in range(1000)
        )
        >= 970
    )


@pytest.mark.parametrize("alphabet", [string.ascii_lowercase, string.ascii_uppercase])
@pytest.mark.parametrize(
    "form",
    [
        "#" * 32,
        "12" + "#" * 28 + "34",
        "-".join(["#" * 5] * 6),
        "_".join(["#" * 8] * 4),
        "service_" + "#" * 32,
    ],
)
def test_detects_single_case_keys(scanner, alphabet, form):
    rng = random.Random(5)
    assert (
        sum(
            scanner.is_random(re.sub("#", lambda _: rng.choice(alphabet), form))
            for _ in range(1000)
        )
        >= 950
    )


def test_redacts_single_case_key(spark, randomness):
    # This key is fake test data.
    docs = documents(
        spark, {1: "use qxvzkjwpmfhgtrbdnlcyqzxk for internationalization_settings"}
    )
    assert collect_multiset(
        redact_secrets(docs, randomness, "[X]"), "text"
    ) == collect_multiset([("use [X] for internationalization_settings",)])


@pytest.mark.parametrize(
    "harmless",
    [
        "Donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean",
        "donaudampfschifffahrtsgesellschaft",
        "DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT",
        "DEFAULT_CONNECTION_TIMEOUT_SECONDS",
        "how-to-bake-sourdough-bread-at-home",
        "parseHTTPResponse2Json_v2_x86_64",
        "usr/lib/x86_64-linux-gnu/libssl3",
        "0CC175B9C0F1B6A831C399E269772661",
        "sha384-" + FAKE_API_KEY,
        "123e4567-e89b-12d3-a456-426614174000",
        "com/orders/123e4567-e89b-12d3-a456-426614174000/items",
        "2025-01-31T10-15-00Z_000123",
    ],
)
def test_identifiers_and_digests_are_not_flagged_as_random(scanner, harmless):
    assert not scanner.is_random(harmless)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, randomness):
    text_with_secrets = f'é😀 {FAKE_API_KEY} and token = "{"ab12" * 10}".'
    docs = documents(
        spark,
        [
            (1, text_with_secrets),
            (1, text_with_secrets),
            (None, "clean"),
            (3, None),
            (4, ""),
        ],
    )
    docs = docs.withColumn("n_chars", lit(0).cast("long"))
    result = redact_secrets(docs, randomness, "[X]")
    assert result.dtypes == docs.dtypes
    assert collect_multiset(result, "doc_id", "text", "n_chars") == collect_multiset(
        [
            *[(1, 'é😀 [X] and [X]".', 16)] * 2,
            (None, "clean", 5),
            (3, None, None),
            (4, "", 0),
        ]
    )


def test_empty_table(spark, randomness):
    assert find_secrets(documents(spark, {}), randomness).collect() == []


def test_report_span_hashes_and_counts_match_reference(
    spark, sample_folder, sample_texts
):
    rows = index_by_id(secret_spans(spark, sample_folder))
    for doc_id, text in sample_texts.items():
        spans = reference_secret_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (
            rows[doc_id].base_sha256
            == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert rows[doc_id].n_assign + rows[doc_id].n_access + rows[
            doc_id
        ].n_hex == len(spans)
