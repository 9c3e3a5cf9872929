from __future__ import annotations

import os
import random
from itertools import pairwise

import pytest

from tallyhouse.llm.line_dedup import dedup_lines, drop_repeated_lines
from tallyhouse.llm.prefix_doubling import build_suffix_array
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, documents
from tests.support import collect_multiset, collect_dict


def reference_line_dedup(
    texts: dict[int, str | None], min_lines: int, min_chars: int
) -> dict[int, str]:
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        nonblank_indices = [
            i for i, line in enumerate(lines) if line.strip(" \t\v\f\r")
        ]
        deleted = set()
        for start in range(len(nonblank_indices)):
            for end in range(start + min_lines, len(nonblank_indices) + 1):
                run = tuple(
                    lines[i].strip(" \t\v\f\r") for i in nonblank_indices[start:end]
                )
                if run in seen and sum(map(len, run)) >= min_chars:
                    deleted.update(nonblank_indices[start:end])
                seen.add(run)
        deleted.update(
            i
            for a, b in list(pairwise(nonblank_indices))
            if {a, b} <= deleted
            for i in range(a, b)
        )
        result[doc_id] = "\n".join(
            line for i, line in enumerate(lines) if i not in deleted
        )
    return result


def test_suffix_array_matches_naive_sort(spark):
    rng = random.Random(8)
    base_text = "".join(rng.choices("ab", k=45))
    texts = [
        base_text,
        base_text,
        base_text[:7] + "c",
        base_text[:43] + "c",
        "a" * 40,
        "c",
    ]
    texts += ["".join(rng.choices("ab", k=9)) for _ in range(9)]
    rows = [
        (doc_id, pos, len(text) - pos, text[pos])
        for doc_id, text in enumerate(texts)
        for pos in range(len(text))
    ]
    symbols = spark.createDataFrame(
        rows, "doc_id long, at int, length int, symbol string"
    )
    ranks, entries, _ = build_suffix_array(symbols, ["symbol"])

    # Any symbol ordering is valid, so remap the alphabet to the ordering the suffix array used.
    alphabet = dict.fromkeys(
        texts[row.doc_id][row.at] for row in ranks.orderBy("rank").collect()
    )
    texts = [text.translate(str.maketrans("".join(alphabet), "abc")) for text in texts]
    suffixes = sorted(texts[doc_id][pos:] for doc_id, pos, _, _ in rows)
    assert collect_multiset(ranks) == collect_multiset(
        (doc_id, pos, suffixes.index(texts[doc_id][pos:])) for doc_id, pos, _, _ in rows
    )
    assert collect_multiset(entries, "rank", "copies", "lcp") == collect_multiset(
        (
            suffixes.index(suffix),
            suffixes.count(suffix),
            len(os.path.commonprefix([previous, suffix])),
        )
        for previous, suffix in pairwise(["", *sorted(set(suffixes))])
    )


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 0), (1, 20), (3, 0)])
def test_deduplicated_texts_match_reference(spark, min_lines, min_chars):
    rng = random.Random(9)
    boilerplate = [
        "ok",
        "menu",
        " menu\r",
        "about us",
        "",
        " ",
        "a line that counts by itself",
        "élan vital",
    ]

    def generate_text(index: int) -> str:
        return "\n".join(
            [
                *rng.choices(boilerplate, k=rng.randrange(9)),
                f"own {index}",
                *rng.choices(boilerplate, k=5),
            ]
        )

    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *map(generate_text, range(150))]
    texts = dict(
        zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts, strict=True)
    )
    result = dedup_lines(
        documents(spark, texts), min_lines=min_lines, min_chars=min_chars
    )
    assert collect_dict(result, "doc_id", "text") == reference_line_dedup(
        texts, min_lines, min_chars
    )


def test_runs_are_maximal_and_emptied_documents_are_dropped(spark):
    first = "the first of two long lines"
    second = "the second of two long lines"
    rows = [
        (1, first),
        (1, first),
        (2, second),
        (3, f"top\n{first}\n\n{second}\nend"),
        (4, f"{first}\n"),
        (5, None),
    ]
    docs = documents(spark, [*rows, (None, "no id")])
    assert [tuple(run) for run in index_by_id(dedup_lines(docs))[3].runs] == [(1, 3)]
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    assert collect_dict(deduped_df, "doc_id", "text") == {
        1: first,
        2: second,
        3: "top\nend",
        5: None,
    }


def test_removes_short_duplicate_lines_regardless_of_frequency(spark):
    footer = "All rights reserved"
    unique_texts = {
        doc_id: f"the text of document {doc_id} alone" for doc_id in range(90)
    }
    last_lines = {**dict.fromkeys(range(0, 90, 3), footer), 1: "Ok.", 2: "Ok."}
    texts = unique_texts | {
        doc_id: f"{unique_texts[doc_id]}\n{last_line}"
        for doc_id, last_line in last_lines.items()
    }
    expected = unique_texts | {0: texts[0], 1: texts[1]}
    for dedup_fn in (dedup_lines, drop_repeated_lines):
        assert (
            collect_dict(dedup_fn(documents(spark, texts)), "doc_id", "text")
            == expected
        )


def test_empty_table(spark):
    assert dedup_lines(documents(spark, {})).collect() == []
