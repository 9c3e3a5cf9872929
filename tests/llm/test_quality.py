from __future__ import annotations

import random
import re
from collections import Counter

from tallyhouse.llm.quality import (
    QualityRule,
    filter_passing_documents,
    build_quality_report,
)
from tallyhouse.llm.queries import quality_verdicts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_prose,
    split_words,
)
from tests.support import (
    collect_multiset,
    collect_dict,
    get_physical_plan,
    collect_tuples,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_quality_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(
            rng.choices(["a ", "b ", "#\n", " \n", "\r\n"], [6, 6, 1, 1, 1], k=size)
        )
        for size in range(60)
    ]
    texts = dict(enumerate(EDGE_CASE_TEXTS + random_texts))
    result = build_quality_report(documents(spark, texts))
    assert collect_multiset(result, "doc_id", *COUNT_COLUMNS) == collect_multiset(
        (doc_id, *reference_quality_counts(text)) for doc_id, text in texts.items()
    )


def test_each_rule_flags_only_its_own_violation(spark):
    # Synthetic text, deliberately corrupted to violate one rule at a time.
    words = generate_prose(90, seed=1).split()
    lines = [" ".join(words[start : start + 15]) for start in range(0, 90, 15)]
    failing_texts = {
        "too_short": " ".join(words[:9]),
        "repeated_phrases": " ".join(words + words[:20]),
        "word_length": " ".join(word * 4 if len(word) == 6 else word for word in words),
        "symbols": " ".join(words) + " ##########",
        "few_letters": " ".join(f"{word} {i:08d}" for i, word in enumerate(words)),
        "capitals": " ".join(
            word.upper() if len(word) == 6 else word for word in words
        ),
        "exclamations": " ".join(
            f"{word}!" if len(word) == 6 else word for word in words
        ),
        "few_stop_words": " ".join(word for word in words if len(word) == 6),
        "repeated_lines": "\n".join(line + "\nmenu" * 3 for line in lines),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line}..." for line in lines),
    }
    result = build_quality_report(
        documents(spark, enumerate(["\n".join(lines), *failing_texts.values()]))
    )
    assert collect_dict(result, "doc_id", "broken_rules") == dict(
        enumerate([[], *([rule_name] for rule_name in failing_texts)])
    )


def test_bounds_are_inclusive_and_rules_are_configurable(spark):
    docs = documents(spark, {1: "a b", 2: "a b c", 3: "a b c d", 4: "a"})
    size_rule = QualityRule("size", "n_words", at_least=2, at_most=3)
    assert sorted(
        collect_tuples(filter_passing_documents(docs, [size_rule]), "doc_id")
    ) == [(1,), (2,)]
    assert filter_passing_documents(docs, []).count() == 4


def test_filter_returns_passing_rows_unchanged(spark):
    passing_text = generate_prose(30, seed=2)
    docs = documents(
        spark,
        [
            (1, passing_text),
            (1, passing_text),
            (None, passing_text),
            (2, None),
            (3, ""),
        ],
    )
    assert collect_multiset(filter_passing_documents(docs)) == collect_multiset(
        docs.filter(docs.text == passing_text)
    )
    assert filter_passing_documents(documents(spark, {})).collect() == []


def test_report_matches_reference_without_shuffles_or_python_udfs(
    spark, sample_folder, sample_texts
):
    result = quality_verdicts(spark, sample_folder)
    rows = index_by_id(result)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result))
    for doc_id, text in sample_texts.items():
        row = rows[doc_id]
        assert tuple(row[name] for name in COUNT_COLUMNS) == reference_quality_counts(
            text
        )
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )


def test_verdicts_agree_with_human_labels(spark, data_dir):
    labels = spark.read.parquet(str(data_dir / "sf0.01" / "labels.parquet"))
    labeled_df = (
        quality_verdicts(spark, str(data_dir / "sf0.01"))
        .filter("n_words >= 10")
        .join(labels, "doc_id")
    )
    confusion_matrix = collect_multiset(labeled_df, "quality", "kept")
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
