from __future__ import annotations

from unittest import mock

from pyspark.sql.functions import trim

from tallyhouse.catalog import get_reference_sql
from tallyhouse.llm import exact_dedup
from tallyhouse.llm.exact_dedup import find_exact_duplicates
from tallyhouse.llm.queries import exact_duplicate_groups
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import collect_multiset, collect_dict, run_sql


def test_report_matches_reference_sql(spark, sample_folder):
    result = exact_duplicate_groups(spark, sample_folder)
    columns, expected = run_sql(
        get_reference_sql("exact_duplicate_groups"), sample_folder
    )
    assert (result.columns, collect_multiset(result)) == (
        columns,
        collect_multiset(expected),
    )


def test_each_stage_distinguishes_texts_and_normalizes_only_whitespace(spark):
    prefix = "p" * 100
    texts = {
        9: "a b",
        3: "a \t\n b",
        4: " a b",
        5: "A b",
        6: prefix + "x",
        7: prefix + "y",
        8: prefix + "x",
    }
    result = find_exact_duplicates(documents(spark, texts))
    assert collect_dict(result, "doc_id", "keep_id") == {
        9: 3,
        3: 3,
        4: 4,
        5: 5,
        6: 6,
        7: 7,
        8: 6,
    }


def test_saturated_bitmap_does_not_change_results(spark):
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS[1:], *EDGE_CASE_TEXTS[1:], *map(str, range(300))])
    )
    with mock.patch.object(exact_dedup, "BITMAP_WORDS", 1):
        result = find_exact_duplicates(documents(spark, texts), normalise=trim)
    min_id_by_text = {
        text.strip(" "): doc_id for doc_id, text in reversed(texts.items())
    }
    assert collect_dict(result, "doc_id", "keep_id") == {
        doc_id: min_id_by_text[text.strip(" ")] for doc_id, text in texts.items()
    }


def test_handles_nulls_and_duplicate_rows(spark):
    rows = [(2, None), (1, ""), (5, "a"), (5, "a"), (None, "a"), (None, "alone")]
    assert collect_multiset(
        find_exact_duplicates(documents(spark, rows))
    ) == collect_multiset(
        [
            (2, 1, 2, False),
            (1, 1, 2, True),
            *[(5, 5, 3, True)] * 2,
            (None, 5, 3, False),
            (None, None, 1, True),
        ]
    )


def test_empty_table(spark):
    assert find_exact_duplicates(documents(spark, {})).collect() == []
