from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np
import pytest

from tallyhouse.llm.hash_arrays import PackedHashTable, pack_table
from tallyhouse.llm.kneser_ney import FALLBACK_DISCOUNTS, discounts, train_model
from tallyhouse.llm.ngrams import NgramModel
from tallyhouse.llm.perplexity import score_documents
from tallyhouse.llm.queries import language_model_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    lowercase_ascii,
    split_words,
)
from tests.support import collect_multiset, collect_tuples

START, END = "<START>", "<END>"


def tokenize(text: str | None) -> list[str]:
    return [*split_words(lowercase_ascii(text)), END]


class ReferenceKneserNeyModel:
    """Pure-Python reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: Iterable[str | None], order: int) -> None:
        self.order = order
        self.raw = Counter()
        for text in texts:
            tokens = (START, *tokenize(text))
            for end in range(2, len(tokens) + 1):
                self.raw.update(
                    tokens[start:end] for start in range(max(end - order, 0), end)
                )
        continuation_counts = Counter(ngram[1:] for ngram in self.raw)
        self.after = defaultdict(dict)
        count_of_counts = Counter()
        for ngram, count in self.raw.items():
            adjusted_count = (
                count
                if len(ngram) == order or ngram[0] == START
                else continuation_counts[ngram]
            )
            self.after[ngram[:-1]][ngram[-1]] = adjusted_count
            count_of_counts[len(ngram), adjusted_count] += 1
        self.cuts = [
            [0, *discounts(*(count_of_counts[n, count] for count in (1, 2, 3, 4)))]
            for n in range(1, order + 1)
        ]
        self.vocabulary = list(self.after[()])
        self.sums = {
            history: (
                sum(counts.values()),
                sum(
                    self.cuts[len(history)][min(count, 3)] for count in counts.values()
                ),
            )
            for history, counts in self.after.items()
        }

    def chance(self, history: tuple, token: str) -> float:
        backoff_prob = (
            self.chance(history[1:], token)
            if history
            else 1 / (len(self.vocabulary) + 1)
        )
        if history not in self.sums:
            return backoff_prob
        (total, discount_mass), count = self.sums[history], self.after[history].get(
            token, 0
        )
        return (
            count
            - self.cuts[len(history)][min(count, 3)]
            + discount_mass * backoff_prob
        ) / total

    def score(self, text: str | None) -> float:
        tokens = (START, *tokenize(text))
        positions = range(1, len(tokens))
        return sum(
            math.log10(self.chance(tokens[max(i - self.order + 1, 0) : i], tokens[i]))
            for i in positions
        )


def generate_markov_texts(count: int, seed: int) -> list[str]:
    """Generate random texts from a first-order Markov chain over words."""
    rng = random.Random(seed)

    def generate_text() -> str:
        word_ids = [0]
        for _ in range(rng.randrange(25)):
            word_ids.append((word_ids[-1] * 7 + int(rng.paretovariate(1.1))) % 150)
        return " ".join(f"{rng.choice('wW')}{word_id}" for word_id in word_ids[1:])

    return [generate_text() for _ in range(count)]


def test_discounts_match_published_formula():
    assert discounts(100, 50, 20, 10) == pytest.approx([0.5, 1.4, 2.0])
    assert discounts(5, 0, 0, 0) == discounts(10, 1, 50, 1) == FALLBACK_DISCOUNTS


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNeyModel(generate_markov_texts(100, seed=1), 3)
    for history in [(), (START,), (START, "w1"), ("w1", "w8"), ("never", "seen")]:
        assert sum(
            model.chance(history, token) for token in [*model.vocabulary, "unknown"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "passes"), [(3, 2), (5, 1)])
def test_scores_match_reference_with_and_without_memory_mapping(
    spark, tmp_path, order, passes
):
    training_texts = [*generate_markov_texts(300, seed=1), *EDGE_CASE_TEXTS]
    texts = dict(
        enumerate(
            [
                *generate_markov_texts(40, seed=2),
                *training_texts[:10],
                *EDGE_CASE_TEXTS,
                "quite unknown words",
            ]
        )
    )
    train_model(
        documents(spark, [(None, text) for text in training_texts]),
        str(tmp_path / "a model"),
        order=order,
        passes=passes,
    )
    model = NgramModel.load(spark, str(tmp_path / "a model"))
    reference = ReferenceKneserNeyModel(training_texts, order)

    docs = documents(spark, [*texts.items(), (None, "w1 w8"), (0, texts[0])])
    mmap_rows = score_documents(docs, model).collect()
    assert len(mmap_rows) == len(texts) + 2
    for row in mmap_rows:
        assert row.score == pytest.approx(
            reference.score(texts.get(row.doc_id, "w1 w8")), rel=1e-9
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
    held_out_rows = [row for row in mmap_rows if row.doc_id in range(40)]
    assert sum(row.score for row in held_out_rows) > 0.6 * sum(
        row.unigram_score for row in held_out_rows
    )
    assert collect_multiset(
        score_documents(docs, model, max_mapped_bytes=0)
    ) == collect_multiset(mmap_rows)


def test_handles_empty_input_and_rejects_existing_output_dir(spark, tmp_path):
    empty_df = documents(spark, {})
    model = train_model(empty_df, passes=1)
    assert collect_tuples(score_documents(documents(spark, {1: "a b"}), model)) == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
    assert score_documents(empty_df, model).collect() == []
    with pytest.raises(FileExistsError):
        train_model(empty_df, str(tmp_path))


@pytest.mark.parametrize("size", [0, 1, 50, 20_000])
def test_packed_hash_table_finds_only_stored_keys(size):
    rng = np.random.default_rng(size)
    hashes = rng.integers(0, 2**64, 2 * size + 1, np.uint64)
    counts = rng.integers(0, 30, (size, 2)) << 35
    hit_indices, hit_counts = PackedHashTable(pack_table(hashes[:size], counts)).find(
        hashes
    )
    assert hit_indices.tolist() == list(range(size))
    assert np.array_equal(hit_counts, counts)


def test_report_trains_only_on_training_folds(spark, sample_folder, sample_texts):
    held_out_ids = {
        doc_id for doc_id in sample_texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    train_counts = Counter(
        token
        for doc_id in sample_texts.keys() - held_out_ids
        for token in tokenize(sample_texts[doc_id])
    )
    rows = index_by_id(language_model_scores(spark, sample_folder))
    total = train_counts.total()
    for doc_id, text in sample_texts.items():
        counts = [train_counts[token] for token in tokenize(text)]
        expected_score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(train_counts) + 1)))
            for count in counts
        )
        assert rows[doc_id][1:5] == (
            doc_id in held_out_ids,
            len(counts),
            sum(map(bool, counts)),
            total,
        )
        assert rows[doc_id].base_score == pytest.approx(expected_score)
