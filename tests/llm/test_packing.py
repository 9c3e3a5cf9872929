from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tallyhouse.llm.cutting_stock import plan_bins, solve_lp_relaxation
from tallyhouse.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from tallyhouse.llm.queries import packed_pieces
from tallyhouse.llm.vocabularies import TOKEN_DTYPE, get_vocabulary_path
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import collect_multiset


@pytest.fixture(scope="module")
def ids_of(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def get_sequence_lengths(chunks: list) -> list[int]:
    """Return the token count of each sequence, asserting that sequence IDs and offsets are contiguous."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1_000, 10**11]), min_size=1, max_size=24)
)
def test_bin_plan_assigns_every_item_exactly_once(demand):
    assigned_counts = Counter()
    for pattern, n_bins in plan_bins(np.array(demand)).items():
        assert sum(pattern) <= len(demand)
        assigned_counts.update({size: n_bins * pattern.count(size) for size in pattern})
    assert [assigned_counts[size] for size in range(1, len(demand) + 1)] == demand


def test_column_generation_finds_optimum_where_first_fit_decreasing_fails():
    # First-fit decreasing needs 11,000 bins for this demand.
    demand = np.zeros(100, np.int64)
    demand[[51 - 1, 27 - 1, 26 - 1, 23 - 1]] = 6_000, 6_000, 6_000, 12_000
    assert solve_lp_relaxation(demand, gap=1e-9)[1].sum() == pytest.approx(9_000)
    assert plan_bins(demand) == {(51, 26, 23): 6_000, (27, 27, 23, 23): 3_000}


def test_packed_sequences_round_trip_every_document(spark, tokenizer_path, ids_of):
    texts = dict(
        enumerate(EDGE_CASE_TEXTS + [generate_prose(size, size) for size in range(40)])
    )
    docs = documents(spark, [*texts.items(), (None, "no id"), (4, texts[4]), (4, None)])
    chunks = tokenize_and_chunk(docs, tokenizer_path, end_id=1, sequence_length=64)
    packed = pack_chunks(chunks, sequence_length=64, grain=1)
    assert max(get_sequence_lengths(packed.collect())) <= 64

    reconstructed = defaultdict(dict)
    for sequence in assemble_sequences(
        packed, pad_id=70_000, sequence_length=64
    ).collect():
        token_ids = np.frombuffer(sequence.ids, TOKEN_DTYPE).tolist()
        n_tokens = sum(chunk.length for chunk in sequence.pieces)
        assert token_ids[n_tokens:] == [70_000] * (64 - n_tokens)
        for chunk in sequence.pieces:
            reconstructed[chunk.doc_id].update(
                enumerate(
                    token_ids[chunk.offset : chunk.offset + chunk.length], chunk.start
                )
            )
    assert reconstructed == {
        doc_id: dict(enumerate(ids_of(text))) for doc_id, text in texts.items()
    }


def test_packing_is_near_optimal_and_independent_of_partitioning_with_skewed_lengths(
    spark,
):
    length_expr = "IF(id % 3 = 0, 700, pmod(xxhash64(id), 1500) + 1) AS length"
    chunks = spark.range(20_000).selectExpr(
        "id AS doc_id", "0L AS start", length_expr, "'unrelated' AS size", "0 AS offset"
    )
    packed = pack_chunks(chunks).collect()
    sequence_lengths = get_sequence_lengths(packed)
    assert max(sequence_lengths) <= 2048
    # Lower bound: with lengths rounded up as in the plan, floor(3 * length / 2049) sums to at most 2 per sequence.
    rounded_lengths = (-(-chunk.length // 8) * 8 for chunk in packed)
    assert (
        len(sequence_lengths)
        <= 1.002 * sum(3 * length // 2049 for length in rounded_lengths) / 2
    )
    assert collect_multiset(pack_chunks(chunks.repartition(5))) == collect_multiset(
        packed
    )


def test_empty_table(spark, tokenizer_path):
    assert (
        pack_chunks(
            tokenize_and_chunk(documents(spark, {}), tokenizer_path, end_id=1)
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizer_and_oversized_chunk(spark):
    with pytest.raises(PythonException, match="drops white space"):
        tokenize_and_chunk(
            documents(spark, {1: ""}),
            get_vocabulary_path("byte_bpe_50k.json"),
            end_id=1,
        ).collect()
    with pytest.raises(ValueError, match="from 1 to 2048"):
        pack_chunks(spark.sql("SELECT 1L AS doc_id, 0L AS start, 2049L AS length"))


def test_report_covers_every_token_exactly_once(
    spark, sample_folder, sample_texts, ids_of
):
    chunks = packed_pieces(spark, sample_folder).collect()
    assert max(get_sequence_lengths(chunks)) <= 2048
    tokens_by_doc = {
        doc_id: np.array(ids_of(text), TOKEN_DTYPE)
        for doc_id, text in sample_texts.items()
    }
    covered_counts = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (chunk.start, chunk.doc_tokens) == (
            covered_counts[chunk.doc_id],
            len(tokens_by_doc[chunk.doc_id]),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            tokens_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        covered_counts[chunk.doc_id] += chunk.length
    assert covered_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
