from __future__ import annotations

import hashlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.byte_bpe import Encoder, decode_ids, encode_texts
from tallyhouse.llm.pretokenizer import code_point_classes, find_pretoken_offsets
from tallyhouse.llm.queries import byte_bpe_round_trip
from tallyhouse.llm.tasks import Texts
from tallyhouse.llm.vocabularies import TOKEN_DTYPE, TokenCache, read_ranks
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, documents, generate_prose
from tests.support import collect_multiset

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXT = st.text("''''   \n\t \x1cstrevmldSé日1²!.😀", max_size=40)


@pytest.fixture(scope="module")
def library(ranks_path):
    return tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=read_ranks(ranks_path),
        special_tokens={},
    )


@pytest.fixture(scope="module")
def encoder(ranks_path):
    return Encoder(read_ranks(ranks_path), code_point_classes())


@settings(max_examples=400)
@given(st.lists(EDGE_CASE_TEXT, min_size=1, max_size=5))
def test_pretokens_match_split_pattern(texts):
    buffer = Texts.of(pa.array(texts))
    offsets = [*find_pretoken_offsets(buffer, code_point_classes()), len(buffer.data)]
    pretokens = [
        buffer.data[start:end].tobytes().decode() for start, end in pairwise(offsets)
    ]
    assert pretokens == [
        match for text in texts for match in regex.findall(SPLIT_PATTERN, text)
    ]


@settings(max_examples=300)
@given(
    st.lists(
        st.text() | EDGE_CASE_TEXT | st.text("ab=0", max_size=200),
        min_size=1,
        max_size=5,
    )
)
def test_token_ids_match_tiktoken(encoder, library, texts):
    ids, _, bounds = encoder.encode(Texts.of(pa.array(texts)))
    expected = list(map(library.encode_ordinary, texts))
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == expected


def test_small_cache_does_not_change_tokens():
    cache = TokenCache(
        lambda pretokens: (pretokens.data, np.diff(pretokens.bounds)),
        slot_bits=2,
        pool_size=300,
    )
    for seed in range(20):
        buffer = Texts.of(pa.array([generate_prose(10 * seed, seed % 3)]))
        ids, _ = cache.tokenize(buffer.data, *buffer.words()[:2])
        assert ids.tolist() == [byte for byte in buffer.data if byte != ord(" ")]


def test_edge_case_rows_round_trip(spark, ranks_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (50, "twice"), (50, "twice")]
    decoded_df = decode_ids(
        encode_texts(documents(spark, rows), ranks_path), ranks_path
    )
    assert collect_multiset(decoded_df, "doc_id", "decoded") == collect_multiset(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )


def test_offsets_match_token_byte_positions(spark, ranks_path, library):
    for doc_id, row in index_by_id(
        encode_texts(documents(spark, enumerate(EDGE_CASE_TEXTS)), ranks_path)
    ).items():
        ids = library.encode_ordinary(EDGE_CASE_TEXTS[doc_id] or "")
        offsets = list(
            accumulate(map(len, library.decode_tokens_bytes(ids)), initial=0)
        )[:-1]
        assert (row.n_tokens, np.frombuffer(row.ids, TOKEN_DTYPE).tolist()) == (
            len(ids),
            ids,
        )
        assert np.frombuffer(row.offsets, TOKEN_DTYPE).tolist() == offsets


def test_empty_table(spark, ranks_path):
    assert (
        decode_ids(encode_texts(documents(spark, {}), ranks_path), ranks_path).collect()
        == []
    )


def test_report_hashes_token_ids_and_decoded_bytes(
    spark, sample_folder, sample_texts, library
):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = np.array(library.encode_ordinary(text), TOKEN_DTYPE)
        return (
            doc_id,
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    assert collect_multiset(
        byte_bpe_round_trip(spark, sample_folder)
    ) == collect_multiset(
        build_expected_row(doc_id, text or "") for doc_id, text in sample_texts.items()
    )
