from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm.vocabularies import TOKEN_DTYPE
from tests.llm.corpora import CLASHING_COLUMNS, generate_prose

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_chars": pa.int64(),
        **dict.fromkeys(CLASHING_COLUMNS, pa.string()),
    }
)


def run_pipeline(spark, folder, rows: list[tuple]) -> list:
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], SCHEMA
    )
    pq.write_table(table, folder / "documents.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_pipeline_applies_all_stages(spark, tmp_path, tokenizer_path):
    footer = "Follow us on the web and in the news"
    text_a, text_b, text_c, long_text = (
        generate_prose(word_count, seed=word_count) for word_count in (80, 81, 82, 1500)
    )
    rows = [
        (1, f"{text_a}\n{footer}"),
        (1, f"{text_a}\n{footer}"),
        (2, f"{text_b}\n{footer}"),
        (3, "### buy now ###"),
        (4, text_b),
        (5, f"{text_a} indeed"),
        # Dummy password, not a real credential.
        (6, f"{text_c} password=hunter2hunter2"),
        (7, long_text),
        (8, None),
        (9, ""),
        (None, generate_prose(60, seed=60)),
    ]
    tokens_by_doc: dict[int, list[int]] = {}
    for segment in sorted(
        run_pipeline(spark, tmp_path, rows), key=lambda segment: segment.start
    ):
        assert segment.offset + segment.length <= 2048
        tokens_by_doc.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, TOKEN_DTYPE).tolist()
        )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = {
        1: f"{text_a}\n{footer}",
        2: text_b,
        6: f"{text_c} [SECRET]",
        7: long_text,
    }
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in expected.items()
    }


def test_empty_table(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []) == []
