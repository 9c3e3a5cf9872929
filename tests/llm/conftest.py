from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm.queries import BYTE_BPE_RANKS_FILE, WORD_TOKENIZER_FILE
from tallyhouse.llm.vocabularies import get_vocabulary_path


@pytest.fixture(scope="session")
def ranks_path() -> str:
    return get_vocabulary_path(BYTE_BPE_RANKS_FILE)


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return get_vocabulary_path(WORD_TOKENIZER_FILE)


@pytest.fixture(scope="session")
def sample_folder(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def sample_texts(sample_folder) -> dict[int, str | None]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
    }
