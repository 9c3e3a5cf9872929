"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t\r\n\x0b\x0c",
    "one",
    "\x00",
    "no break spaces\u0085here\x1c\x1f",
    "İstanbul Kelvin ΟΔΟΣ straße é ́ 𝔘𝔫𝔦 😀😀 日本語のテキスト",
    "it's 'tis they'RE we'll ''ve !'s <|endoftext|> 12,345.67 ²³ Ⅳ",
    "x" * 20_000,
    "to and fro " * 2_000,
]

# Extra input columns whose names collide with the operators' output and intermediate columns.
CLASHING_COLUMNS = (
    "kept keep_id count rank hash value size start length offset ids spans words n_words row line at "
    "sequence_id component_id score cuts shard"
).split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(
    spark: SparkSession, rows: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame of `(doc_id, text)` rows plus all columns in `CLASHING_COLUMNS`."""
    rows = list(rows.items() if isinstance(rows, Mapping) else rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{
            name: pa.array(["unrelated"] * len(rows), pa.string())
            for name in CLASHING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def generate_prose(word_count: int, seed: int) -> str:
    """Generate text of random pseudo-words, with an English stop word as every third word."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        if position % 3 == 1:
            return rng.choice(["the", "of", "and", "to", "with"])
        return "".join(
            rng.choice("bdgklmnprst") + rng.choice("aeiouä") for _ in range(3)
        )

    return " ".join(map(generate_word, range(word_count)))


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def index_by_id(df: DataFrame) -> dict[int, Row]:
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows), "doc_id repeats"
    return rows_by_id
