"""Exact deduplication by progressive refinement: compare lengths, then prefix hashes, then full-text hashes."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from tallyhouse.llm.documents import (
    WHITESPACE_CHARS,
    select_id_and_text,
    checkpoint_to_storage,
)
from tallyhouse.operators.joins import skewed_lookup_join

# Maximum size of the broadcast bitmap in 64-bit words, regardless of corpus size.
BITMAP_WORDS = 1 << 20
_BITS_PER_ID = 16

_COARSE_KEY_COLUMNS = ["n_bytes", "prefix_hash"]


def single_spaced(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The regex skips single spaces, by far the most common run."""
    return regexp_replace(text, rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " ")


def find_exact_duplicates(
    docs: DataFrame,
    *,
    normalise: Callable[[Column], Column] = single_spaced,
    prefix_chars: int = 64,
    measures: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size` and `kept` for each row of `docs`.

    Rows are grouped by normalised text, and the smallest id in each group, `keep_id`, is kept. Null text is treated
    as empty. Identical rows all count towards `group_size` and get the same result. A row with a null id also
    counts, but is kept only if every id in its group is null. Each entry in `measures` adds a column computed from
    the normalised text.

    Rows with a unique length, or a unique length and prefix, can't be duplicates. Only the remaining candidates
    have their full text hashed, in a second scan. Text is never shuffled.
    """
    measures = measures or {}

    def compute_fingerprints(df: DataFrame, *extra_columns: Column) -> DataFrame:
        text = col("text")
        return df.select("doc_id", normalise(text).alias("text")).select(
            "doc_id",
            octet_length(text).alias("n_bytes"),
            xxhash64(substring(text, 1, prefix_chars)).alias("prefix_hash"),
            *(
                measure(text).alias(f"measure_{name}")
                for name, measure in measures.items()
            ),
            *extra_columns,
        )

    docs = select_id_and_text(docs)
    fingerprints = checkpoint_to_storage(compute_fingerprints(docs))
    same_length = skewed_lookup_join(
        fingerprints,
        _find_duplicate_keys(fingerprints, ["n_bytes"]),
        "n_bytes",
        "left_semi",
    )
    duplicate_keys = checkpoint_to_storage(
        _find_duplicate_keys(same_length, _COARSE_KEY_COLUMNS)
    )
    unique_docs = skewed_lookup_join(
        fingerprints, duplicate_keys, _COARSE_KEY_COLUMNS, "left_anti"
    )

    candidates = _prefilter_by_id_bitmap(
        docs,
        skewed_lookup_join(
            fingerprints, duplicate_keys, _COARSE_KEY_COLUMNS, "left_semi"
        ).select("doc_id"),
    )
    hashed = compute_fingerprints(
        candidates, unhex(sha2("text", 256)).alias("full_hash")
    )
    hashed = checkpoint_to_storage(
        skewed_lookup_join(hashed, duplicate_keys, _COARSE_KEY_COLUMNS, "left_semi")
    )
    hash_groups = hashed.groupBy("full_hash").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )

    return (
        skewed_lookup_join(hashed, hash_groups, "full_hash", "inner")
        .drop("full_hash")
        .unionByName(
            unique_docs.withColumns(
                {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
            )
        )
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
            *(col(f"measure_{name}").alias(name) for name in measures),
        )
    )


def _find_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).count().filter("count > 1").select(*keys)


def _prefilter_by_id_bitmap(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter `docs` to `ids` during the scan using a size-bounded broadcast bitmap. May return false positives."""
    n_words = min(ids.count() * _BITS_PER_ID // 64 + 1, BITMAP_WORDS)
    word_index = expr(f"pmod(shiftright(xxhash64(doc_id), 6), {n_words})").alias("word")
    bit_mask = expr("shiftleft(1L, CAST(xxhash64(doc_id) & 63 AS INT))")
    bitmap = ids.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    return (
        docs.select("*", word_index)
        .join(broadcast(bitmap), "word")
        .filter(col("bits").bitwiseAND(bit_mask) != 0)
    )
