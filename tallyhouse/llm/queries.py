"""Queries that run each operator with its production settings on the full `documents` table in a directory.

The results are audit reports with counts and digests instead of texts and token ids, so they can be compared row
by row across runs or against an independent implementation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from tallyhouse.llm import (
    byte_bpe,
    exact_dedup,
    kneser_ney,
    license_scan,
    line_dedup,
    near_dedup,
    packing,
    perplexity,
    quality,
    secret_scan,
    substring_dedup,
)
from tallyhouse.llm.documents import read_documents
from tallyhouse.llm.vocabularies import get_vocabulary_path

BYTE_BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

# These rules and license phrases are reported separately because they can be expressed in plain SQL.
BASE_RULES = ("too_short", "repeated_phrases")
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and return each text with removed run and line counts."""
    num_removed_lines = aggregate(
        "runs", lit(0), lambda acc, run: acc + run["last_line"] - run["first_line"] + 1
    )
    return line_dedup.dedup_lines(read_documents(spark, sf_dir)).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        num_removed_lines.cast("long").alias("n_removed_lines"),
        "text",
    )


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each text, returning its token count and digests of the token ids and decoded bytes."""
    ranks_path = get_vocabulary_path(BYTE_BPE_RANKS_FILE)
    decoded_df = byte_bpe.decode_ids(
        byte_bpe.encode_texts(read_documents(spark, sf_dir), ranks_path), ranks_path
    )
    return decoded_df.select(
        "doc_id",
        expr("octet_length(ids) DIV 4").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.75."""
    return near_dedup.find_near_duplicates(read_documents(spark, sf_dir))


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license labels, highest match score, and first and last `BASE_PHRASES` positions."""
    templates = license_scan.LICENSE_TEMPLATES
    base_template_ids = [
        index
        for index, template in enumerate(templates)
        if " ".join(template.words) in BASE_PHRASES
    ]
    scanned_df = license_scan.scan_licenses(read_documents(spark, sf_dir), templates)
    base_spans = F.filter(
        "spans", lambda span: span["template"].isin(base_template_ids)
    )

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    return scanned_df.select(
        "doc_id",
        "n_words",
        size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans["start"]).alias("first_word"),
        array_max(base_spans["start"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(col("spans")).alias("labels"),
        coalesce(array_max("spans.score"), lit(0.0)).alias("score"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    docs_df = read_documents(spark, sf_dir)
    chunks_df = packing.tokenize_and_chunk(
        docs_df, get_vocabulary_path(WORD_TOKENIZER_FILE), end_id=END_OF_DOCUMENT_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack_chunks(
        chunks_df.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's main statistics, whether it passes the quality rules, and which rules it fails."""
    return quality.build_quality_report(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("broken_rules", lit(list(BASE_RULES))).alias("base_failed"),
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on all but a 20% holdout set."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    docs_df = read_documents(spark, sf_dir)
    model = kneser_ney.train_model(docs_df.filter(~is_held_out))
    return perplexity.score_documents(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans as `kind:start:end`, with counts and a digest of the regex-detected ones."""
    randomness_test = secret_scan.RandomnessTest(
        get_vocabulary_path(BYTE_BPE_RANKS_FILE)
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return secret_scan.find_secrets(
        read_documents(spark, sf_dir), randomness_test
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.SECRET_PATTERNS
        ),
        sha2(format_spans(filter_spans(*secret_scan.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group after whitespace normalization, with a digest of that text."""
    measures = {"text_sha256": lambda text: sha2(text, 256)}
    return exact_dedup.find_exact_duplicates(
        read_documents(spark, sf_dir), measures=measures
    )


def deduplicated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in an earlier document, returning counts and a digest of the remaining text."""
    num_removed_bytes = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return substring_dedup.remove_duplicate_substrings(
        read_documents(spark, sf_dir)
    ).select(
        "doc_id",
        "n_bytes",
        num_removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
