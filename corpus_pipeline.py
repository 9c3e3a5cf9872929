"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input directory. All stages except the last
preserve the input schema. See each stage's operator for how it handles null and duplicate rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tallyhouse.llm import line_dedup, near_dedup, packing, quality, secret_scan
from tallyhouse.llm.documents import read_documents, checkpoint_to_storage
from tallyhouse.llm.queries import (
    BYTE_BPE_RANKS_FILE,
    END_OF_DOCUMENT_ID,
    WORD_TOKENIZER_FILE,
)
from tallyhouse.llm.vocabularies import get_vocabulary_path
from tallyhouse.session import build_session
from tallyhouse.sources.scratch import release


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return quality.filter_passing_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents that end up empty."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return near_dedup.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all detected secrets without dropping any documents."""
    return secret_scan.redact_secrets(
        docs, secret_scan.RandomnessTest(get_vocabulary_path(BYTE_BPE_RANKS_FILE))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence."""
    chunks = packing.tokenize_and_chunk(
        docs, get_vocabulary_path(WORD_TOKENIZER_FILE), end_id=END_OF_DOCUMENT_ID
    )
    return packing.pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each stage's output to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        stage_input = docs
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
        release(stage_input)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to padded training sequences."
    )
    parser.add_argument(
        "--input", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    parser.add_argument(
        "--pad-id",
        type=int,
        default=0,
        help="token id that fills a sequence up (default: 0)",
    )
    args = parser.parse_args()
    packed_chunks = run(build_session(), args.input)
    packing.assemble_sequences(packed_chunks, pad_id=args.pad_id).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
