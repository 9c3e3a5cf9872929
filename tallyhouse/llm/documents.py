"""Helpers for the documents table and column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    max_by,
    octet_length,
    struct,
    transform,
)

from tallyhouse.sources.scratch import materialize

# Space, tab, line feed, vertical tab, form feed and carriage return, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Clean up shuffle files once an intermediate table is written. Also use short plan descriptions, because Spark
# retains one for every executed query and they accumulate in iterative jobs.
_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.ui.explainMode": "simple",
}


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/documents.parquet")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` with nulls replaced by empty strings."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id` and keep the row with the lexicographically greatest text for each id.

    Uniqueness is checked on the id column alone, so no text is shuffled if the ids are already unique.
    """
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs_with_id
    return (
        docs_with_id.groupBy("doc_id")
        .agg(max_by(struct("*"), text_or_empty()).alias("row"))
        .select("row.*")
    )


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and recompute `n_chars` if that column exists."""
    updated_docs = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated_docs
    return updated_docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def count_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row regardless of how often or where `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and read it back, immediately cleaning up the upstream shuffle files."""
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _STEP_SPARK_CONF}
    try:
        for name, value in _STEP_SPARK_CONF.items():
            conf.set(name, value)
        return materialize(df)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)
