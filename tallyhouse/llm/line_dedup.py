"""Remove later occurrences of repeated runs of lines, using a suffix array over line ids.

Lines are trimmed before comparison, and blank lines are skipped. A line is removed if it belongs to a run that also
starts earlier: in a document with a smaller id, or earlier in the same document. Every repeated run qualifies,
however short or rare, unless the caller sets a `min_lines` or `min_chars` threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    crc32,
    explode,
    expr,
    flatten,
    get,
    greatest,
    lead,
    lit,
    posexplode_outer,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.documents import (
    select_id_and_text,
    let,
    deduplicate_by_id,
    checkpoint_to_storage,
    replace_text,
)
from tallyhouse.llm.prefix_doubling import build_suffix_array, with_running_sum
from tallyhouse.operators.joins import skewed_lookup_join
from tallyhouse.sources.scratch import release

MIN_LINES = 1
MIN_CHARS = 0

# A line is identified by two hashes from different algorithms, 96 bits in total.
_LINE_KEY_COLUMNS = ["hash", "checksum"]


def dedup_lines(
    docs: DataFrame, *, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return one row per document: `doc_id`, the remaining `text`, and the maximal `runs` that were removed.

    Each run has a `first_line` and `last_line`, zero-based in the original text; blank lines inside a run are removed
    with it. Null text becomes an empty string. Rows with a null id are dropped, and duplicate ids resolve to the
    greatest text.
    """
    docs = deduplicate_by_id(select_id_and_text(docs))
    joined = docs.join(
        _find_runs_to_delete(docs, min_lines, min_chars), "doc_id", "left"
    )
    runs = coalesce("runs", array().cast(joined.schema["runs"].dataType))
    return joined.select(
        "doc_id",
        _remove_line_runs(col("text"), col("runs")).alias("text"),
        runs.alias("runs"),
    )


def drop_repeated_lines(
    docs: DataFrame, *, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Deduplicate lines as `dedup_lines` does, preserving all columns and dropping documents that lose every line."""
    docs = deduplicate_by_id(docs)
    runs = _find_runs_to_delete(select_id_and_text(docs), min_lines, min_chars)
    joined = docs.select("doc_id", struct("*").alias("row")).join(
        runs, "doc_id", "left"
    )
    cleaned = joined.filter("is_emptied IS NOT TRUE").select(
        col("row")
        .withField("text", _remove_line_runs(col("row.text"), col("runs")))
        .alias("row")
    )
    return replace_text(cleaned.select("row.*"), col("text"))


def _find_runs_to_delete(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return the `runs` to delete and an `is_emptied` flag for each document that loses lines.

    The result grows with the corpus, so it is never broadcast. The shuffle hash join hint avoids sorting the texts.
    """
    lines = checkpoint_to_storage(_explode_lines(docs))
    repeated_keys = (
        lines.groupBy(*_LINE_KEY_COLUMNS).count().filter("count > 1").drop("count")
    )
    symbols = checkpoint_to_storage(
        _split_into_sequences(
            skewed_lookup_join(lines, repeated_keys, _LINE_KEY_COLUMNS, "left_semi"),
            min_lines,
            min_chars,
        )
    )
    release(lines)

    ranks, suffix_array, band_width = build_suffix_array(symbols, _LINE_KEY_COLUMNS)
    suffix_array = suffix_array.join(
        symbols.select("doc_id", "at", "shortest", "longest"), ["doc_id", "at"]
    )
    suffixes = skewed_lookup_join(
        symbols.join(ranks, ["doc_id", "at"]),
        _find_earlier_matches(suffix_array, band_width),
        "rank",
    )
    # Every occurrence of a suffix after the first matches over its full length.
    match_length = expr(
        "IF(doc_id = first_id AND at = first_at, first_match, IF(shortest IS NULL, NULL, length))"
    )

    doc_window = Window.partitionBy("doc_id").orderBy("at")
    duplicate_lines = suffixes.withColumn(
        "reach", F.max(col("at") + match_length).over(doc_window)
    ).filter("reach > at")
    runs = (
        duplicate_lines.withColumn("run", col("at") - row_number().over(doc_window))
        .groupBy("doc_id", "doc_lines", "run")
        .agg(
            F.min("line").alias("first_line"),
            F.max("line").alias("last_line"),
            count("*").alias("lines"),
        )
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("first_line", "last_line"))).alias("runs"),
            expr("any(lines = doc_lines) AS is_emptied"),
        )
    )
    return checkpoint_to_storage(runs).hint("shuffle_hash")


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line: `at` indexes the `doc_lines` non-blank lines, and `line` indexes all lines."""

    def to_line_struct(text: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("line"), btrim(text, lit(" \t\v\f\r")).alias("text")
        )

    non_blank_lines = F.filter(
        transform(split("text", "\n"), to_line_struct),
        lambda entry: entry["text"] != "",
    )
    split_docs = docs.select("doc_id", non_blank_lines.alias("lines"))
    return (
        split_docs.select(
            "doc_id",
            size("lines").alias("doc_lines"),
            posexplode_outer("lines").alias("at", "entry"),
        )
        .filter("at IS NOT NULL")
        .select(
            *("doc_id", "doc_lines", "at", "entry.line"),
            F.length("entry.text").alias("chars"),
            xxhash64("entry.text").alias("hash"),
            crc32("entry.text").alias("checksum"),
        )
    )


def _split_into_sequences(
    lines: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Split documents into sequences at the gaps left by unique lines, which no repeated run can span.

    Adds the remaining `length` of the sequence, and the length range, `shortest` to `longest`, of the runs starting at
    each line that meet the thresholds but would not without their last line or without their first. Every qualifying
    run is a union of such runs.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("at")
    with_offsets = lines.withColumns(
        {
            "sequence": col("at") - row_number().over(doc_window),
            "offset": F.sum("chars").over(doc_window) - col("chars"),
        }
    )
    sequence_window = Window.partitionBy("doc_id", "sequence")
    length = F.max("at").over(sequence_window) + 1 - col("at")
    remaining_chars = F.max(col("offset") + col("chars")).over(sequence_window) - col(
        "offset"
    )
    lines_for_min_chars = count("*").over(
        sequence_window.orderBy("offset").rangeBetween(0, max(min_chars, 1) - 1)
    )
    shortest = when(
        (remaining_chars >= min_chars) & (length >= min_lines),
        greatest(lines_for_min_chars, lit(min_lines)),
    )
    longest = greatest(
        "shortest",
        coalesce(lead("shortest").over(sequence_window.orderBy("offset")), "length"),
    )
    with_lengths = with_offsets.withColumns(
        {"length": length, "shortest": shortest}
    ).withColumn("longest", longest)
    return with_lengths.drop("sequence", "offset", "chars")


def _find_earlier_matches(suffix_array: DataFrame, band_width: int) -> DataFrame:
    """Return, per `rank`, how many leading lines of the suffix's first occurrence form a run that also starts earlier.

    Suffixes that start with the same run of n lines form a suffix array interval in which adjacent entries have a
    longest common prefix (LCP) of at least n. The interval's minimum LCP is the run's maximal length, and its earliest
    occurrence is kept.
    """
    by_length = suffix_array.select(
        "*", explode(sequence("shortest", "longest")).alias("lines")
    )
    by_length = by_length.withColumn("opens", expr("int(lcp < lines)"))
    members = with_running_sum(
        by_length, "opens", ["lines"], expr(f"rank DIV {band_width}"), ["rank"]
    )
    members = checkpoint_to_storage(
        members.withColumnRenamed("running_sum", "interval")
    )
    intervals = members.groupBy("lines", "interval").agg(
        expr("min(IF(opens = 1, length, lcp)) AS shared"),
        F.min(struct("doc_id", "at")).alias("origin"),
    )
    return (
        skewed_lookup_join(members, intervals, ["lines", "interval"], "inner")
        .groupBy("rank", col("doc_id").alias("first_id"), col("at").alias("first_at"))
        .agg(expr("max(IF(origin < struct(doc_id, at), shared, NULL)) AS first_match"))
    )


def _remove_line_runs(text: Column, runs: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        def slice_before_run(index: Column) -> Column:
            start = coalesce(get(runs, index - 1)["last_line"] + 1, lit(0))
            return F.slice(
                lines,
                start + 1,
                coalesce(get(runs, index)["first_line"], size(lines)) - start,
            )

        return array_join(
            flatten(transform(sequence(lit(0), size(runs)), slice_before_run)), "\n"
        )

    return when(runs.isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining_lines)
    )
