"""Heuristic quality filters: thresholds on text statistics, compiled into a single projection of built-in functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    ltrim,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm.documents import WHITESPACE_CHARS, let, text_or_empty

REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on with as be by are this at from have or an not "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch "
    "de la le et les en un du une que pour est par avec qui dans sur pas au ce il "
    "el y los las se del por con no una su para es al lo como"
).split()


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on the statistic `count`, optionally divided by the statistic `per`.

    Ratios are unreliable for short texts, so texts with fewer than `from_words` words always pass. A text also
    passes if its denominator is zero.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0

    def is_broken(self, statistics: Column) -> Column:
        value = (
            try_divide(statistics[self.count], statistics[self.per])
            if self.per
            else statistics[self.count]
        )
        is_out_of_range = (value < lit(self.at_least)) | (value > lit(self.at_most))
        return (statistics["n_words"] >= self.from_words) & coalesce(
            is_out_of_range, lit(False)
        )


QUALITY_RULES = (
    QualityRule("too_short", "n_words", at_least=10),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", at_most=0.2),
    QualityRule("word_length", "word_chars", "n_words", at_least=2.5, at_most=12),
    QualityRule("symbols", "n_symbols", "n_words", at_most=0.1),
    QualityRule("few_letters", "n_letters", "word_chars", at_least=0.5, from_words=25),
    QualityRule("capitals", "n_capitals", "n_letters", at_most=0.4),
    QualityRule("exclamations", "n_exclamations", "n_words", at_most=0.3),
    QualityRule(
        "few_stop_words", "n_stop_words", "n_words", at_least=0.04, from_words=50
    ),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.5),
    QualityRule(
        "bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9, from_words=50
    ),
    QualityRule(
        "cut_off_lines", "n_ellipsis_lines", "n_lines", at_most=0.5, from_words=50
    ),
)


def assess_quality(
    text: Column,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """Return a struct of the text's `statistics` and the names of its `broken_rules`, in the order of `rules`."""

    def evaluate_rules(statistics: Column) -> Column:
        violations = array(
            *(when(rule.is_broken(statistics), rule.name) for rule in rules)
        ).cast("array<string>")
        return struct(
            statistics.alias("statistics"),
            array_compact(violations).alias("broken_rules"),
        )

    return let(_compute_text_statistics(text, stop_words), evaluate_rules)


def build_quality_report(
    docs_df: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's `doc_id`, text statistics, `broken_rules`, and a `kept` flag that is true if all rules pass.

    Rows are evaluated independently, so null and duplicate ids pass through. All counts are zero for a null text.

    | statistic | counts |
    | --- | --- |
    | n_words, word_chars | words delimited by ASCII whitespace, and their code points |
    | n_symbols | the characters `#*$%&|<>` |
    | n_letters, n_capitals, n_exclamations | letters, uppercase letters and exclamation marks |
    | n_stop_words | words in `stop_words`, either as listed or capitalized |
    | n_repeat_words | words covered by a 5-gram that occurs more than once in the text |
    | n_lines, n_dup_lines | non-blank lines, and those that duplicate an earlier line |
    | n_bullet_lines, n_ellipsis_lines | lines that start with a bullet, and lines that end in an ellipsis |
    """
    assessed_df = docs_df.select(
        "doc_id", inline(array(assess_quality(text_or_empty(), rules, stop_words)))
    )
    return assessed_df.select(
        "doc_id",
        "statistics.*",
        "broken_rules",
        (size("broken_rules") == 0).alias("kept"),
    )


def filter_passing_documents(
    docs_df: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that `build_quality_report` marks as `kept`, with all their original columns."""
    return docs_df.filter(
        size(assess_quality(text_or_empty(), rules, stop_words)["broken_rules"]) == 0
    )


def _compute_text_statistics(text: Column, stop_words: Sequence[str]) -> Column:
    stop_word_variants = sorted(
        {*stop_words, *(word.capitalize() for word in stop_words)}
    )

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_statistics(words: Column, lines: Column) -> Column:
        word_chars = length(concat_ws("", words))
        counts = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": count_matches(r"[#*$%&|<>]"),
            "n_letters": word_chars
            - count_matches(rf"[^\p{{L}}\p{{M}}{WHITESPACE_CHARS}]"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_exclamations": octet_length(text)
            - octet_length(replace(text, lit("!"))),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(F.filter(lines, _starts_with_bullet)),
            "n_ellipsis_lines": size(F.filter(lines, _ends_in_ellipsis)),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text, lit(f"[^{WHITESPACE_CHARS}]+"), 0)
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    return let(
        all_words,
        lambda words: let(
            non_blank_lines, lambda lines: build_statistics(words, lines)
        ),
    )


def _starts_with_bullet(line: Column) -> Column:
    return substring(ltrim(line), 1, 2).isin("- ", "* ", "• ")


def _ends_in_ellipsis(line: Column) -> Column:
    return rtrim(line).endswith("...") | rtrim(line).endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram of `REPEAT_WINDOW` words that occurs more than once.

    Short-circuits to zero if all n-gram hashes are distinct. Otherwise sorts the n-grams themselves so that
    duplicates are adjacent.
    """
    num_ngrams = size(words) - (REPEAT_WINDOW - 1)
    starts = sequence(lit(0), num_ngrams - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, i: Column) -> Column:
            return (get(sorted_ngrams, i - 1)["words"] == ngram["words"]) | (
                get(sorted_ngrams, i + 1)["words"] == ngram["words"]
            )

        return sort_array(F.filter(sorted_ngrams, has_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        increments = transform(
            duplicate_starts,
            lambda start, i: least(
                start - get(duplicate_starts, i - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    ngrams = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        ),
    )
    return (
        when(num_ngrams < 2, 0)
        .when(size(array_distinct(hashes)) == num_ngrams, 0)
        .otherwise(
            let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
    )
