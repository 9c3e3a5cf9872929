"""Detect credentials in text using known regex patterns and a randomness test based on tokenizer compression."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, make_valid_utf8

from tallyhouse.llm.documents import text_or_empty, replace_text
from tallyhouse.llm.tasks import get_or_create_in_worker, ship_package
from tallyhouse.llm.vocabularies import read_ranks

# Known secret formats: values assigned to credential-like names, AWS access key ids, and long hex strings.
SECRET_PATTERNS = {
    "assign": r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
    "access": r"(?P<value>AKIA[A-Z0-9]{16,})",
    "hex": r"(?P<value>[0-9a-f]{24,})",
}
MIN_VALUE_CHARS = 6
RANDOM_KIND = "random"
SECRET_KINDS = (*SECRET_PATTERNS, RANDOM_KIND)

# Known false positives: strings that tokenize poorly but are not secrets.
_ALLOWLIST_PATTERN = re.compile(
    r"""
      (?:0x)?(?:[0-9a-fA-F]{8}){4,16}                        # MD5, SHA-1 and SHA-2 digests
    | (?:md5|sha\d{1,3})-.+                                  # integrity hashes of packages
    | [0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}   # UUIDs
    | [A-Z]{0,4}[0-9TZ+/_-]+                                 # numbers, dates, account and catalogue codes
    """,
    re.VERBOSE,
)
# One component of an identifier or path: a word, acronym or camelCase name, optionally with digits.
_IDENTIFIER_PART_PATTERN = re.compile(
    r"[0-9]*+(?:[A-Z]++|[A-Z]?[a-z]*+(?:[0-9]{0,4}+[A-Z]{1,5}+[a-z]{2,}+|[A-Z][a-z])*+)[0-9]*+"
)
_SAME_CASE_RUN_PATTERN = re.compile("[a-z]+|[A-Z]+")

_FINDINGS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long>>, redacted string"
)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)

Span = tuple[str, int, int]


@dataclass(frozen=True)
class RandomnessTest:
    """Thresholds for classifying a candidate string as random.

    A run of at least `min_chars` key characters is random if it averages at most `max_chars_per_token` characters
    per token. With a vocabulary trained on prose, words and identifiers average three to five characters per
    token, and random alphanumeric strings about 1.5.

    Single-case strings, whether contiguous or in groups, look like identifiers, and short groups produce short
    tokens regardless of content. These are instead random if at least `min_split_share` of their adjacent letter
    pairs are split by a token boundary.
    """

    ranks_path: str
    min_chars: int = 20
    max_chars_per_token: float = 2.0
    min_split_share: float = 0.45


def find_secrets(docs_df: DataFrame, randomness_test: RandomnessTest) -> DataFrame:
    """Return each row's `doc_id` and secret `spans`, with `kind`, `start` and exclusive `end` in code points.

    Spans are sorted by start, then in `SECRET_KINDS` order. Spans of the same kind never overlap, and a random
    string is omitted if a pattern match ends at the same position. Rows are scanned independently, so null and
    duplicate ids pass through. A null text has no spans.
    """
    return docs_df.select(
        "doc_id",
        _scan_text_column(docs_df, randomness_test, None)["spans"].alias("spans"),
    )


def redact_secrets(
    docs_df: DataFrame, randomness_test: RandomnessTest, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace secrets with `mask`, merging overlapping spans. All other data, including null texts, is unchanged."""
    return replace_text(
        docs_df,
        coalesce(
            _scan_text_column(docs_df, randomness_test, mask)["redacted"], col("text")
        ),
    )


def _scan_text_column(
    docs_df: DataFrame, randomness_test: RandomnessTest, mask: str | None
) -> Column:
    ship_package(docs_df.sparkSession)
    ranks_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        read_ranks(randomness_test.ranks_path)
    )

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = get_or_create_in_worker(
            repr(randomness_test),
            lambda: SecretScanner(ranks_broadcast.value, randomness_test),
        )
        for texts in batches:
            spans = scanner.scan(texts)
            redacted = [
                (
                    _mask_spans(texts[row].as_py(), row_spans, mask)
                    if row_spans and mask is not None
                    else None
                )
                for row, row_spans in enumerate(spans)
            ]
            yield pa.StructArray.from_arrays(
                [pa.array(spans, _SPANS_ARROW_TYPE), pa.array(redacted, pa.string())],
                ["spans", "redacted"],
            )

    return arrow_udf(scan, _FINDINGS_SCHEMA)(make_valid_utf8(text_or_empty()))


class SecretScanner:
    """Scan batches of texts for secrets, using Arrow's regex matcher to prefilter the few rows with candidates."""

    def __init__(
        self, ranks: dict[bytes, int], randomness_test: RandomnessTest
    ) -> None:
        self._test = randomness_test
        self._encoding = tiktoken.Encoding(
            "candidates",
            pat_str=r"\p{L}+|\p{N}+|[^\p{L}\p{N}]+",
            mergeable_ranks=ranks,
            special_tokens={},
        )
        candidate_regex = (
            rf"(?P<value>[A-Za-z0-9+/_-]{{{randomness_test.min_chars},}})={{0,2}}"
        )
        self._patterns = {
            kind: re.compile(regex, re.ASCII)
            for kind, regex in {**SECRET_PATTERNS, RANDOM_KIND: candidate_regex}.items()
        }

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for kind, pattern in self._patterns.items():
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern.pattern)
            ).to_pylist():
                matches = pattern.finditer(texts[row].as_py())
                if kind == RANDOM_KIND:
                    matched_ends = {end for _, _, end in spans[row]}
                    matches = [
                        m
                        for m in matches
                        if m.end() not in matched_ends and self.is_random(m["value"])
                    ]
                spans[row] += [
                    (kind, *match.span())
                    for match in matches
                    if len(match["value"]) >= MIN_VALUE_CHARS
                ]
                spans[row].sort(key=lambda span: span[1])
        return spans

    def is_random(self, candidate: str) -> bool:
        if _ALLOWLIST_PATTERN.fullmatch(candidate):
            return False
        segments = candidate.split("/")
        if all(map(_is_identifier_or_digest, segments)):
            return self._holds_one_case_key(
                "/".join(
                    segment
                    for segment in segments
                    if not _ALLOWLIST_PATTERN.fullmatch(segment)
                )
            )
        return len(candidate) <= self._test.max_chars_per_token * self._token_count(
            candidate
        )

    def _holds_one_case_key(self, identifier: str) -> bool:
        """Return whether the identifier contains a random single-case key.

        Path segments and same-case runs are also tested individually, so words in a path or prefix can't hide a key.
        """
        runs = _SAME_CASE_RUN_PATTERN.findall(identifier)
        candidates = {identifier, *identifier.split("/"), *runs}
        # Equal-length groups may be a single key that was split for readability.
        if len(set(map(len, runs))) == 1:
            candidates.add("".join(runs))
        return any(
            self._splits_often(candidate)
            for candidate in candidates
            if len(candidate) >= self._test.min_chars
            and (candidate.islower() or candidate.isupper())
        )

    def _splits_often(self, candidate: str) -> bool:
        # Lowercase first: the vocabulary has few uppercase words and would split them as often as a random key.
        groups = _SAME_CASE_RUN_PATTERN.findall(candidate.lower())
        num_letter_pairs = sum(len(group) - 1 for group in groups)
        num_splits = sum(self._token_count(group) - 1 for group in groups)
        is_mostly_letters = 2 * num_letter_pairs >= len(candidate)
        return (
            is_mostly_letters
            and num_splits >= self._test.min_split_share * num_letter_pairs
        )

    def _token_count(self, text: str) -> int:
        return len(self._encoding.encode_ordinary(text))


def _is_identifier_or_digest(step: str) -> bool:
    return bool(_ALLOWLIST_PATTERN.fullmatch(step)) or all(
        map(_IDENTIFIER_PART_PATTERN.fullmatch, re.split("[+_-]", step))
    )


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
