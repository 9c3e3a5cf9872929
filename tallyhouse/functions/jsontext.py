"""Strict, lossless JSON parsing with Spark's built-in parser.

By default, `from_json` ignores trailing content after the first value and parses fractional numbers as doubles,
which loses cents on large amounts. After splitting an array, it also can't distinguish the string `"{}"` from the
object `{}`. To preserve values and types, each scalar is first *tagged* as a string that parsing leaves unchanged:

    {"amount": 1.50, "note": "May"}   becomes   {"|amount": "1.50|", "|note": "|May"}

The other functions in this module convert tagged values to fields, strings, decimals or plain JSON.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    explode,
    explode_outer,
    flatten,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    substr,
    substring_index,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType

from tallyhouse.functions.literals import parse_literal

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"(?>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
_SCALAR_PATTERN = (
    rf'"({_STRING_BODY_PATTERN})"|(?<=[\[,:\s])({_NUMBER_PATTERN})(?=\s*[,\]}}])'
)
_TAGGED_SCALAR_PATTERN = rf'(")\|({_STRING_BODY_PATTERN}")|"({_NUMBER_PATTERN})\|"'


def _build_sentinel(prefix: str, text: Column, suffix: str) -> Column:
    """Build a sentinel JSON value that can't occur in `text`, because it embeds the hash of `text`."""
    return concat(lit(prefix), xxhash64(text), lit(suffix))


def _parse_single_value(text: Column, value_type: str, sentinel: Column) -> Column:
    """Parse `text` into a one-element array, or an empty array unless it is exactly one value of `value_type`.

    The text is wrapped in an array and followed by a sentinel of the same type. Any trailing content then either
    causes a syntax error or displaces the sentinel.
    """
    pair = from_json(
        concat(lit("["), text, lit(","), sentinel, lit("]")),
        f"array<{value_type}>",
        _STRICT_JSON_OPTIONS,
    )
    valid_pairs = F.filter(
        array(pair), lambda parsed: to_json(get(parsed, 1)) == sentinel
    )
    return F.slice(flatten(valid_pairs), 1, 1)


def explode_object(text: Column) -> Column:
    """Generate one row with the object's members as a string map, or null if `text` is not a JSON object.

    Using a generator ensures one parse per row, because Spark doesn't inline it into downstream filters.
    """
    return explode_outer(
        _parse_single_value(
            text, "map<string,string>", _build_sentinel('{"end":"', text, '"}')
        )
    )


def tag_scalars(text: Column) -> Column:
    """Tag the scalars in a JSON object or array string."""
    return regexp_replace(text, _SCALAR_PATTERN, '"$2|$1"')


def parse_array_elements(text: Column) -> Column:
    """Return the tagged elements of a JSON array in order, or null if `text` is not a JSON array."""
    return get(
        _parse_single_value(
            tag_scalars(text), "array<string>", _build_sentinel('["', text, '"]')
        ),
        0,
    )


def explode_fields(tagged: Column, *field_names: str) -> Column:
    """Generate one row with a struct of the named top-level fields, still tagged, or null for a non-object value.

    For duplicate keys, the last value is used. Like `explode_object`, this uses a generator to parse only once.
    """
    tagged_schema = ", ".join(f"`|{name}` string" for name in field_names)
    output_schema = ", ".join(f"`{name}`: string" for name in field_names)
    fields = from_json(when(tagged.startswith("{"), tagged), tagged_schema)
    return explode(array(fields.cast(f"struct<{output_schema}>")))


def tagged_to_string(tagged: Column) -> Column:
    """Return a tagged string unquoted and unescaped, or any other tagged value as JSON."""
    return when(tagged.startswith("|"), substr(tagged, lit(2))).otherwise(
        _untag_scalars(tagged)
    )


def as_json(tagged: Column) -> Column:
    """Serialize a tagged value as plain JSON, preserving the original formatting of numbers."""
    quoted = btrim(to_json(array(substr(tagged, lit(2)))), lit("[]"))
    return (
        when(tagged.isNull(), "null")
        .when(tagged.startswith("|"), quoted)
        .otherwise(_untag_scalars(tagged))
    )


def tagged_to_decimal(tagged: Column, decimal_type: DecimalType) -> Column:
    """Round a tagged number or numeric string exactly to `decimal_type`; null for other values and on overflow."""
    parsed_string = parse_literal(substr(tagged, lit(2)), decimal_type)
    # Clamp huge negative exponents: rounding 1e-999999999 takes the JVM minutes, and the result is zero either way.
    number = regexp_replace(
        substring_index(tagged, "|", 1), "[eE]-0*[1-9][0-9]{4,}", "e-9999"
    )
    return when(tagged.startswith("|"), parsed_string).when(
        tagged.endswith("|"), number.try_cast(decimal_type)
    )


def _untag_scalars(tagged: Column) -> Column:
    number = substring_index(tagged, "|", 1)
    return when(tagged.endswith("|"), number).otherwise(
        regexp_replace(tagged, _TAGGED_SCALAR_PATTERN, "$1$2$3")
    )


def build_json_object(**members: Column) -> Column:
    """Serialize the given columns as a JSON object, including null fields."""
    fields = struct(*(value.alias(name) for name, value in members.items()))
    return to_json(fields, {"ignoreNullFields": "false"})
