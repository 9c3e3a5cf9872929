"""Strict parsing of strings into declared column types.

A Spark cast trims spaces, accepts `2025-1` as a date and ignores declared lengths. Here a literal must match its
type's format exactly, and invalid input yields a null that the caller can report instead of failing the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, rtrim, substring, when
from pyspark.sql.types import (
    BooleanType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    TimeType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

# Accepted literal format for each type.
INTEGER_PATTERN = r"-?[0-9]+"
DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
BOOLEAN_PATTERN = r"(?i:true|false)"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
TIMEZONE_PATTERN = r"Z|[+-][0-9]{2}(:[0-9]{2})?"


def _matches_pattern(literal: Column, pattern: str) -> Column:
    return literal.rlike(rf"\A(?:{pattern})\z")


def _get_literal_pattern(data_type: DataType) -> str:
    match data_type:
        case IntegralType():
            return INTEGER_PATTERN
        case FractionalType():
            return DECIMAL_PATTERN
        case BooleanType():
            return BOOLEAN_PATTERN
        case DateType():
            return DATE_PATTERN
        case TimeType():
            return TIME_PATTERN
        case TimestampNTZType():
            return f"{DATE_PATTERN}([ T]{TIME_PATTERN})?"
        case TimestampType():
            return f"{DATE_PATTERN}([ T]{TIME_PATTERN}({TIMEZONE_PATTERN})?)?"
    raise ValueError(f"{data_type.simpleString()} has no literal form")


def parse_literal(literal: Column, data_type: DataType) -> Column:
    """Parse a literal as `data_type`, returning null if it is malformed, out of range or too long.

    Decimals are rounded to the type's scale before the overflow check. Spaces beyond a declared length are
    truncated, and CHAR values have all trailing spaces trimmed.
    """
    match data_type:
        case StringType():
            return literal
        case VarcharType(length=length):
            return when(
                F.length(rtrim(literal)) <= length, substring(literal, 1, length)
            )
        case CharType(length=length):
            return when(F.length(rtrim(literal)) <= length, rtrim(literal))
        case TimeType():
            seconds = literal.try_cast("interval hour to second").cast(
                DecimalType(11, 6)
            )
            value = (seconds * 1_000_000).cast("long")
        case _:
            value = literal.try_cast(data_type)
    return when(_matches_pattern(literal, _get_literal_pattern(data_type)), value)


def literal_error_reason(literal: Column, data_type: DataType) -> Column:
    """Return why `parse_literal` rejects a literal (`too_long`, `out_of_range` or `bad_literal`), or null if valid."""
    if isinstance(data_type, VarcharType | CharType):
        reason = lit("too_long")
    elif isinstance(data_type, NumericType):
        reason = when(
            _matches_pattern(literal, _get_literal_pattern(data_type)), "out_of_range"
        ).otherwise("bad_literal")
    else:
        reason = lit("bad_literal")
    return when(
        literal.isNotNull() & parse_literal(literal, data_type).isNull(), reason
    )
