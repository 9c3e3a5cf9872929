from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, unix_seconds
from pyspark.sql.types import CharType, DecimalType, VarcharType

from tallyhouse.functions.literals import parse_literal, literal_error_reason
from tallyhouse.schema import (
    BIGINT,
    BOOLEAN,
    DATE,
    SMALLINT,
    TIME,
    TIMESTAMP,
    TIMESTAMPTZ,
)
from tests.support import collect_tuples

# Each case is (data type, valid literals with their parsed values, invalid literals grouped by error reason).
CASES = [
    (
        SMALLINT,
        {"-32768": -32768, "0000000012": 12, "-0": 0},
        {
            "out_of_range": ["32768", "9" * 60],
            "bad_literal": ["", " 1", "1\n", "+1", "1.0", "1e2", "١"],
        },
    ),
    (
        BIGINT,
        {"9223372036854775807": 2**63 - 1},
        {"out_of_range": ["9223372036854775808"]},
    ),
    (
        DecimalType(4, 2),
        {
            "3.145": Decimal("3.15"),
            "-3.145": Decimal("-3.15"),
            "99.994" + "9" * 50: Decimal("99.99"),
        },
        {
            "out_of_range": ["99.995", "1" + "0" * 50],
            "bad_literal": [".5", "5.", "3,5", "NaN"],
        },
    ),
    (
        BOOLEAN,
        {"TRUE": True, "False": False},
        {"bad_literal": ["t", "yes", "1", "true "]},
    ),
    (
        DATE,
        {"2024-02-29": date(2024, 2, 29)},
        {
            "bad_literal": [
                "2025-02-29",
                "2025-1-1",
                "2025",
                "0000-01-01",
                "2025-01-01 10:00:00",
            ]
        },
    ),
    (
        TIME,
        {"00:00:01.5": 1_500_000, "23:59:59": 86_399_000_000},
        {"bad_literal": ["24:00:01", "9:00:00"]},
    ),
    (
        TIMESTAMP,
        {
            "2025-09-01 10:00:00": datetime(2025, 9, 1, 10),
            "2025-09-01": datetime(2025, 9, 1),
        },
        {"bad_literal": ["2025-09-31 10:00:00", "now"]},
    ),
    (
        VarcharType(3),
        {"ab ": "ab ", "abc   ": "abc", "𐐝𐐝𐐝": "𐐝𐐝𐐝", "": ""},
        {"too_long": ["abcd", "abc\t", " abc"]},
    ),
    (CharType(3), {"01   ": "01"}, {"too_long": ["abcd"]}),
]


@pytest.mark.parametrize(
    ("data_type", "taken", "refused"),
    CASES,
    ids=[case[0].simpleString() for case in CASES],
)
def test_parses_valid_literals_and_rejects_invalid_ones(
    spark, data_type, taken, refused
):
    expected = [
        (None, None, None),
        *((literal, value, None) for literal, value in taken.items()),
    ]
    expected += [
        (literal, None, reason)
        for reason, literals in refused.items()
        for literal in literals
    ]
    df = spark.createDataFrame([row[:1] for row in expected], "literal string")
    literal = col("literal")
    assert (
        collect_tuples(
            df.select(
                literal,
                parse_literal(literal, data_type),
                literal_error_reason(literal, data_type),
            )
        )
        == expected
    )


def test_applies_time_zone_offset(spark):
    timestamp = parse_literal(lit("1970-01-01 05:00:01+05"), TIMESTAMPTZ)
    assert collect_tuples(spark.range(1).select(unix_seconds(timestamp))) == [(1,)]
