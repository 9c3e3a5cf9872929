"""Test JSON parsing against Python's strict parser. The malformed inputs are synthetic."""

import json
import random
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, format_string, lit, transform

from tallyhouse.functions import jsontext
from tallyhouse.schema import MONEY
from tests.support import collect_tuples

EDGE_CASE_TEXT = st.text('|"\\{}[],: 1.e-\nя𐐝', max_size=8)
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | EDGE_CASE_TEXT,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(EDGE_CASE_TEXT, children, max_size=3),
    max_leaves=6,
)


def parse_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(text, parse_float=Decimal, parse_constant=reject_constant)


def parse_json_array(text):
    try:
        value = parse_json(text)
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def parse_arrays_with_spark(spark, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    elements = transform(jsontext.parse_array_elements(col("text")), jsontext.as_json)
    return [
        array and [parse_json(element) for element in array]
        for (array,) in collect_tuples(df.select(elements))
    ]


@settings(max_examples=8)
@given(st.lists(st.lists(JSON_VALUES, max_size=4), min_size=15, max_size=30))
def test_arrays_round_trip(spark, arrays):
    texts = [
        json.dumps(array, ensure_ascii=i % 2, indent=i % 3 or None)
        for i, array in enumerate(arrays)
    ]
    assert parse_arrays_with_spark(spark, texts) == [parse_json(text) for text in texts]


def test_malformed_array_parsing_matches_strict_parser(spark):
    rng = random.Random(2)
    valid_json = (
        '[{"iin": "0\\"1", "amount": -10.50, "x": [1e3, true]}, null, "a\\\\", 7]'
    )
    texts = [
        "",
        " [ ] ",
        "[1] x",
        "[1][2]",
        "[1],[2]",
        "[1],null]",
        "['a']",
        "[NaN]",
        "[01]",
        "[{1: 2}]",
        "{}",
        "null",
    ]
    for _ in range(3_000):
        pos = rng.randrange(len(valid_json))
        texts.append(
            valid_json[:pos]
            + rng.choice(["", *'"\\,:[]{}0.e- '])
            + valid_json[pos + rng.choice([0, 1, 1, 5, 99]) :]
        )
    assert dict(zip(texts, parse_arrays_with_spark(spark, texts))) == {
        text: parse_json_array(text) for text in texts
    }


def test_extracts_fields_as_strings_and_decimals(spark):
    expected = {
        '{"v": 1234567890123456.785}': (
            "1234567890123456.785",
            Decimal("1234567890123456.79"),
        ),
        '{"v": 1.2345678901234567855e15}': (
            "1.2345678901234567855e15",
            Decimal("1234567890123456.79"),
        ),
        '{"v": 0.004' + "9" * 50 + "}": ("0.004" + "9" * 50, Decimal(0)),
        '{"v": 10000000000000000}': ("10000000000000000", None),
        '{"v": 1e999999999}': ("1e999999999", None),
        '{"v": 1e-999999999}': ("1e-999999999", Decimal(0)),
        '{"v": "-0.125"}': ("-0.125", Decimal("-0.13")),
        '{"v": "1e2"}': ("1e2", None),
        '{"v": "5|"}': ("5|", None),
        '{"v": " a\\u0041\\n"}': (" aA\n", None),
        '{"v": true}': ("true", None),
        '{"v": {"v": 1.50}}': ('{"v":1.50}', None),
        '{"v": 1, "v": 2}': ("2", Decimal(2)),
        '{"v": 1, "v": null}': (None, None),
        '{"\\u0076": 3}': ("3", Decimal(3)),
        '{"V": 1, "meta": {"v": 1}}': (None, None),
        '"{\\"v\\": 1}"': (None, None),
        '[{"v": 1}]': (None, None),
    }
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    element = jsontext.parse_array_elements(format_string("[%s]", "text"))[0]
    fields_df = df.withColumn("fields", jsontext.explode_fields(element, "v"))
    value = col("fields.v")
    actual = collect_tuples(
        fields_df.select(
            "text",
            jsontext.tagged_to_string(value),
            jsontext.tagged_to_decimal(value, MONEY),
        )
    )
    assert {text: tuple(values) for text, *values in actual} == expected


def test_explode_object_accepts_only_well_formed_objects(spark):
    expected = {' {"a": "1", "b": null} ': {"a": "1", "b": None}, "{}": {}}
    expected |= dict.fromkeys([None, "", "null", '"a"', '[{"a": "1"}]'])
    expected |= dict.fromkeys(['{"a": "1"', '{"a": "1"}}', "{},{}", "{},null]"])
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert collect_tuples(
        df.select("text", jsontext.explode_object(col("text")))
    ) == list(expected.items())


def test_parses_long_string_with_many_escapes(spark):
    array = ['\\"1, ' * 200_000]
    assert parse_arrays_with_spark(spark, [json.dumps(array)]) == [array]


def test_build_json_object_preserves_nulls_and_decimal_precision(spark):
    json_col = jsontext.build_json_object(
        amount=lit(Decimal("1234567890123456.78")), err=lit(None).cast("string")
    )
    assert collect_tuples(spark.range(1).select(json_col)) == [
        ('{"amount":1234567890123456.78,"err":null}',)
    ]
