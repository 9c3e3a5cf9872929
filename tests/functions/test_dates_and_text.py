from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import col, lit

from tallyhouse.functions.dates import completed_years, timestamp_ntz_or_now
from tallyhouse.functions.text import fill_template, full_name
from tests.support import session_settings, collect_tuples


def test_completed_years(spark):
    expected = {
        date(2020, 2, 28): 5,
        date(2020, 2, 29): 4,
        date(2025, 2, 28): 0,
        date(2026, 2, 27): 0,
        date(2026, 2, 28): -1,
        None: None,
    }
    hires = spark.createDataFrame(
        [(hire_date,) for hire_date in expected], "hired date"
    )
    assert (
        dict(
            collect_tuples(
                hires.select(
                    "hired", completed_years(col("hired"), lit(date(2025, 2, 28)))
                )
            )
        )
        == expected
    )


def test_timestamp_ntz_ignores_session_time_zone(spark):
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30)
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        actual, now = (
            spark.range(1)
            .select(timestamp_ntz_or_now(dst_gap_timestamp), timestamp_ntz_or_now())
            .first()
        )
    assert actual == dst_gap_timestamp
    assert now > actual


def test_text_functions_handle_nulls(spark):
    df = spark.createDataFrame(
        [("100%", None, Decimal(0))],
        "first_name string, last_name string, pay decimal(9,2)",
    )
    label = fill_template("%s|%s|%s", "first_name", "last_name", "pay")
    assert collect_tuples(df.select(full_name(), label)) == [(None, "100%||0.00")]
