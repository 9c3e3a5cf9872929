import math
import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.functions import col, count, lit

from tallyhouse.functions.money import (
    ceiled_quotient,
    exact_product,
    mean,
    per_capita_amount,
    rounded_mean,
    rounded_quotient,
)
from tests.support import collect_tuples


def round_to_cents(value: Fraction) -> Fraction:
    magnitude = Fraction(math.floor(abs(value) * 100 + Fraction(1, 2)), 100)
    return magnitude if value >= 0 else -magnitude


def test_quotients_match_exact_fractions(spark):
    rng = random.Random(1)
    pairs = [
        (
            Decimal(rng.randrange(-(10**digits), 10**digits)).scaleb(-8),
            Decimal(rng.randrange(1, 10**9)).scaleb(-6),
        )
        for digits in range(1, 27)
        for _ in range(20)
    ]
    rounding_boundaries = [
        Decimal("2.49999999"),
        Decimal("2.5"),
        Decimal("-2.5"),
        Decimal("5"),
        Decimal("5.00000001"),
    ]
    pairs += [(value, Decimal(500)) for value in rounding_boundaries]
    df = spark.createDataFrame(pairs, "value decimal(37,8), rate decimal(18,6)")
    value, rate = col("value"), col("rate")

    for *pair, rounded, ceiled in collect_tuples(
        df.select("*", rounded_quotient(value, rate), ceiled_quotient(value, rate))
    ):
        exact = Fraction(pair[0]) / Fraction(pair[1])
        assert Fraction(rounded) == round_to_cents(exact)
        assert Fraction(ceiled) == Fraction(math.ceil(exact * 100), 100)


def test_mean_avoids_double_rounding(spark):
    # The mean is 0.00499975, which `avg` rounds to 0.005.
    amounts = spark.range(20_001).selectExpr(
        "CAST(IF(id < 10000, 0.01, 0) AS decimal(10,2)) AS amount"
    )
    ((rounded, unrounded),) = collect_tuples(
        amounts.agg(rounded_mean("amount"), mean("amount"))
    )
    assert rounded == 0
    assert unrounded == 100 / 20_001


def test_aggregates_handle_division_by_zero(spark):
    null_df = spark.createDataFrame([(None,)], "amount decimal(10,2)")
    per_capita = per_capita_amount(lit(Decimal(5)), count("amount"))
    assert collect_tuples(
        null_df.agg(rounded_mean("amount"), mean("amount"), per_capita)
    ) == [(None, None, 0)]


def test_product_of_high_precision_amount_keeps_eight_decimal_places(spark):
    amounts = ["123456789012345678901.23", "-0.01", "-7.99", "0"]
    pairs = [(Decimal(amount), Decimal("5.123457")) for amount in amounts]
    df = spark.createDataFrame(pairs, "a decimal(38,2), r decimal(18,6)")
    for amount, rate, product in collect_tuples(
        df.select("*", exact_product(col("a"), col("r")))
    ):
        assert Fraction(product) == Fraction(amount) * Fraction(rate)
