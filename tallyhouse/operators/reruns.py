"""Making reruns harmless: a call that has a stored outcome isn't handled again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.operators.joins import lookup_join, anti_join
from tallyhouse.sources.scratch import materialize


def filter_unprocessed_calls(
    calls: DataFrame, outcomes: DataFrame | None, key: str = "seq"
) -> DataFrame:
    """The calls whose `key` isn't among the stored `outcomes`, of which there may be none yet.

    The outcomes are also a stream's memory for copies, which may come at any time and would make a state store
    grow without end. Keys rise over time, so files that lie wholly before the calls are skipped by their statistics.
    The keys are compared on their own first, so the calls aren't shuffled unless many of them have an outcome.
    """
    if outcomes is None:
        return calls
    lowest = calls.agg(F.min(key)).first()[0]
    recent = outcomes.filter(col(key) >= lit(lowest))
    decided = lookup_join(
        calls.select(key).distinct(), recent.select(key).distinct(), key, "left_semi"
    )
    return anti_join(calls, materialize(decided), key)


def deduplicate_calls(calls: DataFrame, key: str = "seq") -> DataFrame:
    """The distinct calls. While few keys repeat, only the calls with those keys are shuffled to be compared."""
    repeated = materialize(
        calls.groupBy(col(key).alias("_repeated"))
        .count()
        .filter("count > 1")
        .drop("count")
    )
    repeats = col(key).eqNullSafe(col("_repeated"))
    return calls.join(repeated, repeats, "left_anti").union(
        calls.join(repeated, repeats, "left_semi").distinct()
    )
