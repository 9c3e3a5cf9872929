"""Point-in-time (as-of) lookups against versioned records.

Versions have a `key` and a half-open validity interval [`valid_from`, `valid_to`); a null `valid_to` is
open-ended. A plain range join would compare each row with every version of its key. Bucketing by time allows an
ordinary equi-join that compares a row only with the versions overlapping its bucket.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.dates import epoch_hours
from tallyhouse.sources.scratch import materialize

NUM_BUCKETS = 4_096


def lookup_as_of(
    df: DataFrame, versions: DataFrame, key: str, at: str, tie_break: str
) -> DataFrame:
    """Add the columns of the version effective at each row's `at` timestamp, or nulls if there is none.

    When versions overlap, the latest `valid_from` takes precedence, then the highest `tie_break`. Once that version
    expires, an older one that is still valid applies again. Versions with a null `valid_from` are ignored.
    """
    versions = versions.filter(
        "valid_from IS NOT NULL AND (valid_to IS NULL OR valid_to > valid_from)"
    )
    to_bucket = _make_bucket_function(versions)
    timeline = materialize(
        _explode_into_buckets(
            _resolve_overlaps(versions, key, tie_break, to_bucket), to_bucket
        )
    )
    return _join_effective_versions(df, timeline, key, at, to_bucket, "left").drop(
        "valid_from", "valid_to"
    )


def _make_bucket_function(versions: DataFrame) -> Callable[[Column], Column]:
    """Build a function that buckets the `valid_from` range. Out-of-range times are clamped; nulls go in the last bucket."""
    start_hour = epoch_hours(col("valid_from"))
    min_hour, max_hour = versions.agg(
        zeroifnull(F.min(start_hour)), zeroifnull(F.max(start_hour))
    ).first()
    hours_per_bucket = (max_hour - min_hour) // NUM_BUCKETS + 1

    def to_bucket(timestamp: Column) -> Column:
        return floor(
            (
                greatest(least(epoch_hours(timestamp), lit(max_hour)), lit(min_hour))
                - min_hour
            )
            / hours_per_bucket
        )

    return to_bucket


def _explode_into_buckets(
    versions: DataFrame, to_bucket: Callable[[Column], Column]
) -> DataFrame:
    buckets = sequence(to_bucket(col("valid_from")), to_bucket(col("valid_to")))
    return versions.withColumn("_bucket", explode(buckets))


def _join_effective_versions(
    df: DataFrame,
    bucketed_versions: DataFrame,
    key: str,
    at: str,
    to_bucket: Callable[[Column], Column],
    how: str,
) -> DataFrame:
    timestamp = col(at)
    join_condition = (
        (col(key) == col("_key"))
        & (to_bucket(timestamp) == col("_bucket"))
        & (col("valid_from") <= timestamp)
        & (col("valid_to").isNull() | (col("valid_to") > timestamp))
    )
    return df.join(
        bucketed_versions.withColumnRenamed(key, "_key"), join_condition, how
    ).drop("_key", "_bucket")


def _resolve_overlaps(
    versions: DataFrame, key: str, tie_break: str, to_bucket: Callable[[Column], Column]
) -> DataFrame:
    """Split each key's timeline at every version boundary and select the effective version for each interval."""
    value_columns = [
        name for name in versions.columns if name not in (key, "valid_from", "valid_to")
    ]
    # A newer open-ended version supersedes older ones permanently. Truncating them at its start keeps the join
    # linear in the length of an open-ended history.
    newer_versions_window = (
        Window.partitionBy(key)
        .orderBy(desc("valid_from"), desc(tie_break))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    superseded_at = F.min(when(col("valid_to").isNull(), col("valid_from"))).over(
        newer_versions_window
    )
    truncated = versions.withColumn("valid_to", least("valid_to", superseded_at))

    intervals = (
        versions.select(
            key, explode(array_compact(array("valid_from", "valid_to"))).alias("_start")
        )
        .distinct()
        .withColumn(
            "_end", lead("_start").over(Window.partitionBy(key).orderBy("_start"))
        )
    )
    return (
        _join_effective_versions(
            intervals,
            _explode_into_buckets(truncated, to_bucket),
            key,
            "_start",
            to_bucket,
            "inner",
        )
        .groupBy(key, "_start", "_end")
        .agg(
            max_by(struct(*value_columns), struct("valid_from", tie_break)).alias(
                "winner"
            )
        )
        .select(
            key,
            col("_start").alias("valid_from"),
            col("_end").alias("valid_to"),
            "winner.*",
        )
    )
