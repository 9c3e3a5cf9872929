"""Cluster accounts by the count and value of their sent and received transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    count,
    expr,
    lit,
    log1p,
    struct,
    zeroifnull,
)

from tallyhouse.catalog import job
from tallyhouse.functions.money import total
from tallyhouse.plans.bank.books import BankState
from tallyhouse.plans.bank.reports import completed
from tallyhouse.sources.scratch import materialize

ACTIVITY_COLUMNS = ("sent_ops", "sent_kzt", "received_ops", "received_kzt")


def aggregate_account_activity(bank: BankState) -> DataFrame:
    """Return each account's count and KZT sum of completed transactions sent and received, or 0 if it has none."""
    legs = (
        completed(bank.ledger)
        .filter("amount_kzt > 0")
        .selectExpr(
            "stack(2, from_account_id, amount_kzt, NULL, to_account_id, NULL, amount_kzt)"
            " AS (account_id, sent, received)"
        )
    )
    totals = legs.groupBy("account_id").agg(
        count("sent"), total("sent"), count("received"), total("received")
    )
    account_totals = bank.accounts.join(
        totals.toDF("account_id", *ACTIVITY_COLUMNS), "account_id", "left"
    )
    return account_totals.select(
        "account_id", *(zeroifnull(name).alias(name) for name in ACTIVITY_COLUMNS)
    )


@job
def account_segments(
    spark: SparkSession, input_dir: str, *, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each account's activity and k-means segment, with segments numbered from least to most active.

    Features are log-transformed so that a few very large accounts don't dominate the clustering.
    """
    activity = materialize(aggregate_account_activity(BankState(spark, input_dir)))
    return activity.withColumn(
        "segment",
        _find_nearest_centroid(_fit_centroids(activity, segments, seed))["segment"],
    )


def _point() -> Column:
    return array(*map(log1p, ACTIVITY_COLUMNS))


def _find_nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and that centroid's index as `segment`."""

    def squared_distance(centroid: Sequence[float]) -> Column:
        return expr(
            " + ".join(
                f"pow(log1p({name}) - {value!r}D, 2)"
                for name, value in zip(ACTIVITY_COLUMNS, centroid)
            )
        )

    candidates = (
        struct(
            squared_distance(centroid).alias("distance"), lit(index).alias("segment")
        )
        for index, centroid in enumerate(centroids)
    )
    return array_min(array(*candidates))


def _fit_centroids(activity: DataFrame, segments: int, seed: int) -> list[list[float]]:
    """Return the centroids of `segments` non-empty clusters, or fewer if there aren't enough distinct points."""
    if activity.isEmpty():
        return [[0.0] * len(ACTIVITY_COLUMNS)]
    features = activity.select(array_to_vector(_point()).alias("features"))
    model = KMeans(k=segments, seed=seed, maxIter=100, tol=0.005).fit(features)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    # k-means can leave a cluster empty when most points coincide. Reseed it with the point farthest from its centroid.
    while True:
        assignments = activity.select(
            _find_nearest_centroid(centroids).alias("fit"), _point().alias("point")
        )
        farthest_by_segment = dict(
            assignments.groupBy("fit.segment")
            .agg(F.max(struct("fit.distance", "point")))
            .collect()
        )
        centroids = [centroids[index] for index in sorted(farthest_by_segment)]
        max_distance, farthest_point = max(farthest_by_segment.values())
        if len(centroids) == segments or max_distance < 1e-24:
            return sorted(centroids, key=sum)
        centroids.append(farthest_point)
