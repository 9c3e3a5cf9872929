"""Rank transactions by anomaly score relative to their account's history.

An account profile consists of a few sums, so it is fitted with partial aggregation even for high-volume accounts.
Sums also allow leave-one-out scoring, which keeps an outlier from biasing its own baseline. Estimates for accounts
with little history are shrunk toward the bank-wide means.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log,
    log1p,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.catalog import job
from tallyhouse.functions.logic import matching_labels
from tallyhouse.operators.joins import lookup_join, skewed_lookup_join
from tallyhouse.operators.running import add_serial_key
from tallyhouse.plans.bank.books import BankState
from tallyhouse.plans.bank.reports import SUSPICIOUS_THRESHOLD_KZT
from tallyhouse.plans.bank.tables import BASE_CURRENCY, TRANSACTION_REVIEWS
from tallyhouse.schema import TOTAL
from tallyhouse.sources.output import OutputFolder
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table

ACCOUNT_PROFILES = "account_profiles"

# Binary transaction features. The rarer a feature is for the account, the more it adds to the score.
BINARY_FEATURES = {
    "night_hour": "hour(created_at) < 6",
    "foreign_currency": f"currency <> '{BASE_CURRENCY}'",
    "cash": "from_account_id IS NULL OR to_account_id IS NULL",
}
# Weight of the bank-wide prior, as a pseudo-count of the account's own transactions.
PRIOR_WEIGHT = 5.0
# Variance floor for log amounts, so small deviations don't score highly on accounts with a constant amount.
MIN_VARIANCE = 0.1
# Score penalty for blocked or frozen customers: roughly the negative log-probability of a one-in-seven event.
RESTRICTED_PENALTY = 2.0
# Top-ranked percentages of the ledger at which precision and recall are measured.
REVIEW_PERCENTAGES = (1, 5, 20)

_SIZE_FEATURES = ("size", "size_squared")


def extract_observations(ledger_df: DataFrame) -> DataFrame:
    """Extract each transaction's features, attributed to the sending account or, for deposits, the receiving one.

    A missing `amount_kzt` is derived from the transaction's amount and exchange rate. Transactions that still have
    no positive amount get `valued` = 0 and are scored on their other features only.
    """
    converted_amount_sql = (
        f"amount * IF(currency = '{BASE_CURRENCY}', 1, exchange_rate)"
    )
    converted_df = ledger_df.withColumn(
        "amount_kzt", coalesce("amount_kzt", expr(converted_amount_sql).cast(TOTAL))
    )
    return converted_df.withColumn(
        "size", expr("IF(amount_kzt > 0, ln(amount_kzt), 0)")
    ).selectExpr(
        "transaction_id",
        "coalesce(from_account_id, to_account_id) AS account_id",
        "amount_kzt",
        "int((amount_kzt > 0) IS TRUE) AS valued",
        "size",
        "size * size AS size_squared",
        *(
            f"int(({condition}) IS TRUE) AS {feature}"
            for feature, condition in BINARY_FEATURES.items()
        ),
    )


def fit_profiles(observations_df: DataFrame) -> DataFrame:
    """Aggregate each account's transaction count (`ops`) and the sum of each feature."""
    feature_sums = (
        F.sum(feature).alias(f"sum_{feature}")
        for feature in ("valued", *_SIZE_FEATURES, *BINARY_FEATURES)
    )
    return (
        observations_df.filter("account_id IS NOT NULL")
        .groupBy("account_id")
        .agg(count("*").alias("ops"), *feature_sums)
    )


def score_observations(
    observations_df: DataFrame, profiles_df: DataFrame, bank: BankState
) -> DataFrame:
    """Score the observations that the profiles were fitted on. A score is a sum of negative log-probabilities."""
    count_cols = dict.fromkeys(_SIZE_FEATURES, "sum_valued") | dict.fromkeys(
        BINARY_FEATURES, "ops"
    )
    mean_exprs = (
        f"coalesce(try_divide(sum(sum_{feature}), sum({count_col})), 0) AS {feature}"
        for feature, count_col in count_cols.items()
    )
    global_means = profiles_df.selectExpr(*mean_exprs).first()
    owners_df = lookup_join(bank.accounts, bank.customers, "customer_id").select(
        "account_id", "customer_id", "status"
    )
    enriched_df = skewed_lookup_join(
        observations_df, profiles_df.join(owners_df, "account_id", "left"), "account_id"
    )

    expected_log_amount, components = _build_score_components(global_means)
    reasons = [
        struct(value.alias("value"), lit(name).alias("name"))
        for name, value in components.items()
    ]
    top_reason = greatest(*reasons)
    return enriched_df.select(
        "transaction_id",
        "account_id",
        "customer_id",
        "amount_kzt",
        exp(expected_log_amount).cast(TOTAL).alias("usual_kzt"),
        F.round(reduce(operator.add, components.values()), 6).alias("score"),
        when(top_reason["value"] > 0, top_reason["name"]).alias("main_reason"),
        (col("amount_kzt") > SUSPICIOUS_THRESHOLD_KZT).alias("above_threshold"),
    )


@job
def transaction_anomaly_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the account profiles and rank all transactions for review by descending anomaly score.

    `main_reason` is the largest score component, and `above_threshold` indicates whether the fixed reporting
    threshold would also have flagged the transaction.
    """
    bank = BankState(spark, input_dir)
    observations_df = extract_observations(bank.ledger)
    with OutputFolder(spark, output_dir).publish() as draft:
        profiles_df = draft.replace(ACCOUNT_PROFILES, fit_profiles(observations_df))
    scored_df = materialize(score_observations(observations_df, profiles_df, bank))
    ranked_df = add_serial_key(
        scored_df.withColumn("calm", -col("score")),
        "review_rank",
        ["calm", "transaction_id"],
    )
    return ranked_df.select("review_rank", *scored_df.columns)


@job
def anomaly_review_yield(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate the anomaly ranking and the fixed-threshold baseline against analyst verdicts.

    For each `selection`, report the number of transactions selected, decided by a review and confirmed, along with
    precision (confirmed / decided) and recall (confirmed / all confirmed). A transaction's label is its latest
    `confirmed` or `cleared` verdict, matched case-insensitively. Verdicts are never used as model input.
    """
    reviews_df = read_table(spark, input_dir, TRANSACTION_REVIEWS).filter(
        "lower(verdict) IN ('confirmed', 'cleared')"
    )
    verdicts_df = reviews_df.groupBy("transaction_id").agg(
        expr("max_by(lower(verdict) = 'confirmed', review_id) AS hit")
    )
    transaction_count = BankState(spark, input_dir).ledger.count()
    selections = {"all": lit(True), "above_threshold": col("above_threshold")} | {
        f"top_{percent}_percent": col("review_rank") * 100
        <= percent * transaction_count
        for percent in REVIEW_PERCENTAGES
    }
    counts_df = materialize(
        lookup_join(
            transaction_anomaly_model(spark, input_dir), verdicts_df, "transaction_id"
        )
        .select("hit", explode(matching_labels(selections.items())).alias("selection"))
        .groupBy("selection")
        .agg(
            count("*").alias("selected"),
            count("hit").alias("decided"),
            count_if("hit").alias("confirmed"),
        )
    )
    total_confirmed = counts_df.agg(F.max("confirmed")).scalar()
    return counts_df.withColumns(
        {
            "precision": try_divide("confirmed", "decided"),
            "recall": try_divide("confirmed", total_confirmed),
        }
    )


def _build_score_components(global_means: Row) -> tuple[Column, dict[str, Column]]:
    """Return the account's expected log amount and the score components by reason, with `global_means` as the prior."""

    def leave_one_out_sum(feature: str) -> Column:
        return zeroifnull(col(f"sum_{feature}") - col(feature))

    effective_count = leave_one_out_sum("valued") + PRIOR_WEIGHT

    def smoothed_mean(feature: str) -> Column:
        weight = (
            effective_count
            if feature in _SIZE_FEATURES
            else zeroifnull(col("ops") - 1) + PRIOR_WEIGHT
        )
        return (
            leave_one_out_sum(feature) + PRIOR_WEIGHT * global_means[feature]
        ) / weight

    variance = greatest(
        smoothed_mean("size_squared") - smoothed_mean("size") ** 2, lit(MIN_VARIANCE)
    )
    positive_deviation = greatest(col("size") - smoothed_mean("size"), lit(0.0))
    # Use Student's t so that large deviations score lower on accounts with little history.
    components = {
        "large_amount": (effective_count + 1)
        / 2
        * log1p(positive_deviation**2 / (variance * effective_count))
    }
    components |= {
        feature: when(col(feature) == 1, -log(smoothed_mean(feature))).otherwise(0.0)
        for feature in BINARY_FEATURES
    }
    is_restricted = col("status").isin("blocked", "frozen")
    return smoothed_mean("size"), components | {
        "restricted_customer": when(is_restricted, RESTRICTED_PENALTY).otherwise(0.0)
    }
