"""Train and apply a logistic regression model that predicts transaction failures."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyhouse.catalog import job
from tallyhouse.functions.dates import timestamp_ntz_or_now
from tallyhouse.plans.bank.tables import BASE_CURRENCY, LEDGER
from tallyhouse.sources.output import OutputFolder
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table

FAILURE_MODEL = "failure_model"

# String features are treated as categorical, and nulls are ignored. All features have low cardinality.
FEATURES = {
    "size": "double(floor(2 * log10(greatest(coalesce(amount_kzt, amount), 1))))",
    "size_band": "string(floor(log10(greatest(coalesce(amount_kzt, amount), 1))))",
    "foreign": f"string(currency <> '{BASE_CURRENCY}')",
    "currency_code": "currency",
    "kind": "type",
    "time_of_day": "string(hour(created_at) DIV 3)",
}
NUM_HASHED_FEATURES = 4_096


def fit_failure_model(labeled_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to transactions with the boolean label `failed`.

    The ledger is scanned once and aggregated into counts per combination of features and label. The optimizer
    iterates over these weighted rows, so the training set size doesn't grow with the ledger.
    """
    feature_counts = (
        _add_features(labeled_df)
        .groupBy(*FEATURES, col("failed").cast("double"))
        .count()
    )
    # One row with null features per label keeps the fit finite when a label is missing or the input is empty.
    pseudo_counts = labeled_df.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        "double(id) AS failed", "1L AS count"
    )
    training_df = materialize(
        feature_counts.unionByName(pseudo_counts, allowMissingColumns=True)
    )
    estimator = LogisticRegression(
        labelCol="failed", weightCol="count", regParam=1e-3, maxIter=50, tol=1e-4
    )
    return estimator.fit(_hash_features(training_df))


def score_failures(
    transactions: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Add each transaction's `failure_probability`."""
    predictions = model.transform(_hash_features(_add_features(transactions)))
    return predictions.select(
        *transactions.columns,
        vector_to_array("probability")[1].alias("failure_probability"),
    )


@job
def transaction_failure_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = datetime(2025, 3, 1),
) -> DataFrame:
    """Train on settled transactions created before `cutoff`, save the model, and score all later transactions."""
    label = expr("CASE status WHEN 'failed' THEN true WHEN 'completed' THEN false END")
    ledger = read_table(spark, input_dir, LEDGER).withColumn("failed", label)
    is_before_cutoff = col("created_at") < timestamp_ntz_or_now(cutoff)
    with OutputFolder(spark, output_dir).publish() as draft:
        fit_failure_model(ledger.filter(is_before_cutoff & label.isNotNull())).save(
            draft.reserve(FAILURE_MODEL)
        )
    model = LogisticRegressionModel.load(draft.path_of(FAILURE_MODEL))
    return score_failures(ledger.filter(~is_before_cutoff), model).select(
        "transaction_id", "failed", "failure_probability"
    )


def _add_features(transactions: DataFrame) -> DataFrame:
    return transactions.withColumns(
        {name: expr(sql_expr) for name, sql_expr in FEATURES.items()}
    )


def _hash_features(df: DataFrame) -> DataFrame:
    return FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    ).transform(df)
