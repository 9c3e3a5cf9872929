"""Resolve direct and transitive role memberships."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by

from tallyhouse.catalog import job
from tallyhouse.operators.graphs import shortest_paths
from tallyhouse.plans.access.tables import ACCESS_LOG
from tallyhouse.sources.tables import read_table


def get_latest_memberships(log_df: DataFrame) -> DataFrame:
    """Return the latest membership state (`last_seq`, `is_member`) for each `role_name` and `granted_role` pair."""
    return (
        log_df.filter(
            "action IN ('grant_role', 'revoke_role') AND granted_role IS NOT NULL"
        )
        .groupBy("role_name", "granted_role")
        .agg(
            F.max("seq").alias("last_seq"),
            expr("max_by(action = 'grant_role', seq) AS is_member"),
        )
    )


def resolve_inherited_roles(log_df: DataFrame) -> DataFrame:
    """Pair each `role_name` with every other reachable `granted_role`, with the shortest path length as `depth`."""
    edges_df = (
        get_latest_memberships(log_df)
        .filter("is_member")
        .selectExpr("role_name AS source", "granted_role AS target")
    )
    return shortest_paths(edges_df).toDF("role_name", "granted_role", "depth")


def get_superusers(log_df: DataFrame) -> DataFrame:
    """Return the roles whose latest non-null `is_superuser` value is true."""
    status_changes_df = log_df.filter(
        "action IN ('create_role', 'alter_role') AND is_superuser IS NOT NULL"
    )
    latest_status_df = status_changes_df.groupBy("role_name").agg(
        max_by("is_superuser", "seq").alias("is_superuser")
    )
    return latest_status_df.filter("is_superuser").select("role_name")


@job
def role_closure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the transitive closure of role memberships. Cycles are supported."""
    return resolve_inherited_roles(read_table(spark, input_dir, ACCESS_LOG))
