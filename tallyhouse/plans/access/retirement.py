"""Deprovision the roles of offboarded users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit

from tallyhouse.catalog import job
from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.access.privileges import get_created_objects, get_direct_grants
from tallyhouse.plans.access.roles import get_latest_memberships, get_superusers
from tallyhouse.plans.access.tables import ACCESS_LOG
from tallyhouse.sources.output import OutputFolder
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table


@job
def role_retirement(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    heir: str = "postgres",
) -> DataFrame:
    """Drop roles whose memberships have all been revoked, and count each one's affected objects, grants and members.

    Superusers and `heir` are never dropped. A dropped role's objects are reassigned to `heir`, and its grants and
    members are removed; a member that loses its last group this way is not retired in the same run. The `roles`,
    `objects`, `grants` and `memberships` tables are published atomically, so none ever references a dropped role.
    """
    log_df = read_table(spark, input_dir, ACCESS_LOG)
    membership_log_df = log_df.filter("role_name <> granted_role")
    objects_df, memberships_df = run_concurrently(
        spark,
        lambda: materialize(get_created_objects(log_df)),
        lambda: materialize(
            get_latest_memberships(membership_log_df)
            .filter("is_member")
            .select("role_name", "granted_role")
        ),
    )
    candidates_df = membership_log_df.filter(
        (col("action") == "grant_role") & (col("role_name") != heir)
    )
    retained_roles_df = memberships_df.select("role_name").union(get_superusers(log_df))
    grants_df, retired_roles_df = run_concurrently(
        spark,
        lambda: materialize(get_direct_grants(log_df, objects_df)),
        lambda: materialize(
            candidates_df.select("role_name")
            .distinct()
            .subtract(retained_roles_df.distinct())
        ),
    )

    def exclude_retired_roles(df: DataFrame, role_col: str = "role_name") -> DataFrame:
        return lookup_join(
            df, retired_roles_df.toDF(role_col), role_col, "left_anti"
        ).select(*df.columns)

    role_names_df = (
        log_df.select(explode(array("role_name", "granted_role")).alias("role_name"))
        .dropna()
        .distinct()
    )
    roles_df = lookup_join(
        role_names_df,
        get_superusers(log_df).withColumn("is_superuser", lit(True)),
        "role_name",
    ).fillna(False)
    ownership_df = lookup_join(
        objects_df,
        retired_roles_df.toDF("owner").withColumn("heir", lit(heir)),
        "owner",
    )
    with OutputFolder(spark, output_dir).publish() as draft:
        draft.write_all(
            replace={
                "roles": exclude_retired_roles(roles_df),
                "objects": ownership_df.selectExpr(
                    "schema_name", "object_name", "coalesce(heir, owner) AS owner"
                ),
                "grants": exclude_retired_roles(grants_df),
                "memberships": exclude_retired_roles(memberships_df, "granted_role"),
            }
        )

    groupings_by_metric = {
        "objects_reassigned": objects_df.groupBy("owner"),
        "grants_dropped": grants_df.groupBy("role_name"),
        "members_removed": memberships_df.groupBy("granted_role"),
    }
    report_df = retired_roles_df
    for metric, grouped_by_role in groupings_by_metric.items():
        report_df = lookup_join(
            report_df, grouped_by_role.count().toDF("role_name", metric), "role_name"
        )
    return report_df.fillna(0)
