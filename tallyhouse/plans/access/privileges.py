"""Resolve the direct and effective privileges of each role on each object."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    bit_or,
    col,
    expr,
    greatest,
    isnotnull,
    lit,
    max_by,
    posexplode,
    struct,
    transform,
    upper,
    when,
)

from tallyhouse.catalog import job
from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.logic import any_of, first_matching_label
from tallyhouse.operators.joins import (
    lookup_join,
    cross_join,
    skewed_lookup_join,
    tiled_join,
)
from tallyhouse.plans.access.roles import resolve_inherited_roles, get_superusers
from tallyhouse.plans.access.tables import ACCESS_LOG, PRIVILEGES
from tallyhouse.sources.output import OutputFolder
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table

EFFECTIVE_PRIVILEGES = "effective_privileges"

# Privilege sources in order of precedence; the first match is reported.
SOURCES = ("superuser", "owner", "direct", "inherited")

_OBJECT = ["schema_name", "object_name"]
_ROLE_OBJECT_KEY = ["role_name", *_OBJECT]
# Privilege sets are encoded as bitmasks, so each is shuffled as one integer instead of up to seven rows.
_ALL_PRIVILEGES_MASK = (1 << len(PRIVILEGES)) - 1


def get_created_objects(log_df: DataFrame) -> DataFrame:
    """Return each created object with its `created_seq` and current `owner`."""
    return (
        log_df.filter("action IN ('create_object', 'alter_owner')")
        .dropna(subset=_OBJECT)
        .groupBy(*_OBJECT)
        .agg(
            expr("min(seq) FILTER (WHERE action = 'create_object') AS created_seq"),
            max_by("role_name", "seq").alias("owner"),
        )
        .filter("created_seq IS NOT NULL")
    )


def get_direct_grants(log_df: DataFrame, objects_df: DataFrame) -> DataFrame:
    """Return each privilege whose latest applicable statement is a grant, with that statement's `granted_seq`."""
    unpivoted_df = _pivot_grants_by_object(log_df, objects_df).unpivot(
        _ROLE_OBJECT_KEY, list(PRIVILEGES), "privilege", "granted_seq"
    )
    return unpivoted_df.filter("granted_seq IS NOT NULL")


def _pivot_grants_by_object(log_df: DataFrame, objects_df: DataFrame) -> DataFrame:
    """Return one row per role and object, with a column per privilege holding the `seq` of its active grant, if any.

    A statement applies only to objects that already exist. If a role's latest statement for a privilege predates
    an object, so do all earlier ones. The log is therefore reduced to the latest statements first, and only the
    remaining schema-wide grants are expanded to one row per object.
    """
    revoke_cols = [f"revoke_{privilege}" for privilege in PRIVILEGES]
    grant_cols = [f"grant_{privilege}" for privilege in PRIVILEGES]

    def get_latest_seq(action: str, privilege: str) -> Column:
        includes_privilege = arrays_overlap("named", lit([privilege, "ALL"]))
        return F.max(
            when((col("action") == action) & includes_privilege, col("seq"))
        ).alias(f"{action}_{privilege}")

    latest_df = materialize(
        log_df.filter("action IN ('grant', 'revoke')")
        .withColumn("named", transform("privileges", lambda name: upper(name)))
        .groupBy(*_ROLE_OBJECT_KEY)
        .agg(
            *(
                get_latest_seq(action, privilege)
                for action in ("grant", "revoke")
                for privilege in PRIVILEGES
            )
        )
    )
    schema_level_df = latest_df.filter("object_name = '*'").drop("object_name")
    object_level_df = skewed_lookup_join(
        latest_df.filter("object_name <> '*'"),
        objects_df.drop("owner"),
        _OBJECT,
        "inner",
    )
    schema_revokes_df = schema_level_df.select(
        "role_name", "schema_name", struct(*revoke_cols).alias("wider")
    )
    object_level_df = lookup_join(
        object_level_df, schema_revokes_df, ["role_name", "schema_name"]
    )
    object_level_df = object_level_df.withColumns(
        {name: greatest(name, f"wider.{name}") for name in revoke_cols}
    ).drop("wider")
    active_schema_grants_df = schema_level_df.filter(
        any_of(_is_grant_active(privilege) for privilege in PRIVILEGES)
    )
    expanded_grants_df = tiled_join(
        active_schema_grants_df, objects_df.drop("owner"), "schema_name"
    )

    def get_granted_seq(privilege: str) -> Column:
        seq = col(f"grant_{privilege}")
        return when(
            _is_grant_active(privilege) & (seq > col("created_seq")), seq
        ).alias(privilege)

    return (
        object_level_df.unionByName(expanded_grants_df)
        .groupBy(*_ROLE_OBJECT_KEY, "created_seq")
        .agg(*(F.max(name).alias(name) for name in grant_cols + revoke_cols))
        .select(*_ROLE_OBJECT_KEY, *map(get_granted_seq, PRIVILEGES))
    )


def _is_grant_active(privilege: str) -> Column:
    return expr(
        f"grant_{privilege} IS NOT NULL AND (revoke_{privilege} > grant_{privilege}) IS NOT TRUE"
    )


def resolve_effective_privileges(log_df: DataFrame) -> DataFrame:
    """Return each role, object and privilege in effect at the end of the log, with its highest-precedence `source`.

    Superusers have every privilege, so their rows need no aggregation and are unioned in at the end.
    """

    def load_objects_and_direct_masks() -> tuple[DataFrame, DataFrame]:
        objects_df = materialize(get_created_objects(log_df))
        owner_masks_df = objects_df.select(
            col("owner").alias("role_name"),
            *_OBJECT,
            lit(_ALL_PRIVILEGES_MASK).alias("owner"),
        )
        grant_mask = sum(
            isnotnull(name).cast("int") * (1 << position)
            for position, name in enumerate(PRIVILEGES)
        )
        grant_masks_df = (
            _pivot_grants_by_object(log_df, objects_df)
            .select(*_ROLE_OBJECT_KEY, grant_mask.alias("direct"))
            .filter("direct > 0")
        )
        return objects_df, materialize(
            _merge_privilege_masks(owner_masks_df, grant_masks_df)
        )

    (objects_df, direct_masks_df), memberships_df, superusers_df = run_concurrently(
        log_df.sparkSession,
        load_objects_and_direct_masks,
        lambda: materialize(resolve_inherited_roles(log_df).drop("depth")),
        lambda: materialize(get_superusers(log_df)),
    )
    inheritable_masks_df = direct_masks_df.selectExpr(
        "role_name AS granted_role",
        *_OBJECT,
        "coalesce(owner, 0) | coalesce(direct, 0) AS inherited",
    )
    direct_masks_df, memberships_df = (
        lookup_join(df, superusers_df, "role_name", "left_anti")
        for df in (direct_masks_df, memberships_df)
    )
    non_superuser_masks_df = _merge_privilege_masks(
        direct_masks_df,
        tiled_join(memberships_df, inheritable_masks_df, "granted_role").drop(
            "granted_role"
        ),
    )
    superuser_masks_df = cross_join(
        objects_df.select(*_OBJECT, lit(_ALL_PRIVILEGES_MASK).alias("superuser")),
        superusers_df,
    )
    source = first_matching_label(
        (name, expr(f"getbit({name}, bit) = 1")) for name in SOURCES
    )
    return (
        non_superuser_masks_df.unionByName(superuser_masks_df, allowMissingColumns=True)
        .select("*", posexplode(lit(list(PRIVILEGES))).alias("bit", "privilege"))
        .select(*_ROLE_OBJECT_KEY, "privilege", source.alias("source"))
        .filter("source IS NOT NULL")
    )


@job
def grants_current(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each role's current direct privileges after applying all grants and revokes."""
    log_df = read_table(spark, input_dir, ACCESS_LOG)
    return get_direct_grants(log_df, get_created_objects(log_df))


@job
def effective_privileges(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each role's privileges from superuser status, ownership, direct grants and inheritance.

    Members inherit a role's grants and ownership privileges, but not its superuser status.
    """
    with OutputFolder(spark, output_dir).publish() as draft:
        return draft.replace(
            EFFECTIVE_PRIVILEGES,
            resolve_effective_privileges(read_table(spark, input_dir, ACCESS_LOG)),
        )


def _merge_privilege_masks(masks_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union the inputs and aggregate each source's bitmask column, if present, by bitwise OR per role and object."""
    for other_df in other_dfs:
        masks_df = masks_df.unionByName(other_df, allowMissingColumns=True)
    return masks_df.groupBy(*_ROLE_OBJECT_KEY).agg(
        *(bit_or(name).alias(name) for name in SOURCES if name in masks_df.columns)
    )
