"""Physical layouts that replace indexes by enabling data skipping on Parquet min/max statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id, struct

# Skip the shuffle if the file count would be at most this multiple of the count for perfectly sorted input.
MAX_SCATTER = 4


def cluster_by_range(df: DataFrame, *columns: str) -> DataFrame:
    """Range-partition and sort `df` so that each output file holds one sorted range of `columns`.

    End `columns` with a unique key so that a skewed value can be split across as many tasks and files as
    it needs.
    """
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)


def arrange_for_partitioned_write(
    df: DataFrame, partition_column: str, *sort_columns: str
) -> DataFrame:
    """Prepare `df` for a write partitioned by `partition_column`, with each file sorted by `sort_columns`.

    Input that is already roughly grouped by the partition column, such as logs by date, is sorted without a shuffle,
    so file ranges within a partition may overlap. Scattered input would make every task write a file to every
    partition, so it goes through `cluster_by_range` instead.
    """
    task_partitions = df.select(
        spark_partition_id().alias("task"), struct(partition_column).alias("folder")
    ).distinct()
    file_count, ideal_file_count = task_partitions.selectExpr(
        "count(*)", "count(DISTINCT task) + count(DISTINCT folder)"
    ).first()
    if file_count > MAX_SCATTER * ideal_file_count:
        return cluster_by_range(df, partition_column, *sort_columns)
    return df.sortWithinPartitions(partition_column, *sort_columns)
