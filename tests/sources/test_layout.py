import pyarrow.parquet as pq
import pytest

from tallyhouse.sources.layout import arrange_for_partitioned_write
from tests.support import rows_moved


@pytest.mark.parametrize(("day", "shuffles"), [("id DIV 1000", 0), ("id % 20", 1)])
def test_partitioned_write_shuffles_only_to_limit_file_count(
    spark, tmp_path, day, shuffles
):
    df = spark.range(20_000, numPartitions=10).selectExpr(
        f"nullif({day}, 0) AS day", "-id AS place"
    )
    with rows_moved(spark) as metrics:
        arrange_for_partitioned_write(df, "day", "place").write.partitionBy(
            "day"
        ).parquet(str(tmp_path / "rows"))
    values_per_file = [
        pq.ParquetFile(file).read()["place"].to_pylist()
        for file in tmp_path.glob("rows/day=*/*.parquet")
    ]
    assert metrics["shuffled"] // 20_000 == shuffles
    assert len(values_per_file) <= 30
    assert all(values == sorted(values) for values in values_per_file)
    assert sorted(value for values in values_per_file for value in values) == list(
        range(-19_999, 1)
    )
