from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from tallyhouse.concurrency import run_concurrently
from tallyhouse.errors import SchemaMismatchError, TallyhouseError
from tallyhouse.schema import BIGINT, TEXT, Field, Table
from tallyhouse.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from tallyhouse.sources.tables import check_stored_schema


def get_first_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_stored_schema_is_validated(spark, inputs):
    stored_table = Table("t", [Field("a", TEXT), Field("extra", TEXT)])
    inputs.add(stored_table)
    check_stored_schema(spark, inputs.path, Table("t", [Field("a", TEXT)]))
    with pytest.raises(
        SchemaMismatchError, match="a is string, not bigint; b is missing"
    ):
        check_stored_schema(
            spark, inputs.path, Table("t", [Field("a", BIGINT), Field("b", TEXT)])
        )


def test_keys_must_be_declared_columns():
    with pytest.raises(ValueError, match="undeclared"):
        Table("t", [Field("a", BIGINT)], primary_key=["b"])


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_file = get_first_file(materialize(spark.range(1)))
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, lambda: get_first_file(materialize(spark.range(1)))
        )
        assert scoped_file.exists()
    assert unscoped_file.is_relative_to(
        urlparse(spark.conf.get("spark.checkpoint.dir")).path
    )
    assert unscoped_file.exists()
    assert not scoped_file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(TallyhouseError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
