from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.exchange import (
    BLOCK_SCHEMA,
    ShuffleExchange,
    make_record_dtype,
    make_records,
)
from tallyhouse.llm.tasks import map_batches
from tests.support import collect_multiset


@pytest.mark.parametrize("fan_out", [3, 1024])
def test_routes_records_to_correct_shard_for_any_fan_out(spark, fan_out):
    exchange = ShuffleExchange(20, fan_out)
    record_dtype = make_record_dtype(value="<i8")

    def scatter_batches(batches):
        for batch in batches:
            values = batch["id"].to_numpy()
            for kind in (1, 0):
                blocks = exchange.scatter(
                    make_records(record_dtype, values % 20, value=values + kind), kind
                )
                assert len(blocks) <= fan_out
                yield blocks

    def aggregate_shard(shard, record_groups):
        kinds, sums = zip(
            *((kind, int(np.sum(records["value"]))) for kind, records in record_groups),
            strict=True,
        )
        yield pa.record_batch(
            [[shard], [str(kinds)], [sum(sums)]], ["shard", "kinds", "total"]
        )

    blocks = map_batches(
        spark.range(1000, numPartitions=4), scatter_batches, BLOCK_SCHEMA
    )
    result = exchange.gather(
        blocks,
        {0: record_dtype, 1: record_dtype},
        aggregate_shard,
        "shard long, kinds string, total long",
    )
    assert collect_multiset(result) == collect_multiset(
        (shard, "(0, 1)", 2 * sum(range(shard, 1000, 20)) + 50) for shard in range(20)
    )
