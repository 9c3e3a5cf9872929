import random
from datetime import datetime, timedelta

import pytest

from tallyhouse.operators.intervals import lookup_as_of
from tests.support import collect_dict


@pytest.mark.parametrize("step", [timedelta(minutes=20), timedelta(days=40)])
def test_as_of_lookup_matches_brute_force_search(spark, step):
    rng = random.Random(5)

    def random_timestamp(low, high):
        return datetime(2000, 1, 1) + step * rng.randrange(low, high)

    versions = []
    for version in range(150):
        start = random_timestamp(0, 200)
        end = rng.choice(
            [
                None,
                datetime(9999, 12, 31),
                *(start + step * length for length in range(-2, 25)),
            ]
        )
        versions.append(
            (rng.choice("ab"), start if version % 20 else None, end, version)
        )
    rows = [
        (
            row_id,
            rng.choice(["a", "b", "c", None]),
            random_timestamp(-10, 260) if row_id % 50 else None,
        )
        for row_id in range(1_500)
    ]

    def find_effective_version(key, as_of):
        candidates = [
            (start, end, version)
            for k, start, end, version in versions
            if k == key and as_of and start
        ]
        return max(
            (
                (s, v)
                for s, end, v in candidates
                if s <= as_of and (end is None or end > as_of)
            ),
            default=(0, None),
        )[1]

    result_df = lookup_as_of(
        spark.createDataFrame(rows, "row int, key string, at timestamp_ntz"),
        spark.createDataFrame(
            versions,
            "key string, valid_from timestamp_ntz, valid_to timestamp_ntz, version int",
        ),
        "key",
        at="at",
        tie_break="version",
    )
    assert collect_dict(result_df, "row", "version") == {
        row_id: find_effective_version(key, as_of) for row_id, key, as_of in rows
    }
