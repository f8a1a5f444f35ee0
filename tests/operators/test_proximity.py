import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from lodgemart.functions.dates import MICROSECOND, start_of_day
from lodgemart.operators import tiles
from lodgemart.operators.proximity import find_close_predecessors
from tests.support.compare import assert_rows
from tests.support.sources import at, day

TOLERANCE = timedelta(minutes=10)


def generate_bookings(seed):
    """Generate rows at and near the tolerance boundary, about half with a duplicate ID."""
    rng = random.Random(seed)

    def generate_timestamp():
        minutes = rng.choice([rng.randrange(-3, 3) * 5, rng.randrange(-200, 200)])
        return (
            at("1970-01-01")
            + timedelta(minutes=minutes)
            + rng.choice([0, 0, 1]) * MICROSECOND
        )

    rows = [
        (
            rng.choice("aaab"),
            rng.choice([1.0, 1.0, 2.0]),
            rng.randrange(-20, 500),
            generate_timestamp(),
        )
        for _ in range(500)
    ]
    return rows + rows[:50]


@pytest.mark.parametrize("crowd", [1, 30, 10_000])
def test_counting_and_pairwise_strategies_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(tiles, "IDS_PER_TILE", 90)
    rows = generate_bookings(crowd)
    predecessors = {}
    for key, value, row_id, time in rows:
        for other in rows:
            is_close = other[:2] == (key, value) and abs(other[3] - time) <= TOLERANCE
            if is_close and other[2] < row_id:
                predecessors.setdefault((key, row_id), set()).add(other[2])

    df = spark.createDataFrame(
        rows, "key string, value double, id long, time timestamp_ntz"
    )
    assert_rows(
        find_close_predecessors(df, TOLERANCE, crowd),
        [(*key_and_id, min(ids), len(ids)) for key_and_id, ids in predecessors.items()],
    )


def test_counts_dense_group_with_a_billion_pairs(spark, no_broadcast):
    # With 100 IDs per second, each ID matches lower IDs in the same second and the previous 600.
    second = F.floor(F.col("id") / 100)
    time = start_of_day(day("2025-01-01")) + F.make_dt_interval(secs=second)
    df = spark.range(65_000).withColumns(
        {"key": F.lit("a"), "value": F.lit(1.0), "time": time}
    )
    expected_first_id = F.greatest((second - 600) * 100, F.lit(0))
    is_correct = (F.col("first_id") == expected_first_id) & (
        F.col("matches") == F.col("id") - expected_first_id
    )
    assert_rows(
        find_close_predecessors(df, TOLERANCE).groupBy(is_correct).count(),
        [(True, 64_999)],
    )


@pytest.mark.parametrize(("retry_seconds", "reach"), [(30, 630), (86_400, 600)])
def test_counts_dense_group_with_two_versions_per_id(spark, retry_seconds, reach):
    # 50 IDs per second, each retried once, produce over a billion ID pairs.
    second = F.floor(F.col("id") / 50)
    time = start_of_day(day("2025-01-01")) + F.make_dt_interval(
        secs=second + F.col("delay")
    )
    df = spark.range(50_000).withColumn("delay", F.explode(F.lit([0, retry_seconds])))
    df = df.withColumns({"key": F.lit("a"), "value": F.lit(1.0), "time": time})
    expected_first_id = F.greatest((second - reach) * 50, F.lit(0))
    is_correct = (F.col("first_id") == expected_first_id) & (
        F.col("matches") == F.col("id") - expected_first_id
    )
    assert_rows(
        find_close_predecessors(df, TOLERANCE).groupBy(is_correct).count(),
        [(True, 49_999)],
    )
