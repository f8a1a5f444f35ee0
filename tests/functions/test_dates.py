from datetime import timedelta

from lodgemart.functions.dates import (
    MICROSECOND,
    epoch_micros,
    month_of,
    month_range,
    time_bucket,
    within_days,
)
from tests.support.compare import evaluate
from tests.support.sources import at, day


def test_epoch_micros_ignores_session_time_zone(spark):
    # The test session's time zone skips the first hour of 2024-09-08 (DST gap).
    timestamps = [
        at("1969-12-31 23:59:59.999999"),
        at("2024-09-08 00:30"),
        at("9999-12-31 23:59:59"),
    ]
    expected = [(ts - at("1970-01-01")) // MICROSECOND for ts in timestamps]
    assert (
        evaluate(spark, epoch_micros("value"), timestamps, "timestamp_ntz") == expected
    )


def test_time_buckets_have_equal_width_before_epoch(spark):
    timestamps = [
        at("1969-12-31 22:59"),
        at("1969-12-31 23:00"),
        at("1970-01-01 00:59"),
    ]
    buckets = evaluate(
        spark, time_bucket("value", timedelta(hours=1)), timestamps, "timestamp_ntz"
    )
    assert buckets == [-2, -1, 0]


def test_within_days_includes_entire_end_date(spark):
    start, end = at("2025-03-02"), at("2025-06-01")
    timestamps = [start - MICROSECOND, start, end - MICROSECOND, end, None]
    in_range = within_days("value", day("2025-03-02"), day("2025-05-31"))
    assert evaluate(spark, in_range, timestamps, "timestamp_ntz") == [
        False,
        True,
        True,
        False,
        None,
    ]


def test_month_range_crosses_year_boundary(spark):
    months = month_range(month_of("value"), day("2025-01-15"))
    assert evaluate(spark, months, [day("2024-11-30"), day("2025-01-31")], "date") == [
        [day("2024-11-01"), day("2024-12-01"), day("2025-01-01")],
        [day("2025-01-01")],
    ]
