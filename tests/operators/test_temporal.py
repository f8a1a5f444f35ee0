import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from lodgemart.functions.dates import MICROSECOND
from lodgemart.operators.sessions import build_session_fragments, merge_sessions
from lodgemart.operators.temporal import (
    as_of_join,
    sum_daily_before_events,
    with_trailing_totals,
)
from tests.support.compare import assert_rows
from tests.support.sources import at, day

HOUR = timedelta(hours=1)

pytestmark = pytest.mark.usefixtures("no_broadcast", "many_partitions")


def generate_timestamped_rows(seed, num_rows, quarters=40):
    """Generate numbered rows near the Unix epoch, often tied or exactly one hour apart."""
    rng = random.Random(seed)

    def generate_timestamp():
        offset = rng.randrange(-quarters, quarters) * HOUR / 4
        return at("1970-01-01") + offset + rng.choice([0, 0, 1, -1]) * MICROSECOND

    keys = ["hot", "hot", "hot", "a", "b", None]
    return [
        (rng.choice(keys), generate_timestamp() if rng.random() < 0.9 else None, n)
        for n in range(num_rows)
    ]


def test_as_of_join_matches_brute_force(spark):
    rows = generate_timestamped_rows(1, 600)
    events = generate_timestamped_rows(2, 120)

    def find_latest_event(key, time):
        candidates = [
            (t, n)
            for k, t, n in events
            if key and time and t and k == key and t <= time
        ]
        return max(
            (event for event in candidates if time - event[0] <= HOUR),
            default=(None, None),
        )

    joined_df = as_of_join(
        spark.createDataFrame(rows, "key string, time timestamp_ntz, row int"),
        spark.createDataFrame(
            events, "key string, event_time timestamp_ntz, event int"
        ),
        ["key"],
        "time",
        "event_time",
        tolerance=HOUR,
    )
    assert_rows(
        joined_df,
        [(key, time, n, *find_latest_event(key, time)) for key, time, n in rows],
    )


def test_trailing_totals_match_brute_force(spark):
    query_rows = generate_timestamped_rows(3, 200)
    facts = generate_timestamped_rows(4, 800)
    totals_df = with_trailing_totals(
        spark.createDataFrame(query_rows, "key string, time timestamp_ntz, moment int"),
        spark.createDataFrame(facts, "key string, time timestamp_ntz, amount int"),
        "key",
        "time",
        HOUR,
        ["amount"],
    )
    expected = [
        (
            key,
            time,
            n,
            sum(a for k, t, a in facts if k == key and t and time - HOUR <= t < time),
        )
        for key, time, n in query_rows
        if key and time
    ]
    assert_rows(totals_df, expected)


def test_large_amount_outside_window_causes_no_precision_loss(spark):
    facts = [("a", at("2025-01-01 10:10"), -1e30), ("a", at("2025-01-01 10:40"), 0.25)]
    totals_df = with_trailing_totals(
        spark.createDataFrame(
            [("a", at("2025-01-01 11:20"))], "key string, time timestamp_ntz"
        ),
        spark.createDataFrame(facts, "key string, time timestamp_ntz, amount double"),
        "key",
        "time",
        HOUR,
        ["amount"],
    )
    assert totals_df.first().amount == 0.25


def test_lookback_includes_event_day_unless_event_is_at_midnight(spark):
    events = [("a", at("2025-01-10 00:00")), ("a", at("2025-01-10 00:01")), ("b", None)]
    events_df = spark.createDataFrame(events, "key string, time timestamp_ntz")
    daily_rows = [
        (key, day("2025-01-01") + timedelta(days=n)) for key in "ab" for n in range(20)
    ]
    daily_df = spark.createDataFrame(daily_rows, "key string, day date")
    assert_rows(
        sum_daily_before_events(daily_df, events_df, "key", "day", "time", days=2),
        [
            ("a", day("2025-01-08"), 1),
            ("a", day("2025-01-09"), 2),
            ("a", day("2025-01-10"), 1),
        ],
    )


def test_excludes_days_between_windows_and_days_without_rows(spark):
    events = [("a", at("2025-01-10")), ("a", at("2025-01-10")), ("a", at("2025-01-20"))]
    rows = [
        ("a", day(f"2025-01-{day_of_month:02}"), 5)
        for day_of_month in (9, 9, 10, 15, 18)
    ]
    result_df = sum_daily_before_events(
        spark.createDataFrame(
            [*rows, ("a", None, 5)], "key string, day date, amount long"
        ),
        spark.createDataFrame(events, "key string, time timestamp_ntz"),
        "key",
        "day",
        "time",
        days=2,
    )
    assert_rows(
        result_df, [("a", day("2025-01-09"), 10, 2), ("a", day("2025-01-18"), 5, 1)]
    )


def test_sessionization_matches_sequential_scan(spark):
    events = generate_timestamped_rows(5, 400, quarters=400)
    session_ends = {}
    event_counts = Counter()
    current_session = None
    for key, time in sorted((key, time) for key, time, _ in events if key and time):
        if (
            current_session is None
            or current_session[0] != key
            or time - session_ends[current_session] > HOUR
        ):
            current_session = (key, time)
        session_ends[current_session] = time
        event_counts[current_session] += 1

    events_df = spark.createDataFrame(
        events, "key string, time timestamp_ntz, event int"
    )
    fragments_df = build_session_fragments(
        events_df, ["key"], "time", HOUR, [F.count("*").alias("events")]
    )
    assert_rows(
        merge_sessions(fragments_df, ["key"], HOUR),
        [
            (*session, end, event_counts[session])
            for session, end in session_ends.items()
        ],
    )
