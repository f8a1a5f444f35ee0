from lodgemart.operators.cumulative import cumulative_by_day, find_threshold_dates
from lodgemart.operators.rows import repeat_rows, top_per_key
from tests.support.compare import assert_rows
from tests.support.sources import day

MONDAY = day("2025-01-06")
TUESDAY = day("2025-01-07")


def test_top_per_key_returns_entire_row_and_ranks_nulls_lowest(spark):
    rows = [
        ("a", 1, "z"),
        ("a", 2, None),
        ("a", None, "zz"),
        (None, 5, "x"),
        (None, 5, "y"),
    ]
    df = spark.createDataFrame(rows, "key string, rank int, name string")
    assert_rows(
        top_per_key(df, ["key"], ["rank", "name"]), [("a", 2, None), (None, 5, "y")]
    )


def test_rows_are_repeated_across_chunks(spark):
    df = spark.createDataFrame(
        [("a", 1), ("b", 3), ("c", 7)], "name string, copies long"
    )
    assert_rows(repeat_rows(df, "copies", chunk=3), [(name,) for name in "abbbccccccc"])


def test_cumulative_by_day_aggregates_per_day_and_orders_nulls_last(spark):
    rows = [("a", MONDAY, None), ("a", TUESDAY, 2), ("a", TUESDAY, 3), ("a", None, 10)]
    df = spark.createDataFrame(rows, "key string, day date, n long")
    assert_rows(
        cumulative_by_day(df, "key", "day", {"total": "n"}),
        [("a", MONDAY, 1, None), ("a", TUESDAY, 2, 5), ("a", None, 1, 15)],
    )


def test_finds_first_date_when_end_of_day_total_reaches_threshold(spark):
    rows = [
        ("exact", MONDAY, 3),
        ("exact", TUESDAY, 4),
        ("short", MONDAY, 6),
        ("short", None, 9),
    ]
    rows += [("undone", MONDAY, 9), ("undone", MONDAY, -5)]
    rows += [("falls", MONDAY, 9), ("falls", TUESDAY, -5)]
    df = spark.createDataFrame(rows, "key string, day date, n long")
    assert_rows(
        find_threshold_dates(df, "key", "day", {"reached": "n"}, threshold=7),
        [("exact", TUESDAY), ("short", None), ("undone", None), ("falls", MONDAY)],
    )
