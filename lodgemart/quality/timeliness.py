"""Completeness and timeliness checks for the source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.defaults import START_DATE, RUN_DATE
from lodgemart.functions.aggregates import days_percentile, total
from lodgemart.functions.dates import day_of, month_of, within_days
from lodgemart.operators.rows import build_calendar, union_all
from lodgemart.sources import Source, read

# Sources that receive new rows daily, mapped to their date or timestamp column.
DAILY_SOURCES = {
    "reservations": "created_at",
    "daily_indicators": "grouped_date",
    "attendances": "created_at",
    "flow_events": "created_at",
}
# Number of preceding weeks in the same-weekday baseline.
BASELINE_WEEKS = 4


def source_daily_volumes(
    spark: SparkSession,
    source: Source,
    first_day: date = START_DATE,
    run_date: date = RUN_DATE,
    factor: float = 2.0,
) -> DataFrame:
    """Count rows per daily source and day, and flag days with likely missing or duplicated data.

    A refresh does not detect partial extracts. ``state`` is ``low`` or ``high`` when the count
    differs by more than a factor of ``factor`` from ``usual_rows``, the mean for the same weekday
    over the previous four weeks. Both columns are null in the first four weeks.
    """
    source_dfs = (
        read(spark, source, table)
        .filter(within_days(time, first_day, run_date))
        .select(
            F.lit(table).alias("table_name"),
            day_of(time).alias("day"),
            F.lit(1).alias("rows"),
        )
        for table, time in DAILY_SOURCES.items()
    )
    table_names = F.explode(F.lit(list(DAILY_SOURCES)))
    date_spine = build_calendar(spark, first_day, run_date).withColumn(
        "table_name", table_names
    )

    weekday_window = Window.partitionBy("table_name", F.dayofweek("day")).orderBy("day")
    baseline_window = weekday_window.rowsBetween(-BASELINE_WEEKS, -1)
    count = F.col("row_count")
    baseline = F.col("usual_rows")
    has_history = F.count(count).over(baseline_window) == BASELINE_WEEKS
    state = (
        F.when(count * factor < baseline, "low")
        .when(count > baseline * factor, "high")
        .when(baseline.isNotNull(), "normal")
    )
    return (
        union_all([*source_dfs, date_spine])
        .groupBy("table_name", "day")
        .agg(total("rows").alias("row_count"))
        .withColumn(
            "usual_rows", F.when(has_history, F.avg(count).over(baseline_window))
        )
        .withColumn("state", state)
    )


def recording_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the delay in days from booking to recording, per engine and recording month.

    This shows how long late-arriving rows keep changing a day's sales. ``postdated`` rows, booked
    on a later day than they were recorded, are counted but excluded from the delay statistics.
    """
    delay_days = F.date_diff(day_of("created_at"), day_of("reservation_date"))
    return (
        read(spark, source, "reservations")
        .dropna(subset=["created_at", "reservation_date"])
        .withColumn("delay", F.when(delay_days >= 0, delay_days))
        .groupBy("booking_engine", month_of("created_at").alias("month"))
        .agg(
            F.count("*").alias("reservations"),
            F.count_if(delay_days < 0).alias("postdated"),
            F.count_if(delay_days > 0).alias("late"),
            days_percentile("delay", 0.95).alias("p95_days"),
            days_percentile("delay", 0.99).alias("p99_days"),
            F.max("delay").alias("max_days"),
        )
    )
