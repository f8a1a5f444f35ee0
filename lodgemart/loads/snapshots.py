"""Backfill the sales history that is lost when the sales report is overwritten each day."""

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.defaults import START_DATE, RUN_DATE
from lodgemart.entities.reservations import HORIZONS, recorded_by, aggregate_sales
from lodgemart.functions.aggregates import sum_if_or_zero
from lodgemart.functions.dates import day_of, month_of
from lodgemart.sinks.layouts import partition_by_value
from lodgemart.sinks.scratch import resolve_target_folder
from lodgemart.sinks.table import Table
from lodgemart.sources import Source, read


def sales_snapshot_backfill(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first_day: date = START_DATE,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Rebuild point-in-time month-end snapshots of each company's 30-day and 90-day sales.

    Overwrites the ``sales_history`` partitions from ``first_day`` through ``run_date`` in a single
    pass over the reservations. Other snapshots are left unchanged. Returns the full history.
    """
    snapshot_dates = _get_month_ends(first_day, run_date)
    if not snapshot_dates:
        raise ValueError(f"No month ends from {first_day} through {run_date}")
    path = f"{resolve_target_folder(spark, target)}/sales_history"
    history = Table(spark, path, partition_by_value("snapshot_date"))
    snapshots = _build_snapshots(read(spark, source, "reservations"), snapshot_dates)
    history.replace_partitions(snapshots, {day.isoformat() for day in snapshot_dates})
    return history.read()


def _build_snapshots(reservations: DataFrame, month_ends: list[date]) -> DataFrame:
    """Build month-end snapshots from sales pre-aggregated by creation and window expiry month."""
    recorded = reservations.filter(
        F.col("company_id").isNotNull() & recorded_by(month_ends[-1])
    )
    expiry_months = (
        month_of(F.date_add(day_of("reservation_date"), days + 1)).alias(
            f"expires_{days}"
        )
        for days in HORIZONS
    )
    snapshot_date = F.col("snapshot_date")
    rolling_totals = (
        sum_if_or_zero(snapshot_date < F.col(f"expires_{days}"), metric).alias(
            f"{metric}_{days}d"
        )
        for days in HORIZONS
        for metric in ("sales", "revenue")
    )
    return (
        aggregate_sales(
            recorded,
            "company_id",
            month_of("created_at").alias("known_from"),
            *expiry_months,
        )
        # Monthly grouping bounds the rows per company, and exploded rows need no further shuffle.
        .repartition("company_id")
        .withColumn("snapshot_date", F.explode(F.lit(month_ends)))
        .filter(F.col("known_from").isNull() | (F.col("known_from") <= snapshot_date))
        .groupBy("snapshot_date", "company_id")
        .agg(F.sum("sales").alias("total_sales"), *rolling_totals)
    )


def _get_month_ends(start_date: date, end_date: date) -> list[date]:
    years = range(start_date.year, end_date.year + 1)
    month_ends = (
        date(y, month, monthrange(y, month)[1]) for y in years for month in range(1, 13)
    )
    return [day for day in month_ends if start_date <= day <= end_date]
