"""Daily and monthly revenue trends."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.defaults import RUN_DATE
from lodgemart.entities.reservations import (
    HORIZONS,
    daily_sales,
    aggregate_monthly_sales,
)
from lodgemart.sources import Source, read


def rolling_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each company's trailing 30-day and 90-day totals for every day with sales."""
    day_window = Window.partitionBy("company_id").orderBy("day_number")
    rolling_cols = {
        f"{metric}_{days}d": F.sum(metric).over(
            day_window.rangeBetween(-days, Window.currentRow)
        )
        for days in HORIZONS
        for metric in ("sales", "revenue")
    }
    return (
        daily_sales(read(spark, source, "reservations"))
        .withColumn("day_number", F.unix_date("day"))
        .withColumns(rolling_cols)
        .select("company_id", "day", "sales", *rolling_cols)
    )


def revenue_movements(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Break down the month-over-month revenue change by movement type.

    Each company is classified as ``new``, ``returning``, ``grown``, ``shrunk``, ``flat`` or
    ``lost``.
    """
    month_window = Window.partitionBy("company_id").orderBy("month")
    with_adjacent_months = aggregate_monthly_sales(
        read(spark, source, "reservations")
    ).select(
        "month",
        "revenue",
        F.lag("month").over(month_window).alias("earlier_month"),
        F.lag("revenue").over(month_window).alias("earlier_revenue"),
        F.lead("month").over(month_window).alias("later_month"),
    )
    return (
        with_adjacent_months.select(
            F.inline(F.array(_current_month_movement(), _next_month_loss()))
        )
        .filter(F.col("month") <= run_date)
        .groupBy("month", "movement")
        .agg(
            F.count("*").alias("companies"),
            F.sum("previous_revenue").alias("previous_revenue"),
            F.sum("revenue").alias("revenue"),
        )
    )


def _current_month_movement() -> Column:
    is_consecutive = F.col("earlier_month") == F.add_months("month", -1)
    revenue = F.col("revenue")
    earlier_revenue = F.col("earlier_revenue")
    movement = (
        F.when(F.col("earlier_month").isNull(), "new")
        .when(~is_consecutive, "returning")
        .when(revenue > earlier_revenue, "grown")
        .when(revenue < earlier_revenue, "shrunk")
        .otherwise("flat")
    )
    return _build_movement_struct(
        F.col("month"),
        movement,
        F.when(is_consecutive, earlier_revenue).otherwise(0.0),
        revenue,
    )


def _next_month_loss() -> Column:
    next_month = F.add_months("month", 1)
    loss = _build_movement_struct(
        next_month, F.lit("lost"), F.col("revenue"), F.lit(0.0)
    )
    return F.when(~F.col("later_month").eqNullSafe(next_month), loss)


def _build_movement_struct(
    month: Column, movement: Column, previous_revenue: Column, revenue: Column
) -> Column:
    return F.struct(
        month.alias("month"),
        movement.alias("movement"),
        previous_revenue.alias("previous_revenue"),
        revenue.alias("revenue"),
    )
