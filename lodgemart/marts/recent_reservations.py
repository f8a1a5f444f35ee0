"""Recent reservations per company, with revenue split into human and bot sales."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.defaults import RUN_DATE
from lodgemart.entities.reservations import (
    booked_since_months_ago,
    with_price,
    sold_by_bot,
)
from lodgemart.functions.aggregates import sum_if
from lodgemart.marts.mart import DESCENDING, Mart
from lodgemart.sources import Source, read

LOOKBACK_MONTHS = 3


def reservations_last_3_months(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_date: date = RUN_DATE,
    database: str | None = None,
) -> DataFrame:
    """Publish each company's reservation count and human and bot revenue for the last three months.

    The lookback uses calendar months, although the output column names say 90 days, and includes
    bookings dated after the run date. No price limit applies. A sum is null if it has no non-null
    prices.
    """
    return MART.publish(spark, source, target, run_date, database)


def build(spark: SparkSession, source: Source, run_date: date) -> DataFrame:
    """Build the recent reservations mart."""
    return compute_recent_totals(read(spark, source, "reservations"), run_date)


def compute_recent_totals(reservations: DataFrame, run_date: date) -> DataFrame:
    """Return unrounded totals per company id (including null) for the three-month lookback."""
    return (
        with_price(
            reservations.filter(booked_since_months_ago(run_date, LOOKBACK_MONTHS))
        )
        .groupBy("company_id")
        .agg(
            F.count("*").alias("count_reservations"),
            sum_if(~sold_by_bot(), "price").alias("total_human_brl_90_days"),
            sum_if(sold_by_bot(), "price").alias("total_bot_brl_90_days"),
            F.sum("price").alias("total_brl_90_days"),
        )
    )


MART = Mart("reservations_last_3_months", build, {"total_brl_90_days": DESCENDING})
