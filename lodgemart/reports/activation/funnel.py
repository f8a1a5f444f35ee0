"""Onboarding funnel from first conversation to first reservation sold by the bot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.defaults import RUN_DATE
from lodgemart.entities.reservations import is_tracked, sold_by_bot
from lodgemart.entities.usage import channel_bitmask, filter_daily_usage
from lodgemart.functions.aggregates import min_if
from lodgemart.functions.dates import day_of, start_of_next_day, month_of
from lodgemart.sources import Source, read


def onboarding_funnel(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Count the companies that reach each of three funnel stages, by monthly cohort.

    The stages are ``started`` (first conversation), ``booked`` (first reservation on or after that
    day) and ``converted`` (first such reservation sold by the bot and tracked by the pixel).
    """
    start_dates = (
        filter_daily_usage(read(spark, source, "daily_indicators"))
        .filter(channel_bitmask() != 0)
        .groupBy("company_id")
        .agg(F.min("grouped_date").alias("start"))
    )
    booking_days = (
        read(spark, source, "reservations")
        .filter(F.col("reservation_date") < start_of_next_day(run_date))
        .groupBy("company_id", day_of("reservation_date").alias("day"))
        .agg(F.bool_or(sold_by_bot() & is_tracked()).alias("converts"))
    )
    elapsed_days = F.date_diff("day", "start")
    company_funnel = (
        start_dates.join(booking_days, "company_id", "left")
        .groupBy("company_id", "start")
        .agg(
            min_if(elapsed_days >= 0, elapsed_days).alias("to_book"),
            min_if((elapsed_days >= 0) & F.col("converts"), elapsed_days).alias(
                "to_convert"
            ),
        )
    )
    # An exact median stores one counter per distinct value; the date range bounds that cardinality.
    return company_funnel.groupBy(month_of("start").alias("cohort_month")).agg(
        F.count("*").alias("started"),
        F.count("to_book").alias("booked"),
        F.count("to_convert").alias("converted"),
        F.median("to_book").alias("median_days_to_book"),
        F.median("to_convert").alias("median_days_to_convert"),
    )
