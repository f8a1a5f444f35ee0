"""Revenue lift per company after WhatsApp activation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.defaults import START_DATE, RUN_DATE
from lodgemart.entities.reservations import daily_sales
from lodgemart.entities.usage import get_activation_dates, counter, filter_daily_usage
from lodgemart.functions.aggregates import sum_if_or_zero
from lodgemart.functions.numbers import HALF_CENT
from lodgemart.sources import Source, read

WINDOW_DAYS = 90


def activation_revenue_lift(
    spark: SparkSession,
    source: Source,
    first_day: date = START_DATE,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Compare each company's sales in the 90 days before and after its WhatsApp activation.

    The activation date falls in the second window. The windows are only comparable when
    ``complete`` is true, meaning both lie within the available date range.
    """
    daily_usage = filter_daily_usage(read(spark, source, "daily_indicators"))
    activations = (
        get_activation_dates(
            daily_usage.filter(F.col(counter("whatsapp")) != 0), ["whatsapp"]
        )
        .withColumnRenamed("whatsapp", "activation_date")
        .dropna()
    )
    offset = F.date_diff("day", "activation_date")
    periods = {
        "before": offset.between(-WINDOW_DAYS, -1),
        "after": offset.between(0, WINDOW_DAYS - 1),
    }
    agg_exprs = (
        sum_if_or_zero(in_period, metric).alias(f"{metric}_{period}")
        for period, in_period in periods.items()
        for metric in ("sales", "revenue")
    )
    revenue_before = F.col("revenue_before")
    revenue_after = F.col("revenue_after")
    starts_in_range = F.date_sub("activation_date", WINDOW_DAYS) >= first_day
    ends_in_range = F.date_add("activation_date", WINDOW_DAYS - 1) <= run_date
    return (
        activations.join(
            daily_sales(read(spark, source, "reservations")), "company_id", "left"
        )
        .groupBy("company_id", "activation_date")
        .agg(*agg_exprs)
        .withColumn(
            "ratio", F.when(revenue_before > HALF_CENT, revenue_after / revenue_before)
        )
        .withColumn("complete", starts_in_range & ends_in_range)
    )
