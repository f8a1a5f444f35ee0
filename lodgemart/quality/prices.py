"""Detect price outliers and impute missing prices."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.entities.reservations import (
    PRICE_LIMIT,
    filter_attributable,
    with_price,
    with_numeric_prices,
)
from lodgemart.functions.aggregates import min_if, sum_if
from lodgemart.functions.dates import day_of
from lodgemart.operators.joins import lookup_join
from lodgemart.operators.running import ROW_COUNT, with_running_aggregates
from lodgemart.sinks.scratch import materialize
from lodgemart.sources import Source, read

# Minimum number of prices per company for reliable quartiles.
MIN_PRICE_COUNT = 20
# An outlier lies more than this many interquartile ranges above the upper quartile.
IQR_MULTIPLIER = 3


def price_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Flag unusually high BRL prices per company using the interquartile range.

    Outliers that are not ``over_limit`` still count as sales everywhere. The quartiles are exact,
    and ranking a large company's prices is distributed across tasks.
    """
    prices = materialize(
        with_price(
            read(spark, source, "reservations").filter(F.col("company_id").isNotNull())
        )
        .filter(F.col("price") > 0)
        .select("company_id", "reservation_id", F.col("price").alias("price_brl"))
        .distinct()
    )
    order = ["price_brl", "reservation_id"]
    quartiles = materialize(
        with_running_aggregates(prices, ["company_id"], order, rank=ROW_COUNT)
        .filter(F.col("rank_overall") >= MIN_PRICE_COUNT)
        .groupBy("company_id")
        .agg(_quartile(1).alias("q1"), _quartile(3).alias("q3"))
    )
    price = F.col("price_brl")
    q1 = F.col("q1")
    q3 = F.col("q3")
    return (
        lookup_join(prices, quartiles, ["company_id"])
        .filter(price > q3 + IQR_MULTIPLIER * (q3 - q1))
        .withColumn("over_limit", price >= PRICE_LIMIT)
    )


def missing_brl_price_fill(spark: SparkSession, source: Source) -> DataFrame:
    """Impute missing BRL prices by forward-filling each company's implied exchange rate.

    A day's rate comes from the company's reservations that have both prices. ``rate_day`` is the
    date of the rate used; the estimate is null if no rate is available yet.
    """
    prices = with_numeric_prices(
        filter_attributable(read(spark, source, "reservations"))
    )
    prices = prices.withColumn("day", day_of("reservation_date"))
    local_price = F.col("total_price")
    brl_price = F.col("total_price_brl")
    has_both = (local_price > 0) & (brl_price > 0)
    lacks_brl = local_price.isNotNull() & brl_price.isNull()

    running_window = Window.partitionBy("company_id").orderBy("day")
    rate_day = F.when(F.col("rate").isNotNull(), F.col("day"))
    rates = (
        prices.groupBy("company_id", "day")
        .agg(
            (sum_if(has_both, brl_price) / sum_if(has_both, local_price)).alias("rate"),
            F.bool_or(lacks_brl).alias("needed"),
        )
        .withColumns(
            {
                "rate_day": F.max(rate_day).over(running_window),
                "rate": F.last("rate", ignorenulls=True).over(running_window),
            }
        )
        .filter("needed")
    )
    missing_prices = materialize(
        prices.filter(lacks_brl).select(
            "reservation_id", "company_id", "day", "total_price"
        )
    )
    return lookup_join(missing_prices, rates, ["company_id", "day"]).select(
        *missing_prices.columns,
        "rate_day",
        (local_price * F.col("rate")).alias("estimated_brl")
    )


def _quartile(n: int) -> Column:
    """Return the ``n``-th quartile of a company's prices using the nearest-rank method."""
    return min_if(4 * F.col("rank") >= n * F.col("rank_overall"), "price_brl")
