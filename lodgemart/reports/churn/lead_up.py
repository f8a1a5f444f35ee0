"""Sales and usage trends in the months before churn."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.entities.contracts import CHURN_WINDOW, get_first_churn_dates
from lodgemart.entities.reservations import sales
from lodgemart.entities.usage import (
    CHANNELS,
    sum_channel_usage,
    counter,
    filter_daily_usage,
)
from lodgemart.functions.aggregates import sum_if, total
from lodgemart.functions.numbers import ceil_div
from lodgemart.operators.joins import lookup_join
from lodgemart.operators.rows import union_all
from lodgemart.operators.temporal import filter_near_events, with_trailing_totals
from lodgemart.sources import Source, read

LOOKBACK_WEEKS = 13


def pre_churn_sales_per_contract(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each churned contract's sales in its last 90 days with the prior 90 days.

    Windows are defined per contract with microsecond precision. Individual sales are never joined
    to contracts, which avoids fan-out for companies with many of both.
    """
    churned_contracts = (
        read(spark, source, "contracts")
        .filter(F.col("churned_at").isNotNull())
        .select(F.col("id").alias("contract_id"), "company_id", "churned_at")
    )
    period_ends = {
        "last": F.col("churned_at"),
        "prior": F.col("churned_at") - F.lit(CHURN_WINDOW),
    }
    churn_keys = ["company_id", "churned_at"]
    periods = (
        churned_contracts.select(churn_keys)
        .distinct()
        .withColumns(period_ends)
        .unpivot(churn_keys, [*period_ends], "span", "at")
    )

    metrics = ("sales", "revenue")
    sales_facts = _filter_sales_near_churn(
        read(spark, source, "reservations"), churned_contracts
    )
    columns = {
        f"{metric}_{period}": (metric, period)
        for period in period_ends
        for metric in metrics
    }
    churn_totals = (
        with_trailing_totals(
            periods, sales_facts, "company_id", "at", CHURN_WINDOW, metrics
        )
        .groupBy(churn_keys)
        .agg(
            *(
                sum_if(F.col("span") == period, metric).alias(name)
                for name, (metric, period) in columns.items()
            )
        )
    )
    return lookup_join(churned_contracts, churn_totals, churn_keys, "left").select(
        *churned_contracts.columns,
        *(F.zeroifnull(name).alias(name) for name in columns),
    )


def churn_lead_up_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate weekly usage per channel over the 13 weeks before each company's first churn.

    The mean covers all churned companies, including inactive ones. Empty weeks are zero-filled.
    """
    churn_dates = get_first_churn_dates(read(spark, source, "contracts")).dropna()
    daily_usage = filter_daily_usage(read(spark, source, "daily_indicators")).drop(
        counter("human")
    )
    days_before = F.date_diff("churn_day", "grouped_date")
    pre_churn_usage = lookup_join(daily_usage, churn_dates, ["company_id"]).filter(
        days_before.between(1, 7 * LOOKBACK_WEEKS)
    )
    weeks_before = ceil_div(days_before, 7).cast("int").alias("weeks_before")
    weekly_usage = sum_channel_usage(
        pre_churn_usage, ["company_id", weeks_before]
    ).unpivot("weeks_before", CHANNELS, "channel", "value")
    week_channel_grid = (
        churn_dates.agg(F.count("*").alias("churned"))
        .withColumn(
            "weeks_before", F.explode(F.sequence(F.lit(1), F.lit(LOOKBACK_WEEKS)))
        )
        .withColumn("channel", F.explode(F.lit(list(CHANNELS))))
    )
    return (
        union_all([weekly_usage, week_channel_grid])
        .groupBy("weeks_before", "channel")
        .agg(
            total("value").alias("conversations"),
            F.count_if(F.col("value") > 0).alias("active_companies"),
            F.try_divide(total("value"), F.max("churned")).alias("mean_conversations"),
        )
    )


def _filter_sales_near_churn(
    reservations: DataFrame, churned_contracts: DataFrame
) -> DataFrame:
    """Return sales from ``2 * CHURN_WINDOW`` before a company's first churn up to its last."""
    bookings = reservations.select(
        "company_id", F.col("reservation_date").alias("at"), "total_price_brl"
    )
    bookings_in_range = filter_near_events(
        bookings, churned_contracts, "company_id", "at", "churned_at", 2 * CHURN_WINDOW
    )
    return sales(bookings_in_range).select(
        "company_id", "at", F.lit(1).alias("sales"), F.col("price").alias("revenue")
    )
