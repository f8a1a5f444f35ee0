"""Cohort retention, inactivity gaps and usage drop alerts."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.defaults import RUN_DATE
from lodgemart.entities.contracts import is_paying
from lodgemart.entities.usage import (
    ACTIVATION_MIN_CONVERSATIONS,
    filter_daily_usage,
    usage,
)
from lodgemart.functions.aggregates import sum_if_or_zero
from lodgemart.functions.dates import month_of, month_diff
from lodgemart.sources import Source, read

# Alerts compare average daily usage in the recent period with the preceding baseline period.
RECENT_DAYS = 30
BASELINE_DAYS = 90
ALERT_RATIO = 0.5


def usage_cohort_retention(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute monthly retention for cohorts of companies grouped by first active month.

    Reactivated companies count as retained again. Months with no active companies report 0.
    """
    cohort_counts = (
        _get_active_periods(
            read(spark, source, "daily_indicators"), month_of("grouped_date"), run_date
        )
        .withColumn(
            "cohort_month", F.min("period").over(Window.partitionBy("company_id"))
        )
        .groupBy(
            "cohort_month", month_diff("cohort_month", "period").alias("months_since")
        )
        .count()
    )
    # At most one entry per calendar month. Looking up every offset fills in the inactive months.
    counts_by_offset = F.map_from_entries(
        F.collect_list(F.struct("months_since", "count"))
    )
    month_offsets = F.sequence(F.lit(0), month_diff("cohort_month", F.lit(run_date)))
    return (
        cohort_counts.groupBy("cohort_month")
        .agg(counts_by_offset.alias("active"))
        .withColumn("months_since", F.explode(month_offsets))
        .select(
            "cohort_month",
            "months_since",
            F.col("active")[0].alias("cohort_size"),
            F.zeroifnull(F.col("active")[F.col("months_since")]).alias(
                "active_companies"
            ),
        )
        .withColumn("retention", F.col("active_companies") / F.col("cohort_size"))
    )


def inactivity_gaps(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE, min_days: int = 30
) -> DataFrame:
    """List gaps of at least ``min_days`` without conversations after a company's first activity.

    ``resumed`` is false for gaps that are still open on the run date.
    """
    next_active = F.lead("period").over(
        Window.partitionBy("company_id").orderBy("period")
    )
    gap_end = F.coalesce(F.date_sub("next_active", 1), F.lit(run_date))
    return (
        _get_active_periods(
            read(spark, source, "daily_indicators"), F.col("grouped_date"), run_date
        )
        .withColumn("next_active", next_active)
        .select(
            "company_id",
            F.date_add("period", 1).alias("gap_start"),
            gap_end.alias("gap_end"),
            F.date_diff(gap_end, "period").alias("days"),
            F.col("next_active").isNotNull().alias("resumed"),
        )
        .filter(F.col("days") >= min_days)
    )


def usage_drop_alerts(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """List paying companies whose daily usage in the last 30 days is under half their baseline.

    Includes companies with no recent usage, but excludes those whose baseline usage is below the
    activation threshold.
    """
    recent_start = run_date - timedelta(days=RECENT_DAYS - 1)
    baseline_start = recent_start - timedelta(days=BASELINE_DAYS)
    is_recent = F.col("grouped_date") >= recent_start
    paying_companies = (
        read(spark, source, "contracts")
        .filter(is_paying())
        .select("company_id")
        .distinct()
    )
    recent_usage = F.col("recent_usage")
    baseline_usage = F.col("earlier_usage")
    return (
        filter_daily_usage(
            read(spark, source, "daily_indicators"), baseline_start, run_date
        )
        .groupBy("company_id")
        .agg(
            sum_if_or_zero(is_recent, usage()).alias("recent_usage"),
            sum_if_or_zero(~is_recent, usage()).alias("earlier_usage"),
        )
        .withColumn(
            "ratio",
            F.try_divide(recent_usage * BASELINE_DAYS, baseline_usage * RECENT_DAYS),
        )
        .filter(
            (baseline_usage >= ACTIVATION_MIN_CONVERSATIONS)
            & (F.col("ratio") < ALERT_RATIO)
        )
        .join(paying_companies, "company_id")
    )


def _get_active_periods(
    daily_indicators: DataFrame, period: Column, run_date: date
) -> DataFrame:
    """Return each ``company_id`` and ``period`` with positive total usage up to the run date."""
    return (
        filter_daily_usage(daily_indicators, last=run_date)
        .groupBy("company_id", period.alias("period"))
        .agg(F.sum(usage()).alias("usage"))
        .filter(F.col("usage") > 0)
    )
