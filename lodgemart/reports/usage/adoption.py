"""Adoption of individual channels and channel combinations."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.defaults import START_DATE, RUN_DATE
from lodgemart.entities.usage import (
    CHANNELS,
    channel_bitmask,
    filter_daily_usage,
    explode_channels,
    has_channel,
    is_channel_used,
)
from lodgemart.operators.distinct import trailing_distinct_counts
from lodgemart.operators.rows import build_calendar
from lodgemart.sources import Source, read

TRAILING_DAYS = (30, 90)


def channel_bundles(
    spark: SparkSession,
    source: Source,
    min_support: float = 0.05,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules (``bundle`` -> ``channel``) from the channels companies use together.

    Companies are first counted by their exact channel set. There are only 511 possible sets, so
    the cost of all later steps is independent of the number of companies.
    """
    channel_set_counts = (
        read(spark, source, "daily_indicators")
        .filter(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(F.bit_or(channel_bitmask()).alias("used"))
        .filter(F.col("used") != 0)
        .groupBy("used")
        .count()
    )
    # A single row with a map from channel set to support count (at most 512 entries).
    itemset_support = (
        channel_set_counts.withColumn("set", F.explode(F.sequence(F.lit(0), "used")))
        .filter(F.col("set").bitwiseAND(F.col("used")) == F.col("set"))
        .groupBy("set")
        .agg(F.sum("count").alias("users"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("set", "users"))).alias("users")
        )
    )
    support_counts = F.col("users")
    antecedent = F.col("set")
    consequent = F.col("bit")
    joint_count = support_counts[antecedent.bitwiseOR(consequent)]
    confidence = joint_count / support_counts[antecedent]
    # The empty set is a subset of every company's set, so its support count is the total.
    total_companies = support_counts[0]
    return (
        itemset_support.withColumn("set", F.explode(F.map_keys(support_counts)))
        .select("*", explode_channels())
        .filter((antecedent != 0) & (antecedent.bitwiseAND(consequent) == 0))
        .filter(
            (joint_count / total_companies >= min_support)
            & (confidence >= min_confidence)
        )
        .select(
            _format_channel_names(antecedent).alias("bundle"),
            "channel",
            joint_count.alias("companies"),
            confidence.alias("confidence"),
            (confidence / (support_counts[consequent] / total_companies)).alias("lift"),
        )
    )


def approx_trailing_active_companies(
    spark: SparkSession,
    source: Source,
    start_date: date = START_DATE,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Estimate distinct active companies per day and channel over the trailing 30 and 90 days."""
    lookback_start = start_date - timedelta(days=max(TRAILING_DAYS))
    activity = (
        filter_daily_usage(
            read(spark, source, "daily_indicators"), lookback_start, run_date
        )
        .withColumns({channel: is_channel_used(channel) for channel in CHANNELS})
        .unpivot(
            ["company_id", F.col("grouped_date").alias("day")],
            CHANNELS,
            "channel",
            "used",
        )
        .filter("used")
    )
    date_spine = build_calendar(spark, lookback_start, run_date).select(
        "day", explode_channels()
    )
    window_days = {f"companies_{days}d": days for days in TRAILING_DAYS}
    counts = trailing_distinct_counts(
        activity, date_spine, "channel", "day", "company_id", window_days
    )
    return counts.filter(F.col("day").between(start_date, run_date)).select(
        "day", "channel", *window_days
    )


def _format_channel_names(bitmask: Column) -> Column:
    return F.concat_ws(
        "+", *(F.when(has_channel(bitmask, c), c) for c in sorted(CHANNELS))
    )
