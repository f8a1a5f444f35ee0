"""Conversation and chat volumes per company over time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.entities.chats import load_chats_with_start_times
from lodgemart.entities.usage import (
    COUNTERS,
    sum_channel_usage,
    counter,
    filter_daily_usage,
)
from lodgemart.functions.dates import month_of
from lodgemart.operators.cumulative import cumulative_by_day
from lodgemart.operators.joins import estimate_partition_count
from lodgemart.operators.rows import repeat_rows
from lodgemart.sources import Source, read

# Maps each running total column to its channel.
RUNNING_TOTALS = {"cum_ia": "site", "cum_whatsapp": "whatsapp", "cum_voip": "voice"}
# Counters take about 50x more space in a task's hash tables than on disk.
_COUNTER_BYTES_PER_TASK = 8 << 20


def channel_running_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the company's cumulative web, WhatsApp and voice conversations for each daily row.

    ``channel_activation_dates`` is based on these totals. Rows with the same date share the same
    totals, and rows with a null date get the company's grand totals.
    """
    counters = {name: counter(channel) for name, channel in RUNNING_TOTALS.items()}
    daily_indicators = read(spark, source, "daily_indicators")
    return repeat_rows(
        cumulative_by_day(daily_indicators, "company_id", "grouped_date", counters),
        "rows",
    )


def channel_active_days(spark: SparkSession, source: Source) -> DataFrame:
    """Count each company's active days and conversations per month and channel.

    ``peak_day`` is the busiest day, or the earliest on a tie. Human service counts as a channel.
    """
    group_keys = ["company_id", "month"]
    daily_usage = filter_daily_usage(read(spark, source, "daily_indicators"))
    # Repartition first: with about one row per day, partial aggregation would only buffer them all.
    num_partitions = estimate_partition_count(daily_usage, _COUNTER_BYTES_PER_TASK)
    repartitioned = daily_usage.withColumn(
        "month", month_of("grouped_date")
    ).repartition(num_partitions, *group_keys)
    return (
        sum_channel_usage(repartitioned, [*group_keys, "grouped_date"], COUNTERS)
        .groupBy(group_keys)
        .agg(F.array(*map(_aggregate_channel_month, COUNTERS)).alias("channels"))
        .select("company_id", "month", F.inline("channels"))
        .filter(F.col("active_days") > 0)
    )


def chat_volume_by_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Count total and multi-channel live chats per company, month and channel."""
    return (
        load_chats_with_start_times(spark, source)
        .groupBy("attendance_id", "company_id", "created_at")
        # The fixed list of channels bounds the size of this set.
        .agg(F.collect_set("channel").alias("channels"))
        .withColumn("channel", F.explode("channels"))
        .groupBy("company_id", month_of("created_at").alias("month"), "channel")
        .agg(
            F.count("*").alias("attendances"),
            F.count_if(F.size("channels") > 1).alias("multi_channel_attendances"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )


def _aggregate_channel_month(channel: str) -> Column:
    """Aggregate a channel's daily totals into a struct of monthly metrics."""
    daily_total = F.col(channel)
    # Encode the ordering (highest total, then earliest day) as one number to keep a hash aggregate.
    sort_key = daily_total * 32 - F.dayofmonth("grouped_date")
    return F.struct(
        F.lit(channel).alias("channel"),
        F.count_if(daily_total > 0).alias("active_days"),
        F.sum(daily_total).alias("conversations"),
        F.max_by("grouped_date", sort_key).alias("peak_day"),
    )
