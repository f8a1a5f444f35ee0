"""Compare threshold-based and first-use activation dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.entities.chats import WEB_CHAT, get_first_chat_dates
from lodgemart.entities.usage import (
    ACTIVATION_CHANNELS,
    get_activation_dates,
    get_first_call_dates,
)
from lodgemart.operators.rows import union_all
from lodgemart.sources import Source, read


def activation_dates_compared(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the seventh-conversation date with the first-use date per company and channel.

    ``channel_activation_dates`` publishes the former and ``product_first_activation`` the latter.
    They come from different sources, so ``lag_days`` can be negative.
    """
    daily_usage = read(spark, source, "daily_indicators")
    date_dfs = [
        get_activation_dates(daily_usage).unpivot(
            "company_id", ACTIVATION_CHANNELS, "channel", "seventh_day"
        ),
        get_first_chat_dates(spark, source).replace(WEB_CHAT, "site", "channel"),
        get_first_call_dates(daily_usage).withColumn("channel", F.lit("voice")),
    ]
    return (
        union_all(date_dfs)
        .filter(F.col("company_id").isNotNull())
        .dropna(how="all", subset=["seventh_day", "first_day"])
        .groupBy("company_id", "channel")
        .agg(
            F.min("seventh_day").alias("threshold_date"),
            F.min("first_day").alias("first_use_date"),
        )
        .withColumn("lag_days", F.date_diff("threshold_date", "first_use_date"))
    )
