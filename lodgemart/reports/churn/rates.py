"""Churn rates for users and non-users of each channel."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.defaults import CHURN_CUTOFF
from lodgemart.entities.contracts import CHURN_WINDOW, get_customers_at_cutoff
from lodgemart.entities.usage import COUNTERS, sum_channel_usage, filter_daily_usage
from lodgemart.sources import Source, read


def churn_by_channel_use(
    spark: SparkSession, source: Source, cutoff: date = CHURN_CUTOFF
) -> DataFrame:
    """Compare churn in the 90 days after the cutoff by channel usage in the 90 days before it.

    Rates are unadjusted. See ``product_effect_on_churn`` for a comparison of similar companies.
    """
    daily_usage = read(spark, source, "daily_indicators")
    pre_cutoff_usage = filter_daily_usage(
        daily_usage, cutoff - CHURN_WINDOW, cutoff - timedelta(days=1)
    )
    return (
        sum_channel_usage(pre_cutoff_usage, ["company_id"], COUNTERS)
        .join(
            get_customers_at_cutoff(read(spark, source, "contracts"), cutoff),
            "company_id",
        )
        .unpivot("churned", COUNTERS, "channel", "conversations")
        .groupBy("channel", (F.col("conversations") > 0).alias("used"))
        .agg(F.count("*").alias("companies"), F.count_if("churned").alias("churned"))
        .withColumn("churn_rate", F.col("churned") / F.col("companies"))
    )
