"""Channel usage of churned companies in the window before churn."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.entities.contracts import CHURN_WINDOW_DAYS
from lodgemart.entities.usage import COUNTERS, counter
from lodgemart.functions.aggregates import has_activity
from lodgemart.marts.mart import Mart
from lodgemart.operators.joins import lookup_join
from lodgemart.operators.temporal import sum_daily_before_events
from lodgemart.sources import Source, read

# Map each output column to its channel, in output order.
COUNT_COLUMNS = {"count_chatweb": "site", "count_whatsapp": "whatsapp"}
FLAG_COLUMNS = {
    "active_chatweb": "site",
    "active_whatsapp": "whatsapp",
    "active_instagram": "instagram",
    "active_facebook": "facebook",
    "active_email": "email",
    "active_voice": "voice",
    "active_booking": "booking",
    "active_expedia": "expedia",
    "active_tiktok": "tiktok",
}


def pre_churn_channel_profile(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish channel and human support usage in the 90 days before each contract churned.

    Metrics are aggregated per company: with multiple churned contracts the windows are combined, a
    day in two windows counts twice, and every contract gets the same values. Metrics are null if
    the windows contain no usage rows.
    """
    return MART.publish(spark, source, target, database=database)


def build(spark: SparkSession, source: Source, _run_date: date) -> DataFrame:
    """Build the pre-churn channel profile mart."""
    churn_events = (
        read(spark, source, "contracts")
        .filter(F.col("churned_at").isNotNull())
        .select("company_id", F.col("churned_at").alias("churn_requested_at"))
    )
    daily_counts = read(spark, source, "daily_indicators").withColumnsRenamed(
        {"grouped_date": "day"} | {counter(name): name for name in COUNTERS}
    )
    pre_churn_usage = sum_daily_before_events(
        daily_counts,
        churn_events,
        "company_id",
        "day",
        "churn_requested_at",
        CHURN_WINDOW_DAYS,
    )
    profiles = pre_churn_usage.groupBy("company_id").agg(
        *(
            F.sum(_weight_by_windows(channel)).alias(name)
            for name, channel in COUNT_COLUMNS.items()
        ),
        *(
            has_activity(_weight_by_windows(channel)).alias(name)
            for name, channel in FLAG_COLUMNS.items()
        ),
        F.count_if(F.col("human") > 0).alias("has_human_attendance_days"),
    )
    return lookup_join(churn_events, profiles, ["company_id"], "left")


def _weight_by_windows(channel: str) -> Column:
    return F.col(channel) * F.col("windows")


MART = Mart("pre_churn_channel_profile", build, order={})
