"""Companies that still have usage after churning."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.defaults import RUN_DATE
from lodgemart.entities.usage import filter_daily_usage, usage
from lodgemart.functions.aggregates import sum_if_or_zero
from lodgemart.functions.dates import day_of
from lodgemart.operators.joins import lookup_join
from lodgemart.sources import Source, read


def usage_after_churn(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    notice_days: int = 30,
) -> DataFrame:
    """Return companies that had conversations after cancelling all their contracts.

    Metrics cover the active days after the last cancellation. Conversations more than
    ``notice_days`` later indicate unbilled usage or a missing contract record.
    """
    churned_companies = (
        read(spark, source, "contracts")
        .groupBy("company_id")
        .agg(
            day_of(F.max("churned_at")).alias("last_churn_day"),
            F.bool_and(F.col("churned_at").isNotNull()).alias("all_churned"),
        )
        .filter("all_churned")
    )
    daily_usage = filter_daily_usage(
        read(spark, source, "daily_indicators"), last=run_date
    ).select("company_id", "grouped_date", usage().alias("usage"))
    days_since_churn = F.date_diff("grouped_date", "last_churn_day")
    return (
        lookup_join(daily_usage, churned_companies, ["company_id"])
        .filter(days_since_churn > 0)
        .groupBy("company_id", "last_churn_day", "grouped_date")
        .agg(F.sum("usage").alias("usage"))
        .filter(F.col("usage") > 0)
        .groupBy("company_id", "last_churn_day")
        .agg(
            F.count("*").alias("active_days"),
            F.sum("usage").alias("conversations"),
            sum_if_or_zero(days_since_churn > notice_days, "usage").alias(
                "conversations_after_notice"
            ),
            F.max("grouped_date").alias("last_active_day"),
        )
    )
