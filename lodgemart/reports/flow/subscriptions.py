"""Flow subscription churn and survival, derived from timestamps instead of the ``churned`` flag."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.defaults import RUN_DATE
from lodgemart.functions.aggregates import sum_if_or_zero
from lodgemart.functions.dates import day_of, start_of_next_day, month_of, month_range
from lodgemart.sources import Source, read


def flow_plan_movements(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Count opening, added, lost and closing subscriptions per plan for each month since its first.

    ``churn_rate`` excludes subscriptions that were added and lost in the same month.
    """
    ended_at = F.when(
        F.col("churned_at").isNotNull(), F.greatest("churned_at", "approved_at")
    )
    lifetimes = (
        _filter_approved_as_of(read(spark, source, "flow_contracts"), run_date)
        .groupBy(
            "pricing_plan_id",
            month_of("approved_at").alias("first_month"),
            month_of(ended_at).alias("last_month"),
        )
        .count()
    )
    month = F.col("month")
    last_month = F.col("last_month")
    is_new = F.col("first_month") == month
    is_lost = last_month.eqNullSafe(month)
    opening_count = sum_if_or_zero(~is_new, "count")
    return (
        lifetimes.withColumn("month", F.explode(month_range("first_month", run_date)))
        .withColumn("count", F.when(last_month < month, 0).otherwise(F.col("count")))
        .groupBy("pricing_plan_id", "month")
        .agg(
            opening_count.alias("opening"),
            sum_if_or_zero(is_new, "count").alias("added"),
            sum_if_or_zero(is_lost, "count").alias("lost"),
            sum_if_or_zero(~is_lost, "count").alias("closing"),
            F.try_divide(
                sum_if_or_zero(~is_new & is_lost, "count"), opening_count
            ).alias("churn_rate"),
        )
    )


def flow_contract_survival(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate each plan's Kaplan-Meier survival curve by subscription age in days.

    Subscriptions still active on the run date are right-censored at their current age.
    Those that churned before approval are excluded.
    """
    churned_at = F.col("churned_at")
    last_observed_date = F.least(day_of(churned_at), F.lit(run_date))
    age_asc_window = Window.partitionBy("pricing_plan_id").orderBy("age_days")
    age_desc_window = Window.partitionBy("pricing_plan_id").orderBy(F.desc("age_days"))
    return (
        _filter_approved_as_of(read(spark, source, "flow_contracts"), run_date)
        .filter(churned_at.isNull() | (churned_at >= F.col("approved_at")))
        .groupBy(
            "pricing_plan_id",
            F.date_diff(last_observed_date, day_of("approved_at")).alias("age_days"),
        )
        .agg(
            F.count("*").alias("subscriptions"),
            F.count_if(churned_at < start_of_next_day(run_date)).alias("churned"),
        )
        .withColumn("at_risk", F.sum("subscriptions").over(age_desc_window))
        .filter(F.col("churned") > 0)
        .select(
            "pricing_plan_id",
            "age_days",
            "at_risk",
            "churned",
            F.product(1 - F.col("churned") / F.col("at_risk"))
            .over(age_asc_window)
            .alias("survival"),
        )
    )


def _filter_approved_as_of(subscriptions: DataFrame, as_of_date: date) -> DataFrame:
    return subscriptions.filter(F.col("approved_at") < start_of_next_day(as_of_date))
