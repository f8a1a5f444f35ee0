"""Workflow run metrics: time to first run, finish rates and failure streaks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.entities.flow import (
    join_organization_companies,
    is_failed_run,
    is_finished_run,
    is_run,
    is_sent_message,
)
from lodgemart.functions.aggregates import days_percentile, min_if, sum_if
from lodgemart.functions.dates import day_of, month_of
from lodgemart.operators.joins import lookup_join
from lodgemart.operators.rows import union_all
from lodgemart.operators.running import with_running_aggregates
from lodgemart.sources import Source, read


def flow_time_to_first_run(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the days from subscription approval to the next finished run, per plan.

    Any finished run by the contract's company qualifies. ``started`` excludes contracts with none.
    """
    subscriptions = (
        read(spark, source, "flow_contracts")
        .filter(F.col("approved_at").isNotNull())
        .select("flow_contract_id", "pricing_plan_id", "approved_at")
        .withColumn("day", day_of("approved_at"))
    )
    contracts = read(spark, source, "contracts").select(
        "company_id", "flow_contract_id"
    )
    approvals = lookup_join(contracts, subscriptions, ["flow_contract_id"])

    matched_runs = _match_approvals_to_runs(
        approvals.select("company_id", "day"), _get_daily_last_runs(spark, source)
    )
    has_same_day_run = F.col("last_run_at") >= F.col("approved_at")
    days_to_first_run = F.when(has_same_day_run, 0).otherwise(
        F.date_diff("next_run_day", "day")
    )
    return (
        lookup_join(approvals, matched_runs, ["company_id", "day"], "left")
        .withColumn("wait", days_to_first_run)
        .groupBy("pricing_plan_id")
        .agg(
            F.count("*").alias("contracts"),
            F.count("wait").alias("started"),
            days_percentile("wait", 0.5).alias("median_days"),
            days_percentile("wait", 0.9).alias("p90_days"),
        )
    )


def workflow_monthly_health(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly run counts, finish rates and sent message counts per organization."""
    monthly_window = Window.partitionBy("id_organization").orderBy("month")
    is_consecutive = F.lag("month").over(monthly_window) == F.add_months("month", -1)
    return (
        read(spark, source, "flow_events")
        .dropna(subset=["id_organization", "created_at"])
        .groupBy("id_organization", month_of("created_at").alias("month"))
        .agg(
            F.count_if(is_run()).alias("runs"),
            F.count_if(is_finished_run()).alias("finished"),
            F.count_if(is_sent_message()).alias("messages_sent"),
        )
        .withColumn("finish_rate", F.try_divide("finished", "runs"))
        .withColumn(
            "previous_finish_rate",
            F.when(is_consecutive, F.lag("finish_rate").over(monthly_window)),
        )
    )


def workflow_failure_streaks(
    spark: SparkSession, source: Source, min_failures: int = 3
) -> DataFrame:
    """Find streaks of consecutive failed workflow runs per organization.

    ``recovered_at`` is the time of the next finished run, or null for an ongoing streak. Runs in
    other states are ignored, as are failures with the same timestamp as a finished run.
    """
    runs_by_timestamp = (
        read(spark, source, "flow_events")
        .dropna(subset=["id_organization", "created_at"])
        .filter(is_failed_run() | is_finished_run())
        .groupBy("id_organization", "created_at")
        .agg(F.count("*").alias("runs"), F.bool_or(is_finished_run()).alias("finished"))
    )
    created_at = F.col("created_at")
    is_finished = F.col("finished")
    recoveries_agg = (F.sum, is_finished.cast("int"))
    # Gaps and islands: a streak and its recovery run share the count of earlier finished timestamps.
    streak_id = F.col("recoveries") - is_finished.cast("int")
    return (
        with_running_aggregates(
            runs_by_timestamp,
            ["id_organization"],
            ["created_at"],
            recoveries=recoveries_agg,
        )
        .groupBy("id_organization", streak_id.alias("streak"))
        .agg(
            min_if(~is_finished, created_at).alias("first_failure_at"),
            F.max(F.when(~is_finished, created_at)).alias("last_failure_at"),
            sum_if(~is_finished, "runs").alias("failures"),
            min_if(is_finished, created_at).alias("recovered_at"),
        )
        .filter(F.col("failures") >= min_failures)
        .drop("streak")
    )


def _get_daily_last_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``last_run_at`` per organization and day, joined to the organization's companies."""
    daily_last_runs = (
        read(spark, source, "flow_events")
        .filter(is_finished_run() & F.col("created_at").isNotNull())
        .groupBy("id_organization", day_of("created_at").alias("day"))
        .agg(F.max("created_at").alias("last_run_at"))
    )
    return join_organization_companies(
        daily_last_runs, read(spark, source, "organizations")
    )


def _match_approvals_to_runs(
    approval_days: DataFrame, run_days: DataFrame
) -> DataFrame:
    """Return the same-day ``last_run_at`` and the ``next_run_day`` per company and approval day."""
    later_days_window = (
        Window.partitionBy("company_id")
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_run = F.col("last_run_at").isNotNull()
    return (
        union_all([approval_days, run_days])
        .groupBy("company_id", "day")
        .agg(
            F.bool_or(~has_run).alias("has_approval"),
            F.max("last_run_at").alias("last_run_at"),
        )
        .withColumn("next_run_day", min_if(has_run, "day").over(later_days_window))
        .filter("has_approval")
    )
