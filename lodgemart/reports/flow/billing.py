"""Reconcile Flow usage with contracts and message credits."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.defaults import RUN_DATE
from lodgemart.entities.contracts import get_active_flow_subscriptions
from lodgemart.entities.credits import get_first_credit_dates
from lodgemart.entities.flow import (
    join_organization_companies,
    is_finished_run,
    is_sent_message,
)
from lodgemart.functions.aggregates import total
from lodgemart.functions.dates import within_days
from lodgemart.operators.rows import union_all
from lodgemart.sources import Source, read

RECENT_WINDOW = timedelta(days=90)


def flow_entitlement_audit(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Reconcile each company's active Flow contracts with its finished runs in the last 90 days.

    ``state`` is ``in_use`` with both, ``unused`` without runs and ``unpaid`` without contracts.
    """
    active_subscriptions = get_active_flow_subscriptions(
        read(spark, source, "contracts"), read(spark, source, "flow_contracts")
    )
    run_counts = _count_recent_events(spark, source, is_finished_run(), run_date)
    return (
        union_all([active_subscriptions, run_counts])
        .filter(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(
            F.count("flow_contract_id").alias("live_contracts"),
            total("count").alias("runs_90d"),
        )
        .withColumn(
            "state",
            _classify_billing_state(
                paid=F.col("live_contracts") > 0, used=F.col("runs_90d") > 0
            ),
        )
    )


def message_credit_audit(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Reconcile each company's message credits with workflow messages sent in the last 90 days.

    ``state`` is ``in_use`` with both, ``unused`` without messages and ``unpaid`` without an active
    wallet. ``credits_since`` is the creation date of the oldest active wallet.
    """
    credit_dates = get_first_credit_dates(
        read(spark, source, "wallets"), read(spark, source, "credit_accounts")
    )
    message_counts = _count_recent_events(spark, source, is_sent_message(), run_date)
    return (
        union_all([credit_dates.withColumn("funded", F.lit(True)), message_counts])
        .filter(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(
            (F.count("funded") > 0).alias("has_credits"),
            F.min("first_day").alias("credits_since"),
            total("count").alias("messages_90d"),
        )
        .withColumn(
            "state",
            _classify_billing_state(
                paid=F.col("has_credits"), used=F.col("messages_90d") > 0
            ),
        )
    )


def _count_recent_events(
    spark: SparkSession, source: Source, event_filter: Column, run_date: date
) -> DataFrame:
    """Count recent matching events per organization and join the ``count`` to its companies."""
    organization_counts = (
        read(spark, source, "flow_events")
        .filter(
            event_filter & within_days("created_at", run_date - RECENT_WINDOW, run_date)
        )
        .groupBy("id_organization")
        .count()
    )
    return join_organization_companies(
        organization_counts, read(spark, source, "organizations")
    )


def _classify_billing_state(paid: Column, used: Column) -> Column:
    return F.when(~used, "unused").when(~paid, "unpaid").otherwise("in_use")
