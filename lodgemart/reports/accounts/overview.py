"""Summary metrics across sources, with one row per company."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.defaults import RUN_DATE
from lodgemart.entities.companies import get_company_statuses
from lodgemart.entities.reservations import aggregate_sales
from lodgemart.entities.usage import filter_daily_usage, usage
from lodgemart.functions.dates import within_days
from lodgemart.operators.joins import lookup_join, filter_by_key_ranges
from lodgemart.sources import Source, read

RECENT_WINDOW = timedelta(days=90)


def company_overview(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Summarize each company's contracts, plus its usage, chats and sales in the last 90 days.

    Each source is aggregated to one row per company first to avoid join fan-out.
    """
    start_date = run_date - RECENT_WINDOW
    contract_stats = (
        read(spark, source, "contracts")
        .groupBy("company_id")
        .agg(
            F.count("*").alias("contracts"),
            F.max("churned_at").alias("last_churned_at"),
        )
    )
    recent_usage = (
        filter_daily_usage(
            read(spark, source, "daily_indicators"), start_date, run_date
        )
        .groupBy("company_id")
        .agg(F.sum(usage()).alias("usage"))
    )
    is_recent = within_days("reservation_date", start_date, run_date)
    recent_sales = aggregate_sales(
        read(spark, source, "reservations").filter(is_recent), "company_id"
    )
    recent_metrics = ("usage", "attendances", "sales", "revenue")
    return (
        get_company_statuses(read(spark, source, "companies"))
        .join(contract_stats, "company_id", "left")
        .join(recent_usage, "company_id", "left")
        .join(
            _count_attendances(spark, source, start_date, run_date),
            "company_id",
            "left",
        )
        .join(recent_sales, "company_id", "left")
        .select(
            "company_id",
            "enabled",
            F.zeroifnull("contracts").alias("contracts"),
            "last_churned_at",
            *(
                F.zeroifnull(name).alias(f"{name}_{RECENT_WINDOW.days}d")
                for name in recent_metrics
            ),
        )
    )


def _count_attendances(
    spark: SparkSession, source: Source, start_date: date, end_date: date
) -> DataFrame:
    attendances = read(spark, source, "attendances").filter(
        within_days("created_at", start_date, end_date)
    )
    recent_ids = attendances.select("attendance_id").distinct()
    conversations = read(spark, source, "attendance_conversations").select(
        "attendance_id", "company_id"
    )
    return (
        lookup_join(
            filter_by_key_ranges(conversations, attendances, "attendance_id"),
            recent_ids,
            ["attendance_id"],
        )
        .groupBy("company_id")
        .agg(F.count_distinct("attendance_id").alias("attendances"))
    )
