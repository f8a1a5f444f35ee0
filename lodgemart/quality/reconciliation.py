"""Reconcile metrics that should agree and explain their differences."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.defaults import RUN_DATE
from lodgemart.entities.chats import load_chats_with_start_times
from lodgemart.entities.reservations import (
    PRICE_LIMIT,
    booked_since_days_ago,
    booked_since_months_ago,
    current_versions,
    with_price,
    aggregate_sales,
)
from lodgemart.entities.usage import counter, filter_daily_usage
from lodgemart.functions.aggregates import total, sum_if_or_zero
from lodgemart.functions.dates import month_of
from lodgemart.operators.rows import sum_by_key, union_all
from lodgemart.sources import Source, read


def revenue_reconciliation(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Reconcile the two published 90-day revenue metrics per company.

    ``three_month_revenue`` corresponds to ``reservations_last_3_months``, and ``report_revenue``
    to ``sales_by_company``. Three effects explain the difference: 90 days are not three calendar
    months, the report has a price limit, and it counts a company once per row in ``companies``.
    """
    in_months = booked_since_months_ago(run_date, 3)
    in_days = booked_since_days_ago(run_date, 90)
    price = F.col("price")
    amounts = (
        with_price(read(spark, source, "reservations").filter(in_months | in_days))
        .filter(price.isNotNull())
        .groupBy("company_id")
        .agg(
            sum_if_or_zero(in_months, price).alias("three_month_revenue"),
            (sum_if_or_zero(~in_months, price) - sum_if_or_zero(~in_days, price)).alias(
                "span_effect"
            ),
            sum_if_or_zero(in_days & (price >= PRICE_LIMIT), -price).alias(
                "limit_effect"
            ),
            sum_if_or_zero(in_days & (price < PRICE_LIMIT), price).alias("once"),
        )
    )
    company_counts = read(spark, source, "companies").groupBy("company_id").count()
    listing_count = F.zeroifnull("count")
    return (
        amounts.join(company_counts, "company_id", "left")
        .withColumn("listing_effect", (listing_count - 1) * F.col("once"))
        .withColumn("report_revenue", listing_count * F.col("once"))
        .drop("once", "count")
    )


def revenue_overcount(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the revenue from duplicates and superseded versions per booking month.

    The marts count every row of a reservation. The ``current_`` metrics count only its current
    version, and ``excess_revenue`` is the difference. Undated sales have a null month.
    """
    reservations = read(spark, source, "reservations")
    month = month_of("reservation_date").alias("month")
    all_sales = aggregate_sales(reservations, month)
    current_sales = aggregate_sales(
        current_versions(reservations), month
    ).withColumnsRenamed({"sales": "current_sales", "revenue": "current_revenue"})
    return (
        sum_by_key(union_all([all_sales, current_sales]), "month")
        .fillna(0)
        .withColumn("excess_revenue", F.col("revenue") - F.col("current_revenue"))
    )


def human_service_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the human service counter with live chat records per company and month.

    The churn profile uses the daily counter ``count_human``, while activation uses the chat
    records. ``difference`` is positive where the counter exceeds the number of recorded chats.
    """
    usage = filter_daily_usage(read(spark, source, "daily_indicators")).select(
        "company_id", month_of("grouped_date").alias("month"), counter("human")
    )
    chats = (
        load_chats_with_start_times(spark, source)
        .select("attendance_id", "company_id", month_of("created_at").alias("month"))
        .distinct()
    )
    return (
        union_all([usage, chats])
        .groupBy("company_id", "month")
        .agg(
            total(counter("human")).alias("served"),
            F.count("attendance_id").alias("attendances"),
        )
        .filter((F.col("served") != 0) | (F.col("attendances") != 0))
        .withColumn("difference", F.col("served") - F.col("attendances"))
    )
