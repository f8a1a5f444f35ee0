"""All-time and recent sales metrics per company."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.defaults import RUN_DATE
from lodgemart.entities.reservations import (
    HORIZONS,
    booked_since_days_ago,
    is_tracked,
    sales,
)
from lodgemart.functions.aggregates import sum_if_or_zero
from lodgemart.marts.mart import ASCENDING, DESCENDING, Mart
from lodgemart.sources import Source, read


def sales_by_company(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_date: date = RUN_DATE,
    database: str | None = None,
) -> DataFrame:
    """Publish each company's total, 30-day and 90-day sales, pixel use and latest booking engine.

    Sales dated after the run date count as recent. Companies without sales get zeros, except for
    the total sales value, which is null. A company with two rows in ``companies`` has its metrics
    doubled.
    """
    return MART.publish(spark, source, target, run_date, database)


def build(spark: SparkSession, source: Source, run_date: date) -> DataFrame:
    """Build the company sales mart in a single scan of the reservations."""
    metrics = _build_metrics(run_date)
    # Grouping by engine keeps the full-table aggregation a hash aggregate. Aggregating a string
    # value needs a sort aggregate, which then processes only a few rows per company.
    per_engine = (
        sales(read(spark, source, "reservations"))
        .groupBy("company_id", "booking_engine")
        .agg(
            F.bool_or(is_tracked()).alias("tracked"),
            F.max("reservation_date").alias("latest"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )
    per_company = per_engine.groupBy("company_id").agg(
        F.bool_or("tracked").alias("tem_pixel"),
        F.max(F.struct("latest", "booking_engine"))["booking_engine"].alias(
            "booking_engine"
        ),
        *(F.sum(name).alias(name) for name in metrics),
    )
    company_row_counts = read(spark, source, "companies").groupBy("company_id").count()
    fill_values = {name: 0 for name in metrics if name != "valor_total_vendas"}
    return (
        company_row_counts.join(per_company, "company_id", "left")
        .withColumns({name: F.col(name) * F.col("count") for name in metrics})
        .fillna(fill_values | {"tem_pixel": False})
        .drop("count")
    )


def _build_metrics(run_date: date) -> dict[str, Column]:
    metrics = {"total_vendas": F.count("*"), "valor_total_vendas": F.sum("price")}
    for days in HORIZONS:
        is_recent = booked_since_days_ago(run_date, days)
        metrics[f"vendas_{days}d"] = F.count_if(is_recent)
        metrics[f"receita_{days}d"] = sum_if_or_zero(is_recent, "price")
    return metrics


MART = Mart(
    "sales_by_company",
    build,
    {"receita_30d": DESCENDING, "vendas_30d": DESCENDING, "company_id": ASCENDING},
)
