"""Booking engine history per company."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.entities.reservations import get_top_booking_engines, sales
from lodgemart.functions.dates import day_of
from lodgemart.operators.rows import top_per_key
from lodgemart.sources import Source, read


def latest_reservation_per_company(spark: SparkSession, source: Source) -> DataFrame:
    """Return each company's latest sale, which identifies its current booking engine.

    Ties are broken by id, creation time, price and engine, so the result is deterministic.
    """
    order_columns = [
        "reservation_date",
        "reservation_id",
        "created_at",
        "price",
        "booking_engine",
    ]
    latest_sales = top_per_key(
        sales(read(spark, source, "reservations")), ["company_id"], order_columns
    )
    return latest_sales.select(
        "company_id",
        "reservation_id",
        "reservation_date",
        "booking_engine",
        F.col("price").alias("price_brl"),
    )


def booking_engine_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 history of each company's top engine by daily reservation count.

    Days without reservations do not end a period. ``valid_to`` is the next period's start date.
    """
    daily_window = Window.partitionBy("company_id").orderBy("period")
    validity_window = Window.partitionBy("company_id").orderBy("valid_from")
    return (
        get_top_booking_engines(
            read(spark, source, "reservations"), day_of("reservation_date")
        )
        .withColumn(
            "switched",
            F.col("booking_engine") != F.lag("booking_engine").over(daily_window),
        )
        .withColumn("switches", F.count_if("switched").over(daily_window))
        .groupBy("company_id", "switches", "booking_engine")
        .agg(F.min("period").alias("valid_from"), F.count("*").alias("active_days"))
        .withColumn("valid_to", F.lead("valid_from").over(validity_window))
        .select("company_id", "valid_from", "valid_to", "booking_engine", "active_days")
    )
