"""Reservation filters and sales aggregations."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.columns import ColumnOrName
from lodgemart.functions.dates import day_of, start_of_next_day, month_of, start_of_day
from lodgemart.functions.numbers import parse_price, round_cents
from lodgemart.operators.rows import top_per_key, with_column_computed_once

# The price in the hotel's local currency, and in BRL.
PRICE_COLUMNS = ("total_price", "total_price_brl")
# BRL prices at or above this limit are treated as data entry errors and excluded from sales.
PRICE_LIMIT = 100_000
# Trailing window lengths for sales metrics, in days.
HORIZONS = (30, 90)
# The most recently recorded version of a reservation is current. The other columns break ties.
VERSION_ORDER = ("created_at", "total_price_brl", "reservation_date", "company_id")


def sold_by_bot() -> Column:
    """Check whether the reservation has no sales agent."""
    return F.col("user_id").isNull()


def origin() -> Column:
    """Classify the reservation's origin as ``bot`` or ``human``."""
    return F.when(sold_by_bot(), "bot").otherwise("human")


def is_tracked() -> Column:
    """Check whether the tracking pixel reported the reservation."""
    return F.col("id_pixel_event").isNotNull()


def booked_since_days_ago(run_date: date, days: int) -> Column:
    """Check whether the booking date is at most ``days`` before the run date (no upper bound)."""
    return F.col("reservation_date") >= start_of_day(run_date - timedelta(days=days))


def booked_since_months_ago(run_date: date, months: int) -> Column:
    """Like ``booked_since_days_ago``, but in calendar months, clamping the day to month end."""
    return F.col("reservation_date") >= F.add_months(F.lit(run_date), -months).cast(
        "timestamp_ntz"
    )


def recorded_by(day: date) -> Column:
    """Check whether the row was recorded by the end of ``day``; true if ``created_at`` is null."""
    return F.col("created_at").isNull() | (F.col("created_at") < start_of_next_day(day))


def filter_attributable(reservations: DataFrame) -> DataFrame:
    """Filter to reservations with a non-null company id and booking timestamp."""
    return reservations.filter(
        F.col("company_id").isNotNull() & F.col("reservation_date").isNotNull()
    )


def current_versions(reservations: DataFrame) -> DataFrame:
    """Return the latest version per ``reservation_id``, with company, timestamps and BRL price."""
    return top_per_key(reservations, ["reservation_id"], VERSION_ORDER).select(
        "reservation_id",
        "company_id",
        "reservation_date",
        "created_at",
        "total_price_brl",
    )


def with_price(reservations: DataFrame) -> DataFrame:
    """Add ``price``, the BRL price as a double; null if it cannot be parsed."""
    return with_column_computed_once(
        reservations, "price", parse_price("total_price_brl")
    )


def with_numeric_prices(reservations: DataFrame) -> DataFrame:
    """Parse both price columns as doubles. Invalid values become null."""
    return reservations.withColumns({name: parse_price(name) for name in PRICE_COLUMNS})


def sales(reservations: DataFrame) -> DataFrame:
    """Return rows with a valid ``price`` below the limit. Duplicate rows and ids are kept."""
    return with_price(reservations).filter(F.col("price") < PRICE_LIMIT)


def aggregate_sales(reservations: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate the ``sales`` count and unrounded ``revenue`` by ``keys``."""
    return (
        sales(reservations)
        .groupBy(*keys)
        .agg(F.count("*").alias("sales"), F.sum("price").alias("revenue"))
    )


def daily_sales(reservations: DataFrame) -> DataFrame:
    """Aggregate ``sales`` and unrounded ``revenue`` by non-null company id and booking ``day``."""
    day = day_of("reservation_date").alias("day")
    return aggregate_sales(filter_attributable(reservations), "company_id", day)


def aggregate_monthly_sales(reservations: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``sales`` and ``revenue`` by non-null company id, booking ``month`` and ``keys``.

    Revenue is rounded to cents so that comparisons do not depend on summation order.
    """
    month = month_of("reservation_date").alias("month")
    totals = aggregate_sales(
        filter_attributable(reservations), "company_id", month, *keys
    )
    return totals.withColumn("revenue", round_cents("revenue"))


def get_top_booking_engines(reservations: DataFrame, period: Column) -> DataFrame:
    """Return the top ``booking_engine`` by distinct reservations per company and ``period``.

    Ties are broken by engine in ascending order.
    """
    engine_counts = (
        filter_attributable(reservations)
        .filter(F.col("booking_engine").isNotNull())
        .groupBy("company_id", period.alias("period"), "booking_engine")
        .agg(F.count_distinct("reservation_id").alias("reservations"))
    )
    top_engine = F.min(F.struct(-F.col("reservations"), "booking_engine"))[
        "booking_engine"
    ]
    return engine_counts.groupBy("company_id", "period").agg(
        top_engine.alias("booking_engine")
    )
