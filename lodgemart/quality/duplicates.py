"""Detect likely duplicate bookings and customers."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.entities.reservations import filter_attributable, with_price
from lodgemart.functions.text import normalize_name
from lodgemart.operators.proximity import find_close_predecessors
from lodgemart.operators.rows import with_column_computed_once
from lodgemart.operators.spelling import find_one_edit_pairs
from lodgemart.sources import Source, read

DUPLICATE_BOOKING_TOLERANCE = timedelta(minutes=10)


def duplicate_reservation_suspects(spark: SparkSession, source: Source) -> DataFrame:
    """Find reservations that match a smaller id on company and price within ten minutes.

    Each duplicate inflates revenue. ``original_id`` is the smallest id that it matches directly,
    and ``matches`` counts all such ids.
    """
    bookings = (
        with_price(filter_attributable(read(spark, source, "reservations")))
        .filter(F.col("price") > 0)
        .select("company_id", "price", "reservation_id", "reservation_date")
        .toDF("key", "value", "id", "time")
    )
    return find_close_predecessors(
        bookings, DUPLICATE_BOOKING_TOLERANCE
    ).withColumnsRenamed(
        {"key": "company_id", "id": "reservation_id", "first_id": "original_id"}
    )


def contract_name_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs of legal names at edit distance 1, with their contract counts.

    Matching ignores spacing and ASCII case, but is accent-sensitive.
    """
    names = (
        with_column_computed_once(
            read(spark, source, "contracts"), "name", normalize_name("business_name")
        )
        .filter(F.col("name") != "")
        .groupBy("name")
        .agg(F.count("*").alias("contracts"))
    )
    return find_one_edit_pairs(names, "name")
