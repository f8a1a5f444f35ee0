"""Detect tracking pixel outages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.defaults import RUN_DATE
from lodgemart.entities.reservations import filter_attributable, is_tracked
from lodgemart.functions.dates import day_of, start_of_next_day
from lodgemart.operators.joins import lookup_join
from lodgemart.sinks.scratch import materialize
from lodgemart.sources import Source, read


def pixel_outages(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    min_reservations: int = 5,
) -> DataFrame:
    """Find periods in which a company received reservations but its pixel had stopped firing.

    An outage starts after a tracked day and lasts until the next one, ``recovered_on``, which is
    null for ongoing outages. Days without reservations neither start nor end an outage.
    """
    bookings = materialize(
        filter_attributable(read(spark, source, "reservations"))
        .filter(F.col("reservation_date") < start_of_next_day(run_date))
        .groupBy(
            "company_id", day_of("reservation_date").alias("day"), "reservation_id"
        )
        .agg(F.bool_or(is_tracked()).alias("tracked"))
    )
    company_window = Window.partitionBy("company_id").orderBy("day")
    outage_days = (
        bookings.groupBy("company_id", "day")
        .agg(F.when(F.bool_or("tracked"), F.col("day")).alias("tracked_day"))
        .withColumn("last_tracked", F.max("tracked_day").over(company_window))
        .withColumn("recovered_on", F.lead("tracked_day").over(company_window))
        .filter(F.col("last_tracked") < F.col("day"))
    )
    return (
        lookup_join(
            bookings.filter(~F.col("tracked")), outage_days, ["company_id", "day"]
        )
        .groupBy("company_id", "last_tracked")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count_distinct("reservation_id").alias("reservations"),
            F.max("recovered_on").alias("recovered_on"),
        )
        .filter(F.col("reservations") >= min_reservations)
        .drop("last_tracked")
    )
