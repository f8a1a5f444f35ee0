"""Tracking pixel coverage by booking engine and company."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.entities.companies import get_company_statuses, is_main_account
from lodgemart.entities.reservations import is_tracked
from lodgemart.functions.aggregates import total
from lodgemart.functions.numbers import parse_price
from lodgemart.marts.mart import ASCENDING, Mart
from lodgemart.sources import Source, read

# Output label for reservations with a null booking engine.
UNKNOWN_ENGINE = "Não identificado"


def booking_engine_coverage(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the tracked reservations, companies and sales amount per booking engine.

    Amounts are in the hotels' own currencies. A company with two rows in ``companies`` has its
    reservations counted twice. Each engine's company ids are collected into one array; if that
    grows too large, use ``booking_engine_companies``, which has one row per engine and company.
    """
    return MART.publish(spark, source, target, database=database)


def booking_engine_companies(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate pixel-tracked reservations by booking engine and known main account.

    ``listings`` is the company's row count in ``companies``; the metrics are not multiplied by it.
    """
    tracked_totals = (
        read(spark, source, "reservations")
        .filter(is_tracked() & is_main_account())
        .groupBy("booking_engine", "company_id")
        .agg(
            F.min("created_at").alias("first_recorded_at"),
            F.max("created_at").alias("last_recorded_at"),
            F.count("*").alias("reservations"),
            F.sum(parse_price("total_price")).alias("amount"),
        )
    )
    return tracked_totals.join(
        get_company_statuses(read(spark, source, "companies")), "company_id"
    )


def build(spark: SparkSession, source: Source, _run_date: date) -> DataFrame:
    """Build the mart. Rows are unique per engine and company, so no distinct aggregate is needed."""
    per_engine = (
        booking_engine_companies(spark, source)
        .groupBy(F.col("booking_engine").alias("motor_de_reservas"))
        .agg(
            F.min("first_recorded_at").alias("primeira_reserva"),
            F.max("last_recorded_at").alias("ultima_reserva"),
            F.sum(F.col("reservations") * F.col("listings")).alias("count_reservas"),
            F.count("*").alias("count_empresas"),
            F.sort_array(F.collect_list("company_id")).alias("array_empresas"),
            F.count_if("enabled").alias("count_empresas_ativas"),
            total(F.col("amount") * F.col("listings")).alias("total_vendido"),
        )
    )
    return per_engine.fillna({"motor_de_reservas": UNKNOWN_ENGINE})


MART = Mart("booking_engine_coverage", build, {"motor_de_reservas": ASCENDING})
