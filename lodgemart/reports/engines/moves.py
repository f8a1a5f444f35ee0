"""Booking engine switches and market share projections."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.defaults import RUN_DATE
from lodgemart.entities.reservations import get_top_booking_engines
from lodgemart.functions.dates import start_of_next_day, month_of
from lodgemart.sinks.scratch import materialize
from lodgemart.sources import Source, read


def booking_engine_switches(spark: SparkSession, source: Source) -> DataFrame:
    """Count changes in companies' top monthly booking engine, for each pair of engines.

    ``share`` is the pair's fraction of all switches away from ``from_engine``.
    """
    monthly_window = Window.partitionBy("company_id").orderBy("period")
    total_outgoing = F.sum("switches").over(Window.partitionBy("from_engine"))
    return (
        get_top_booking_engines(
            read(spark, source, "reservations"), month_of("reservation_date")
        )
        .withColumn("from_engine", F.lag("booking_engine").over(monthly_window))
        .filter(F.col("from_engine") != F.col("booking_engine"))
        .groupBy("from_engine", F.col("booking_engine").alias("to_engine"))
        .agg(
            F.count("*").alias("switches"),
            F.count_distinct("company_id").alias("companies"),
            F.max("period").alias("last_month"),
        )
        .withColumn("share", F.col("switches") / total_outgoing)
    )


def engine_share_projection(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE, months: int = 12
) -> DataFrame:
    """Project each engine's share of companies from historical transition probabilities.

    Uses a Markov chain initialized from each company's latest top engine. Each monthly step joins
    the shares to the transition probabilities, so it scales to any number of engines.
    """
    reservations = read(spark, source, "reservations").filter(
        F.col("reservation_date") < start_of_next_day(run_date)
    )
    transitions = materialize(
        _compute_transition_probabilities(
            get_top_booking_engines(reservations, month_of("reservation_date"))
        )
    )
    company_count = transitions.agg(F.sum("current")).first()[0]

    is_self_transition = F.col("booking_engine") == F.col("next_engine")
    initial_shares = F.array(F.col("current") / F.lit(company_count))
    projection = transitions.filter(is_self_transition).select(
        "booking_engine", initial_shares.alias("shares")
    )
    next_share = F.sum(F.element_at("shares", -1) * F.col("chance"))
    updated_shares = F.array_append(
        F.max(F.when(is_self_transition, F.col("shares"))), next_share
    ).alias("shares")
    for _ in range(months):
        next_projection = (
            projection.join(transitions, "booking_engine")
            .groupBy("next_engine")
            .agg(updated_shares)
        )
        projection = next_projection.withColumnRenamed("next_engine", "booking_engine")
    return projection.select(
        "booking_engine", F.posexplode("shares").alias("months_ahead", "share")
    )


def _compute_transition_probabilities(monthly_engines: DataFrame) -> DataFrame:
    """Compute the monthly probability (``chance``) of each ``booking_engine`` to ``next_engine`` move.

    Every engine has a self-transition row holding its ``current`` company count. An engine with
    no observed transitions, to itself or another engine, is treated as an absorbing state.
    """
    monthly_window = Window.partitionBy("company_id").orderBy("period")
    is_consecutive = F.col("next_month") == F.add_months("period", 1)
    next_engine = F.when(is_consecutive, F.col("successor")).otherwise(
        F.col("booking_engine")
    )
    total_outgoing = F.sum("moves").over(Window.partitionBy("booking_engine"))
    transition_counts = (
        monthly_engines.withColumn("next_month", F.lead("period").over(monthly_window))
        .withColumn("successor", F.lead("booking_engine").over(monthly_window))
        .groupBy("booking_engine", next_engine.alias("next_engine"))
        .agg(
            F.count_if(is_consecutive).alias("moves"),
            F.count_if(F.col("next_month").isNull()).alias("current"),
        )
    )
    observed_transition = F.struct("next_engine", "moves", "current")
    self_transition = F.struct(
        F.col("booking_engine").alias("next_engine"),
        F.lit(0).alias("moves"),
        F.lit(0).alias("current"),
    )
    return (
        transition_counts.select(
            "booking_engine", F.inline(F.array(observed_transition, self_transition))
        )
        .groupBy("booking_engine", "next_engine")
        .agg(F.sum("moves").alias("moves"), F.sum("current").alias("current"))
        .withColumn(
            "chance", F.coalesce(F.try_divide("moves", total_outgoing), F.lit(1.0))
        )
    )
