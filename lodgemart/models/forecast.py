"""Weekly reservation forecasts per company."""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.defaults import FORECAST_CUTOFF
from lodgemart.entities.reservations import filter_attributable
from lodgemart.functions.aggregates import min_if
from lodgemart.functions.dates import day_of, start_of_day
from lodgemart.functions.numbers import floor_div
from lodgemart.models.fitting import log_report
from lodgemart.sinks.scratch import materialize
from lodgemart.sources import Source, read

log = logging.getLogger(__name__)

HORIZON_WEEKS = 4
BASELINE_WEEKS = 8

# Parameter grid: decay (a week's weight relative to the following week) and weekly growth.
DECAYS = (0.5, 0.65, 0.8, 0.9)
GROWTH_FACTORS = (0.94, 0.97, 1.0, 1.03, 1.06)
# Ties, such as when there is no history, go to the parameters closest to these defaults.
DEFAULT_PARAMS = {"decay": 0.65, "growth": 1.0}


def reservation_forecast(
    spark: SparkSession, source: Source, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast each recently active company's reservations for the four weeks from the cutoff.

    Weekly counts are exponentially smoothed and extrapolated with a shared growth rate, using the
    parameters that perform best in a backtest on the last four observed weeks. ``baseline`` is the
    mean of the last eight weeks. ``actual`` is used only to evaluate the forecast and baseline.
    """
    weekly_counts = materialize(
        _count_weekly_reservations(read(spark, source, "reservations"), cutoff)
    )
    params = _select_best_params(weekly_counts)
    log.info("Forecasting with %s", params)
    active_companies = weekly_counts.filter(F.col("recent") > 0)
    active_companies = active_companies.withColumns(
        {name: F.lit(value) for name, value in params.items()}
    )
    forecasts = _compute_forecasts(active_companies, first_week=0).select(
        "company_id",
        F.date_add(F.lit(cutoff), 7 * F.col("ahead")).alias("week_start"),
        "actual",
        (F.col("recent") / BASELINE_WEEKS).alias("baseline"),
        "forecast",
    )
    log_report("Reservation forecast", compute_forecast_errors(forecasts))
    return forecasts


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the total absolute error of the forecast and of the baseline."""
    errors = (_error(name).alias(f"{name}_error") for name in ("forecast", "baseline"))
    return forecasts.agg(*errors)


def _count_weekly_reservations(reservations: DataFrame, cutoff: date) -> DataFrame:
    """Count each company's distinct reservations per week and over the baseline window.

    Week 0 starts at the cutoff. Earlier weeks include only records created before the cutoff.
    """
    booked_at = F.col("reservation_date")
    known_at_cutoff = F.col("created_at") < start_of_day(cutoff)
    week = floor_div(F.date_diff(day_of(booked_at), F.lit(cutoff)), 7).cast("int")
    # The baseline counts each id in its first baseline week, so both counts share one id shuffle.
    first_baseline_week = min_if(week.between(-BASELINE_WEEKS, -1), week).alias(
        "first_recent"
    )
    is_first_baseline_week = F.col("week") == F.col("first_recent")
    return (
        filter_attributable(reservations)
        .filter(booked_at < start_of_day(cutoff + timedelta(weeks=HORIZON_WEEKS)))
        .filter(known_at_cutoff | (booked_at >= start_of_day(cutoff)))
        .groupBy("company_id", "reservation_id")
        .agg(F.collect_set(week).alias("weeks"), first_baseline_week)
        .withColumn("week", F.explode("weeks"))
        .groupBy("company_id", "week")
        .agg(
            F.count("*").alias("count"),
            F.count_if(is_first_baseline_week).alias("recent"),
        )
        .groupBy("company_id")
        # The collected list is bounded: it has at most one entry per week.
        .agg(
            F.sort_array(F.collect_list(F.struct("week", "count"))).alias("weeks"),
            F.sum("recent").alias("recent"),
        )
    )


def _compute_forecasts(weekly_counts: DataFrame, first_week: int) -> DataFrame:
    """Compute ``forecast`` and ``actual`` for each week ``ahead``, using each row's parameters."""
    decay = F.col("decay")
    weighted_sum = F.aggregate(
        F.filter("weeks", lambda entry: entry["week"] < first_week),
        F.lit(0.0),
        lambda acc, entry: acc
        + entry["count"] * decay ** (first_week - 1 - entry["week"]),
    )
    actual = F.map_from_entries("weeks")[F.col("ahead") + first_week]
    mean = F.col("level") * F.pow("growth", F.col("ahead") + 1)
    return (
        weekly_counts.withColumn("level", weighted_sum * (1 - decay))
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(HORIZON_WEEKS - 1))))
        .withColumn("actual", F.zeroifnull(actual))
        # Approximate the Poisson median, since the median minimizes absolute error.
        .withColumn("forecast", F.floor(mean + 1 / 3).cast("double"))
    )


def _select_best_params(weekly_counts: DataFrame) -> dict[str, float]:
    trials = weekly_counts.withColumn("decay", F.explode(F.lit(list(DECAYS))))
    trials = trials.withColumn("growth", F.explode(F.lit(list(GROWTH_FACTORS))))
    distances_from_default = (
        F.abs(F.col(name) - default) for name, default in DEFAULT_PARAMS.items()
    )
    best = (
        _compute_forecasts(trials, first_week=-HORIZON_WEEKS)
        .groupBy(*DEFAULT_PARAMS)
        .agg(_error("forecast").alias("error"))
        .orderBy("error", *distances_from_default, *DEFAULT_PARAMS)
        .first()
    )
    return {name: best[name] for name in DEFAULT_PARAMS} if best else DEFAULT_PARAMS


def _error(prediction: str) -> Column:
    return F.sum(F.abs(F.col(prediction) - F.col("actual")))
