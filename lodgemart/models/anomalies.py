"""Anomaly detection on daily usage per company."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.defaults import RUN_DATE
from lodgemart.entities.usage import filter_daily_usage, usage
from lodgemart.operators.joins import get_shuffle_partitions
from lodgemart.sources import Source, read

# Trailing window sizes for the level (rolling median usage) and the noise estimate.
LEVEL_DAYS, NOISE_DAYS = 28, 56
# Days of history required to estimate a company's level. Scoring requires twice as many.
WARM_UP_DAYS = 7
# Weight, in conversations, of the prior that shrinks each weekday factor towards 1.
WEEKDAY_PRIOR = 30
# 90% of normally distributed errors lie within this many standard deviations.
Z_SCORE_90 = 1.645


def usage_anomaly_model(
    spark: SparkSession,
    source: Source,
    first_day: date | None = None,
    run_date: date = RUN_DATE,
    threshold: float = 4.0,
) -> DataFrame:
    """Flag each company's anomalous usage days as a ``spike`` or a ``drop``.

    ``expected`` is the company's seasonal level times its weekday factor. ``score`` is the
    residual divided by the company's noise estimate, which is floored at Poisson noise.
    Level and noise use only preceding days, so a level shift is flagged from its first day until
    the rolling estimates adapt. The full history is used unless ``first_day`` is given, and
    missing days are zero-filled through the run date.
    """
    company_window = Window.partitionBy("company_id")
    day_window = company_window.orderBy("day")
    day_number = F.row_number().over(day_window)
    weekday_window = Window.partitionBy("company_id", F.dayofweek("day"))
    observed = F.greatest("usage", F.lit(0))
    level = F.col("level")

    # Cap usage so that a single spike does not inflate the weekday factor.
    weekday_usage = F.sum(
        F.when(level.isNotNull(), F.least(observed, 2 * level + 2))
    ).over(weekday_window)
    weekday_factor = (weekday_usage + WEEKDAY_PRIOR) / (
        F.sum(level).over(weekday_window) + WEEKDAY_PRIOR
    )
    rolling_median = F.percentile(observed, 0.5).over(
        day_window.rowsBetween(-LEVEL_DAYS, -1)
    )
    p90_abs_error = F.percentile(F.abs("error"), 0.9).over(
        day_window.rowsBetween(-NOISE_DAYS, -1)
    )
    noise = F.when(
        day_number > 2 * WARM_UP_DAYS,
        F.greatest(p90_abs_error / Z_SCORE_90, F.lit(1.0)),
    )
    daily_usage = filter_daily_usage(
        read(spark, source, "daily_indicators"), first_day, run_date
    )
    return (
        _fill_missing_days(daily_usage, run_date)
        .withColumn("level", F.when(day_number > WARM_UP_DAYS, rolling_median))
        .withColumn("expected", level * weekday_factor)
        .withColumn(
            "error",
            _anscombe_transform(observed) - _anscombe_transform(F.col("expected")),
        )
        .withColumn("score", F.col("error") / noise)
        .filter(F.abs("score") >= threshold)
        .withColumn("direction", F.when(F.col("score") > 0, "spike").otherwise("drop"))
        .select("company_id", "day", "usage", "expected", "score", "direction")
    )


def _fill_missing_days(daily_usage: DataFrame, last_day: date) -> DataFrame:
    """Return each company's daily ``usage``, zero-filled from its first row through ``last_day``."""
    next_date = F.lead("grouped_date").over(
        Window.partitionBy("company_id").orderBy("grouped_date")
    )
    gap_end = F.coalesce(F.date_sub(next_date, 1), F.lit(last_day))
    return (
        daily_usage.groupBy("company_id", "grouped_date")
        .agg(F.sum(usage()).alias("usage"))
        # Pin the partition count: the per-row cost is far higher than the shuffle size suggests.
        .repartition(get_shuffle_partitions(daily_usage.sparkSession), "company_id")
        .withColumn("silent_days", F.date_diff(gap_end, "grouped_date"))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "silent_days")))
        .select(
            "company_id",
            F.date_add("grouped_date", "offset").alias("day"),
            F.when(F.col("offset") == 0, F.col("usage")).otherwise(0).alias("usage"),
        )
    )


def _anscombe_transform(count: Column) -> Column:
    """Apply the Anscombe transform, which gives Poisson counts approximately unit variance."""
    return 2 * F.sqrt(count + 3 / 8)
