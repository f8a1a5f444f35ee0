"""Next-channel recommendations per company."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.defaults import ADOPTION_CUTOFF
from lodgemart.entities.usage import (
    CHANNELS,
    channel_bitmask,
    filter_daily_usage,
    explode_channels,
    has_channel,
    usage,
)
from lodgemart.functions.aggregates import sum_if_or_zero
from lodgemart.functions.numbers import floor_div
from lodgemart.models.fitting import fit_logistic_regression, log_report, log_scale
from lodgemart.sinks.scratch import materialize
from lodgemart.sources import Source, read

# History is bucketed into 30-day steps relative to the cutoff: step -1 ends the day before it.
STEP = timedelta(days=30)
# Interval between training snapshots. Each is labelled with the channels adopted by the cutoff.
STEPS_BETWEEN_SNAPSHOTS = 3
L2_PENALTY = 100


def next_channel_recommendation(
    spark: SparkSession,
    source: Source,
    cutoff: date = ADOPTION_CUTOFF,
    training_cutoffs: int = 3,
) -> DataFrame:
    """Score the channels that each company has not adopted as of the cutoff.

    A per-channel logistic regression predicts adoption from a company's existing channels and
    usage. The returned ``adopted`` column is the observed outcome, used only for evaluation.
    ``training_cutoffs`` limits the training set to that many earlier cutoffs, 90 days apart.
    Existing channels and total usage always cover the company's full history up to each cutoff.
    """
    snapshot_steps = [-STEPS_BETWEEN_SNAPSHOTS * i for i in range(training_cutoffs + 1)]
    snapshots = materialize(
        _states(read(spark, source, "daily_indicators"), cutoff, snapshot_steps)
    )
    is_current = F.col("at_step") == 0
    # The features have low cardinality, so train on count-weighted groups, not per-company rows.
    examples = (
        _build_candidates(snapshots.filter(~is_current))
        .groupBy("channel", "owned", "overall", "lately", "adopted")
        .count()
    )
    per_channel = ("channel", CHANNELS)
    score = fit_logistic_regression(
        examples,
        "adopted",
        _build_features(),
        L2_PENALTY,
        weight="count",
        per=per_channel,
    )
    candidates = _build_candidates(snapshots.filter(is_current))
    recommendations = candidates.select(
        "company_id", "channel", "adopted", score.alias("score")
    )
    log_report("Next channel", compute_hit_rates(recommendations))
    return recommendations


def compute_hit_rates(recommendations: DataFrame) -> DataFrame:
    """Compute the top-1 hit rate among companies that adopted at least one channel.

    ``most_used_hit_rate`` is the popularity baseline: recommend the most widely used channel that
    the company does not have yet.
    """
    # Safe to broadcast: there is only one row per channel.
    candidate_counts = F.broadcast(
        recommendations.groupBy("channel").agg(F.count("*").alias("lacking"))
    )

    def hit_at_1(sort_key: Column) -> Column:
        return F.min(F.struct(sort_key, "channel", "adopted"))["adopted"].cast("int")

    return (
        recommendations.join(candidate_counts, "channel")
        .groupBy("company_id")
        .agg(
            F.bool_or("adopted").alias("adopter"),
            hit_at_1(-F.col("score")).alias("model"),
            hit_at_1(F.col("lacking")).alias("most_used"),
        )
        .filter("adopter")
        .agg(
            F.count("*").alias("adopters"),
            F.avg("model").alias("hit_rate"),
            F.avg("most_used").alias("most_used_hit_rate"),
        )
    )


def _states(
    daily_usage: DataFrame, cutoff: date, snapshot_steps: list[int]
) -> DataFrame:
    """Build company snapshots with ``owned`` channels, usage and the channels used ``later``.

    Training snapshots exclude data from the cutoff onwards to prevent leakage.
    """
    raw_step = floor_div(F.date_diff("grouped_date", F.lit(cutoff)), STEP.days)
    clamped_step = F.least(
        F.greatest(raw_step, F.lit(min(snapshot_steps) - 2)), F.lit(0)
    )
    step = F.col("step")
    snapshot_step = F.col("at_step")
    is_past = step < snapshot_step
    is_visible = (step < 0) | (snapshot_step == 0)

    def channel_bitmask_if(condition: Column) -> Column:
        return F.bit_or(F.when(condition, F.col("used")).otherwise(0))

    return (
        filter_daily_usage(daily_usage)
        .groupBy("company_id", clamped_step.alias("step"))
        .agg(F.bit_or(channel_bitmask()).alias("used"), F.sum(usage()).alias("usage"))
        .repartition("company_id")
        .withColumn("at_step", F.explode(F.lit(snapshot_steps)))
        .groupBy("company_id", "at_step")
        .agg(
            channel_bitmask_if(is_past).alias("owned"),
            channel_bitmask_if(~is_past & is_visible).alias("later"),
            F.round(log_scale(sum_if_or_zero(is_past, "usage"))).alias("overall"),
            F.round(
                log_scale(sum_if_or_zero(step == snapshot_step - 1, "usage"))
            ).alias("lately"),
        )
        .filter(F.col("owned") != 0)
    )


def _build_candidates(snapshots: DataFrame) -> DataFrame:
    return (
        snapshots.select("*", explode_channels())
        .filter(F.col("owned").bitwiseAND(F.col("bit")) == 0)
        .withColumn("adopted", F.col("later").bitwiseAND(F.col("bit")) != 0)
    )


def _build_features() -> list[Column]:
    channel_flags = [has_channel(F.col("owned"), channel) for channel in CHANNELS]
    return [*channel_flags, F.col("overall"), F.col("lately")]
