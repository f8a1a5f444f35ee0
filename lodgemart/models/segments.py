"""Segment companies by channel mix."""

import operator
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.entities.usage import (
    ACTIVATION_MIN_CONVERSATIONS,
    CHANNELS,
    sum_channel_usage,
)
from lodgemart.models.fitting import log_report
from lodgemart.sinks.scratch import materialize
from lodgemart.sources import Source, read


def channel_mix_segments(
    spark: SparkSession, source: Source, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster companies by each channel's share of their conversations.

    ``distance`` is the squared distance to the segment centroid. K-means can converge to a poor
    local optimum, so its result is used only if it has a lower within-cluster sum of squares than
    segmenting by main channel.
    """
    channel_shares = materialize(
        _compute_channel_shares(read(spark, source, "daily_indicators"))
    )
    channel_counts = (
        channel_shares.groupBy("main_channel")
        .count()
        .orderBy(F.desc("count"), "main_channel")
    )
    top_channels = [row.main_channel for row in channel_counts.take(segments - 1)]
    channel_rank = F.array_position(
        F.lit(top_channels).cast("array<string>"), F.col("main_channel")
    )
    candidates = [channel_shares.withColumn("segment", channel_rank.cast("int"))]
    if top_channels:
        features_df = channel_shares.withColumn(
            "features", array_to_vector(F.array(*CHANNELS))
        )
        # The block solver fails when there are fewer distinct feature vectors than clusters.
        k_means = KMeans(
            k=segments, seed=seed, predictionCol="segment", tol=1e-3, solver="row"
        )
        candidates.append(k_means.fit(features_df).transform(features_df))
    assigned = min(candidates, key=_spread)

    profiles = compute_segment_profiles(assigned)
    log_report("Channel mix segment", profiles.orderBy("segment"))
    squared_diffs = (
        (F.col(channel) - F.col(f"mean_{channel}")) ** 2 for channel in CHANNELS
    )
    # Profiles have one row per segment, so they are small enough to broadcast.
    return assigned.join(F.broadcast(profiles), "segment").select(
        "company_id",
        "conversations",
        "main_channel",
        "segment",
        reduce(operator.add, squared_diffs).alias("distance"),
    )


def compute_segment_profiles(assigned: DataFrame) -> DataFrame:
    """Return the number of ``companies`` and the mean share of each channel per segment."""
    mean_shares = (F.avg(channel).alias(f"mean_{channel}") for channel in CHANNELS)
    return assigned.groupBy("segment").agg(
        F.count("*").alias("companies"), *mean_shares
    )


def _compute_channel_shares(daily_usage: DataFrame) -> DataFrame:
    """Return the conversation count, main channel and channel shares per company.

    Companies below the activation threshold are excluded.
    """
    sorted_channels = sorted(CHANNELS)
    main_channel_index = F.array_position(
        F.array(*sorted_channels), F.greatest(*CHANNELS)
    ).cast("int")
    return (
        sum_channel_usage(
            daily_usage.filter(F.col("company_id").isNotNull()), ["company_id"]
        )
        .withColumns({channel: F.greatest(channel, F.lit(0)) for channel in CHANNELS})
        .withColumn("conversations", reduce(operator.add, map(F.col, CHANNELS)))
        .filter(F.col("conversations") >= ACTIVATION_MIN_CONVERSATIONS)
        .withColumn(
            "main_channel", F.element_at(F.lit(sorted_channels), main_channel_index)
        )
        .withColumns(
            {channel: F.col(channel) / F.col("conversations") for channel in CHANNELS}
        )
    )


def _spread(assigned: DataFrame) -> float:
    """Return the total within-cluster sum of squares."""
    variance = reduce(operator.add, map(F.var_pop, CHANNELS))
    segment_costs = assigned.groupBy("segment").agg(
        (F.count("*") * variance).alias("spread")
    )
    return sum(row.spread for row in segment_costs.collect())
