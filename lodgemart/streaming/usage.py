"""Streaming job that derives channel activations from daily counters and their corrections."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.entities.usage import (
    ACTIVATION_CHANNELS,
    ACTIVATION_MIN_CONVERSATIONS,
    counter,
    filter_daily_usage,
)
from lodgemart.operators.rows import sum_by_key
from lodgemart.sinks.layouts import COMPANY_BUCKETS, partition_by_hash
from lodgemart.sinks.merge import read_matching_rows
from lodgemart.sinks.scratch import materialized
from lodgemart.sinks.table import REMOVED, Table
from lodgemart.sources import Source, read_stream
from lodgemart.streaming.runner import run_stream

_KEY_COLUMNS = ["company_id", "channel"]


def stream_channel_activation(
    spark: SparkSession,
    source: Source,
    target: str,
    poll_seconds: int | None = None,
    buckets: int = COMPANY_BUCKETS,
) -> DataFrame:
    """Maintain the date of each company's seventh web, WhatsApp and voice conversation.

    Late data or a correction can move an activation earlier or later, or delete it, so all counts
    are kept in ``channel_counts``, sorted by company in ``buckets`` hash buckets. A company's
    history is reread only if the channel is not yet activated or a new count is dated on or before
    its activation date.
    """
    layout = partition_by_hash("company_id", buckets)
    counts_table = Table(spark, f"{target}/channel_counts", layout)
    activations_table = Table(
        spark, f"{target}/channel_activations", layout, keys=_KEY_COLUMNS
    )

    def update_activations(usage_df: DataFrame, batch_id: int) -> None:
        if activations_table.has_batch(batch_id):
            return
        new_counts_df = _unpivot_channel_counts(usage_df)
        if not counts_table.has_batch(batch_id):
            counts_table.append(
                sum_by_key(new_counts_df, *_KEY_COLUMNS, "grouped_date"), batch_id
            )
        with materialized(
            _get_affected_keys(new_counts_df, activations_table)
        ) as keys_df:
            history_df = read_matching_rows(counts_table, "company_id", keys_df).join(
                keys_df, _KEY_COLUMNS, "semi"
            )
            updates_df = keys_df.join(
                _compute_activations(history_df), _KEY_COLUMNS, "left"
            )
            updates_df = updates_df.withColumn(
                REMOVED, F.col("activation_date").isNull()
            )
            activations_table.revise(
                updates_df.filter(F.col("stored") | ~F.col(REMOVED)).drop("stored"),
                batch_id,
            )

    required_columns = [
        "company_id",
        "grouped_date",
        *map(counter, ACTIVATION_CHANNELS),
    ]
    stream_df = filter_daily_usage(
        read_stream(spark, source, "daily_indicators")
    ).select(required_columns)
    return run_stream(
        stream_df,
        activations_table,
        update_activations,
        poll_seconds,
        state=[counts_table],
    )


def _unpivot_channel_counts(usage_df: DataFrame) -> DataFrame:
    return (
        usage_df.withColumnsRenamed(
            {counter(channel): channel for channel in ACTIVATION_CHANNELS}
        )
        .unpivot(
            ["company_id", "grouped_date"],
            ACTIVATION_CHANNELS,
            "channel",
            "conversations",
        )
        .filter(F.col("conversations") != 0)
    )


def _get_affected_keys(new_counts_df: DataFrame, activations_table: Table) -> DataFrame:
    """Return keys whose activation may change, with ``stored`` flagging existing activations."""
    earliest_df = new_counts_df.groupBy(_KEY_COLUMNS).agg(
        F.min("grouped_date").alias("earliest")
    )
    if not activations_table.exists():
        return earliest_df.select(*_KEY_COLUMNS, F.lit(False).alias("stored"))
    is_unaffected = F.coalesce(
        F.col("activation_date") < F.col("earliest"), F.lit(False)
    )
    return (
        earliest_df.join(
            read_matching_rows(activations_table, "company_id", new_counts_df),
            _KEY_COLUMNS,
            "left",
        )
        .filter(~is_unaffected)
        .select(*_KEY_COLUMNS, F.col("activation_date").isNotNull().alias("stored"))
    )


def _compute_activations(counts_df: DataFrame) -> DataFrame:
    running_total = F.sum("conversations").over(
        Window.partitionBy(_KEY_COLUMNS).orderBy("grouped_date")
    )
    return (
        counts_df.withColumn("so_far", running_total)
        .filter(F.col("so_far") >= ACTIVATION_MIN_CONVERSATIONS)
        .groupBy(_KEY_COLUMNS)
        .agg(
            F.min("grouped_date").alias("activation_date"),
            F.min_by("so_far", "grouped_date").alias("total_at_activation"),
        )
    )
