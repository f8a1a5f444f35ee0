"""Streaming join of attendances and their conversations into chat records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.entities.chats import get_product_conversations
from lodgemart.operators.joins import lookup_join
from lodgemart.operators.rows import union_all
from lodgemart.sinks.layouts import ID_BLOCK, partition_by_id_block
from lodgemart.sinks.merge import read_matching_rows
from lodgemart.sinks.scratch import materialized
from lodgemart.sinks.table import Table
from lodgemart.sources import Source, read, read_stream
from lodgemart.streaming.runner import run_stream

# Before the join, attendances lack company_id and channel, and conversations lack created_at.
_RECORD_COLUMNS = ["attendance_id", "company_id", "channel", "created_at"]


def stream_chat_join(
    spark: SparkSession,
    source: Source,
    target: str,
    poll_seconds: int | None = None,
    id_block: int = ID_BLOCK,
) -> DataFrame:
    """Join web-chat and WhatsApp conversations to their attendances as both streams arrive.

    Either side can arrive first, with unbounded delay, so both are stored in ``chat_arrivals``. A
    match is appended to ``product_chats`` in the first batch where both sides are present. Both
    tables are partitioned into blocks of ``id_block`` attendance ids.
    """
    layout = partition_by_id_block("attendance_id", id_block)
    state_table = Table(spark, f"{target}/chat_arrivals", layout)
    table = Table(spark, f"{target}/product_chats", layout)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not state_table.has_batch(batch_id):
            state_table.append(
                batch_df.distinct().withColumn("batch", F.lit(batch_id)), batch_id
            )
        if not table.has_batch(batch_id):
            matching_df = read_matching_rows(state_table, "attendance_id", batch_df)
            first_batch = F.min("batch").alias("batch")
            with materialized(
                matching_df.groupBy(_RECORD_COLUMNS).agg(first_batch)
            ) as first_seen_df:
                table.append(
                    _get_matches_completed_in_batch(first_seen_df, batch_id), batch_id
                )

    conversations = read_stream(spark, source, "attendance_conversations")
    input_streams = [
        get_product_conversations(conversations, read(spark, source, "code_lists")),
        read_stream(spark, source, "attendances"),
    ]
    return run_stream(
        union_all(input_streams),
        table,
        process_batch,
        poll_seconds,
        state=[state_table],
    )


def _get_matches_completed_in_batch(
    first_seen_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return the joined records whose later side was first seen in the given batch."""
    is_attendance = F.col("channel").isNull()
    conversations = first_seen_df.filter(~is_attendance).drop("created_at")
    attendances = first_seen_df.filter(is_attendance).select(
        "attendance_id", "created_at", F.col("batch").alias("attendance_batch")
    )
    return (
        lookup_join(conversations, attendances, ["attendance_id"])
        .filter(F.greatest("batch", "attendance_batch") == batch_id)
        .select(_RECORD_COLUMNS)
    )
