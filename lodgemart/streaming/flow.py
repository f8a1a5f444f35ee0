"""Streaming jobs that process Flow events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.entities.flow import (
    is_finished_run,
    is_sent_message,
    get_product_usage,
    widest_use,
)
from lodgemart.functions.dates import month_of
from lodgemart.operators.sessions import build_session_fragments, merge_sessions
from lodgemart.sinks.layouts import (
    COMPANY_BUCKETS,
    partition_by_hash,
    partition_by_month,
)
from lodgemart.sinks.merge import upsert
from lodgemart.sinks.table import Table
from lodgemart.sources import Source, read, read_stream
from lodgemart.streaming.runner import run_stream

SESSION_GAP = timedelta(minutes=30)

_ORGANIZATION_KEY = ["id_organization"]


def stream_flow_activation(
    spark: SparkSession, source: Source, target: str, poll_seconds: int | None = None
) -> DataFrame:
    """Track each company's first and latest finished workflow and sent message.

    Events are attributed using the organization-to-company mapping as of job startup.
    """
    layout = partition_by_hash("company_id", COMPANY_BUCKETS)
    table = Table(
        spark, f"{target}/flow_activations", layout, keys=["company_id", "product"]
    )
    organizations = read(spark, source, "organizations")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        usage_df = get_product_usage(batch_df, organizations).filter(
            F.col("company_id").isNotNull()
        )
        upsert(table, usage_df, widest_use, batch_id)

    events = read_stream(spark, source, "flow_events").filter(
        F.col("created_at").isNotNull()
    )
    return run_stream(events, table, process_batch, poll_seconds)


def stream_flow_sessions(
    spark: SparkSession, source: Source, target: str, poll_seconds: int | None = None
) -> DataFrame:
    """Sessionize each organization's events using a 30-minute inactivity gap.

    Open sessions are also stored. A late event can extend a session or merge two. Sessions are
    partitioned by end month, and a batch rewrites only the partitions that it can affect.
    """
    table = Table(spark, f"{target}/flow_sessions", partition_by_month("session_end"))
    count_exprs = [
        F.count("*").alias("events"),
        F.count_if(is_finished_run()).alias("finished_runs"),
        F.count_if(is_sent_message()).alias("messages_sent"),
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        fragments = build_session_fragments(
            batch_df, _ORGANIZATION_KEY, "created_at", SESSION_GAP, count_exprs
        )
        if not table.exists():
            table.replace(
                merge_sessions(fragments, _ORGANIZATION_KEY, SESSION_GAP), batch_id
            )
        elif not table.has_batch(batch_id):
            months = _get_affected_months(table, batch_df)
            combined_df = table.read(months).unionByName(fragments)
            sessions = merge_sessions(combined_df, _ORGANIZATION_KEY, SESSION_GAP)
            table.replace_partitions(sessions, months, batch_id)

    events = read_stream(spark, source, "flow_events").dropna(
        subset=[*_ORGANIZATION_KEY, "created_at"]
    )
    return run_stream(events, table, process_batch, poll_seconds)


def _get_affected_months(table: Table, events: DataFrame) -> set[str]:
    """Return the month partitions that the events can affect.

    These are the months within ``SESSION_GAP`` of an event, plus the end months of any stored
    sessions that overlap those months.
    """
    event_time = F.col("created_at")
    gap = F.lit(SESSION_GAP)
    bounds_df = events.select(
        F.explode(F.array(event_time - gap, event_time + gap)).alias("session_end")
    )
    months = table.partitions_of(bounds_df)
    later_months = {
        month for month in table.partitions() - months if months and month > min(months)
    }
    if not later_months:
        return months
    overlaps_affected_month = F.exists(
        F.lit(sorted(months)).cast("array<date>"),
        lambda month: month.between(month_of("session_start"), month_of("session_end")),
    )
    return months | table.partitions_of(
        table.read(later_months).filter(overlaps_affected_month)
    )
