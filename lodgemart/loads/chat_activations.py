"""Incrementally load web chat and WhatsApp activation dates from batches of attendances."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.entities.chats import (
    WEB_CHAT_PRODUCT,
    chat_product,
    get_product_conversations,
    with_start_times,
)
from lodgemart.functions.dates import day_of
from lodgemart.loads.ledger import apply_unprocessed_rows
from lodgemart.loads.periods import Period
from lodgemart.operators.joins import filter_by_key_ranges
from lodgemart.sinks.layouts import COMPANY_BUCKETS, partition_by_hash
from lodgemart.sinks.merge import compact, upsert
from lodgemart.sinks.scratch import resolve_target_folder
from lodgemart.sinks.table import Table
from lodgemart.sources import Source, read

# Load the newest period first so current customers are available before the backfill completes.
BACKFILL_PERIODS = (
    Period(since=date(2025, 1, 1)),
    Period(since=date(2024, 7, 1), before=date(2025, 1, 1)),
    Period(before=date(2024, 7, 1)),
)


def chat_activation_merge(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    periods: Sequence[Period] = BACKFILL_PERIODS,
) -> DataFrame:
    """Load each company's chat activation dates and chat counts, one period at a time.

    Attendances that started in a period form one batch. Each chat is counted exactly once, so
    batches may overlap or be replayed, and late-arriving chats are loaded regardless of age.
    """
    path = f"{resolve_target_folder(spark, target)}/chat_activations"
    table = Table(
        spark,
        path,
        partition_by_hash("company_id", COMPANY_BUCKETS),
        ["company_id", "product"],
    )
    conversations = get_product_conversations(
        read(spark, source, "attendance_conversations"),
        read(spark, source, "code_lists"),
    )
    attendances = read(spark, source, "attendances")
    for period in periods:
        merge_attendances(table, period.select(attendances), conversations)
    compact(table)
    # Exclude rows with only one web chat. They stay stored because a later batch may add a second.
    return table.read().filter(
        (F.col("product") != WEB_CHAT_PRODUCT) | (F.col("attendances") > 1)
    )


def merge_attendances(
    table: Table, attendances: DataFrame, conversations: DataFrame
) -> None:
    """Upsert the unprocessed chats in a batch without rereading earlier batches."""

    def upsert_batch(new_rows: DataFrame, batch_id: int) -> None:
        chat_counts = new_rows.withColumnRenamed("copies", "attendances")
        upsert(
            table, _aggregate_activations(chat_counts), _aggregate_activations, batch_id
        )

    chats = (
        with_start_times(
            filter_by_key_ranges(conversations, attendances, "attendance_id"),
            attendances,
        )
        .withColumns(
            {"product": chat_product(), "activation_date": day_of("created_at")}
        )
        .select("attendance_id", "company_id", "product", "activation_date")
        .distinct()
    )
    apply_unprocessed_rows(
        table,
        chats.withColumn("copies", F.lit(1).cast("long")),
        "attendance_id",
        upsert_batch,
    )


def _aggregate_activations(activations: DataFrame) -> DataFrame:
    return activations.groupBy("company_id", "product").agg(
        F.min("activation_date").alias("activation_date"),
        F.sum("attendances").alias("attendances"),
    )
