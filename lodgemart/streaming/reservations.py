"""Streaming jobs that maintain tables derived from reservations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.entities.companies import is_main_account
from lodgemart.entities.reservations import is_tracked, with_price, sales, sold_by_bot
from lodgemart.functions.aggregates import sum_if
from lodgemart.functions.dates import day_of
from lodgemart.operators.rows import sum_by_key
from lodgemart.sinks.layouts import (
    COMPANY_BUCKETS,
    ID_BLOCK,
    partition_by_hash,
    partition_by_id_block,
    partition_by_month,
)
from lodgemart.sinks.merge import append_new, upsert
from lodgemart.sinks.scratch import materialized
from lodgemart.sinks.table import Table
from lodgemart.sources import Source, read_stream
from lodgemart.streaming.runner import run_stream

COVERAGE_DAYS = 7


def stream_daily_sales(
    spark: SparkSession, source: Source, target: str, poll_seconds: int | None = None
) -> DataFrame:
    """Maintain reservation counts and human and bot revenue per company and booking day.

    No price limit applies. Each micro-batch reads the stored totals for its companies and months,
    and upserts only the totals that change.
    """
    keys = ["company_id", "day"]
    table = Table(
        spark,
        f"{target}/daily_reservations",
        partition_by_month("day", "company_id"),
        keys,
    )

    def upsert_totals(reservations_df: DataFrame, batch_id: int) -> None:
        totals_df = (
            with_price(reservations_df.filter(F.col("reservation_date").isNotNull()))
            .groupBy("company_id", day_of("reservation_date").alias("day"))
            .agg(
                F.count("*").alias("reservations"),
                sum_if(~sold_by_bot(), "price").alias("human_revenue"),
                sum_if(sold_by_bot(), "price").alias("bot_revenue"),
            )
        )
        with materialized(totals_df) as changes_df:
            upsert(table, changes_df, lambda df: sum_by_key(df, *keys), batch_id)

    required_columns = ["company_id", "reservation_date", "user_id", "total_price_brl"]
    stream_df = read_stream(spark, source, "reservations").select(required_columns)
    return run_stream(stream_df, table, upsert_totals, poll_seconds, reads_once=True)


def stream_reservation_dedup(
    spark: SparkSession,
    source: Source,
    target: str,
    poll_seconds: int | None = None,
    id_block: int = ID_BLOCK,
) -> DataFrame:
    """Ingest reservations, deduplicating against the table's full history.

    Only exact duplicates are removed. Versions of a reservation that differ in any column are kept.
    The table is sorted in blocks of ``id_block`` ids, so a micro-batch reads the pages for its ids.
    """
    table = Table(
        spark,
        f"{target}/landed_reservations",
        partition_by_id_block("reservation_id", id_block),
    )

    def append_batch(reservations_df: DataFrame, batch_id: int) -> None:
        append_new(table, "reservation_id", reservations_df, batch_id)

    return run_stream(
        read_stream(spark, source, "reservations"), table, append_batch, poll_seconds
    )


def stream_latest_booking_engine(
    spark: SparkSession, source: Source, target: str, poll_seconds: int | None = None
) -> DataFrame:
    """Maintain each company's latest booking engine, pixel usage and sales count.

    The latest sale is determined by booking time, not arrival order.
    """
    layout = partition_by_hash("company_id", COMPANY_BUCKETS)
    table = Table(
        spark, f"{target}/current_booking_engines", layout, keys=["company_id"]
    )
    latest_sale = F.max(
        F.struct("reservation_date", "reservation_id", "booking_engine")
    )
    companies_df = (
        sales(
            read_stream(spark, source, "reservations").filter(
                F.col("company_id").isNotNull()
            )
        )
        .groupBy("company_id")
        .agg(
            latest_sale["booking_engine"].alias("booking_engine"),
            latest_sale["reservation_date"].alias("last_reservation_date"),
            F.bool_or(is_tracked()).alias("has_pixel"),
            F.count("*").alias("sales"),
        )
    )

    def write_batch(updates_df: DataFrame, _batch_id: int) -> None:
        # Don't skip a replayed batch: its rows are identical, and writing them rebuilds the state.
        table.revise(updates_df)

    return run_stream(companies_df, table, write_batch, poll_seconds, mode="update")


def stream_pixel_coverage(
    spark: SparkSession, source: Source, target: str, poll_seconds: int | None = None
) -> DataFrame:
    """Maintain each booking engine's share of tracked reservations over sliding seven-day windows.

    The streaming state holds one row per engine and creation day; windows are derived from it.
    """
    table = Table(spark, f"{target}/pixel_coverage")
    daily_counts_df = (
        read_stream(spark, source, "reservations")
        .filter(is_main_account() & F.col("created_at").isNotNull())
        .groupBy("booking_engine", day_of("created_at").alias("day"))
        .agg(
            F.count("*").alias("reservations"),
            F.count_if(is_tracked()).alias("tracked"),
        )
    )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        window_starts = F.array(
            *(F.date_sub("day", offset) for offset in range(COVERAGE_DAYS))
        )
        exploded_df = batch_df.withColumn(
            "window_start", F.explode(window_starts)
        ).drop("day")
        windows_df = sum_by_key(exploded_df, "booking_engine", "window_start")
        table.replace(
            windows_df.withColumn("coverage", F.col("tracked") / F.col("reservations"))
        )

    return run_stream(
        daily_counts_df, table, write_batch, poll_seconds, mode="complete"
    )
