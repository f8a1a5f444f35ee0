"""Daily sales per company, updated incrementally with late-arriving reservations."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.entities.reservations import sales
from lodgemart.functions.dates import day_of
from lodgemart.loads.ledger import apply_unprocessed_rows
from lodgemart.loads.periods import Period
from lodgemart.operators.rows import sum_by_key
from lodgemart.sinks.layouts import partition_by_value
from lodgemart.sinks.merge import merge
from lodgemart.sinks.scratch import resolve_target_folder
from lodgemart.sinks.table import Table
from lodgemart.sources import Source, read

# Load the closed months first, then the rows recorded in the current month.
LOAD_PERIODS = (Period(before=date(2025, 5, 1)), Period(since=date(2025, 5, 1)))


def daily_sales_late_refresh(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    periods: Sequence[Period] = LOAD_PERIODS,
) -> DataFrame:
    """Refresh the ``daily_sales`` table, rewriting only the day partitions that have new sales.

    Rows recorded in a period form one batch. Only unprocessed sales are added, so batches may
    overlap or be replayed. Exact duplicates are counted up to their highest count in any one batch.
    ``load_number`` identifies the last load that added sales to a day.
    """
    table = Table(
        spark,
        f"{resolve_target_folder(spark, target)}/daily_sales",
        partition_by_value("day"),
    )
    reservations = read(spark, source, "reservations")
    for period in periods:
        merge_sales(table, period.select(reservations))
    return table.read()


def merge_sales(table: Table, reservations: DataFrame) -> None:
    """Merge the unprocessed sales in a batch into the stored daily totals."""

    def merge_batch(new_rows: DataFrame, batch_id: int) -> None:
        def aggregate_totals(totals: DataFrame) -> DataFrame:
            sums = sum_by_key(totals.drop("load_number"), "day", "company_id")
            return sums.withColumn("load_number", F.lit(batch_id + 1))

        amounts = new_rows.select(
            "day", "company_id", "copies", F.col("copies") * F.col("price")
        )
        amounts = amounts.toDF("day", "company_id", "sales", "revenue")
        merge(table, aggregate_totals(amounts), aggregate_totals, batch_id)

    columns = reservations.columns
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).alias("content")
    batch_df = (
        sales(reservations.filter(F.col("reservation_date").isNotNull()))
        .withColumn("day", day_of("reservation_date"))
        .groupBy("reservation_id", row_hash, "day", "company_id", "price")
        .agg(F.count("*").alias("copies"))
    )
    apply_unprocessed_rows(table, batch_df, "reservation_id", merge_batch)
