"""Change data feed that tracks the three-month reservation totals between runs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.defaults import RUN_DATE
from lodgemart.entities.reservations import recorded_by
from lodgemart.functions.numbers import HALF_CENT
from lodgemart.marts.recent_reservations import compute_recent_totals
from lodgemart.operators.rows import sum_by_key, union_all
from lodgemart.sinks.layouts import partition_by_value
from lodgemart.sinks.merge import replace_keys
from lodgemart.sinks.scratch import resolve_target_folder
from lodgemart.sinks.table import Table
from lodgemart.sources import Source, read

# The first run has no stored totals, so it computes a baseline as of this long before the run date.
INITIAL_LOOKBACK = timedelta(days=7)


def mart_change_feed(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Compute and apply inserts, updates and deletes to the stored three-month totals.

    Each run appends its changes to ``reservation_total_changes`` under a new ``publication`` number
    before applying them to ``reservation_totals``. If it fails between the two writes, the next run
    replays the same changes. Returns the applied changes.
    """
    target = resolve_target_folder(spark, target)
    totals = Table(spark, f"{target}/reservation_totals")
    feed = Table(
        spark, f"{target}/reservation_total_changes", partition_by_value("publication")
    )
    reservations = read(spark, source, "reservations")
    if not totals.exists():
        baseline_date = run_date - INITIAL_LOOKBACK
        totals.replace(
            _compute_totals(
                reservations.filter(recorded_by(baseline_date)), baseline_date
            )
        )

    batch_id = totals.next_batch()
    if not feed.has_batch(batch_id):
        diff = _diff_totals(totals.read(), _compute_totals(reservations, run_date))
        feed.append(diff.withColumn("publication", F.lit(batch_id)), batch_id)
    changes = feed.read({str(batch_id)}).drop("publication")
    upserts = changes.filter(F.col("change") != "delete").select(
        "company_id",
        F.col("new_count").alias("count"),
        F.col("new_total").alias("total"),
    )
    replace_keys(totals, ["company_id"], changes, upserts, batch_id)
    return changes


def _compute_totals(reservations: DataFrame, run_date: date) -> DataFrame:
    return compute_recent_totals(reservations, run_date).select(
        "company_id",
        F.col("count_reservations").alias("count"),
        F.col("total_brl_90_days").alias("total"),
    )


def _diff_totals(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    snapshots = [
        old_df.toDF("company_id", "old_count", "old_total"),
        new_df.toDF("company_id", "new_count", "new_total"),
    ]
    old_count = F.col("old_count")
    old_total = F.col("old_total")
    new_count = F.col("new_count")
    new_total = F.col("new_total")
    has_changed = (
        (old_count != new_count)
        | (old_total.isNull() != new_total.isNull())
        | (F.abs(new_total - old_total) > HALF_CENT)
    )
    change_type = (
        F.when(old_count.isNull(), "insert")
        .when(new_count.isNull(), "delete")
        .when(has_changed, "update")
    )
    # Group instead of joining so that null company ids on both sides count as the same key.
    return (
        sum_by_key(union_all(snapshots), "company_id")
        .select(
            "company_id",
            change_type.alias("change"),
            old_count,
            new_count,
            old_total,
            new_total,
        )
        .filter(F.col("change").isNotNull())
    )
