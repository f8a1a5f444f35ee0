"""Peak live chat load per company."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.entities.chats import with_start_times
from lodgemart.functions.dates import month_of
from lodgemart.operators.running import with_running_aggregates
from lodgemart.sinks.scratch import materialize
from lodgemart.sources import Source, read


def peak_chat_load(spark: SparkSession, source: Source, minutes: int = 60) -> DataFrame:
    """Find the sliding window of ``minutes`` with the most live chat starts per company and month.

    Windows start at a chat in the month, are end-exclusive and may extend into the next month.
    Ties go to the earliest window. To avoid a self-join, a window's load is computed as the
    difference between the running counts at its boundaries.
    """
    chat_companies = read(spark, source, "attendance_conversations").select(
        "attendance_id", "company_id"
    )
    start_counts = materialize(
        with_start_times(
            chat_companies.dropna().distinct(),
            read(spark, source, "attendances").dropna(),
        )
        .groupBy("company_id", "created_at")
        .count()
    )
    window_start = F.col("created_at")
    is_start = F.col("opens")
    boundaries = start_counts.withColumn(
        "opens", F.explode(F.lit([True, False]))
    ).withColumn(
        "time",
        F.when(is_start, window_start).otherwise(
            window_start + F.lit(timedelta(minutes=minutes))
        ),
    )
    chats_started = F.when(is_start, F.col("count")).otherwise(0)
    window_load = F.max("so_far") - F.min("so_far") + F.col("count")
    peak_start = F.min(F.struct(-F.col("load"), window_start))["created_at"]
    return (
        with_running_aggregates(
            boundaries, ["company_id"], ["time", "opens"], so_far=(F.sum, chats_started)
        )
        .groupBy(*start_counts.columns)
        .agg(window_load.alias("load"))
        .groupBy("company_id", month_of(window_start).alias("month"))
        .agg(
            F.sum("count").alias("chats"),
            peak_start.alias("peak_start"),
            F.max("load").alias("peak_chats"),
        )
    )
