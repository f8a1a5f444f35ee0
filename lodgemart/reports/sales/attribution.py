"""Last-touch attribution of reservations to live chats."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.entities.chats import load_chats_with_start_times
from lodgemart.operators.temporal import as_of_join
from lodgemart.sources import Source, read

LOOKBACK = timedelta(hours=24)


def chat_to_reservation_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute each reservation to its company's latest live chat in the preceding 24 hours.

    Ties are broken by the highest chat id, and the chat's alphabetically first channel is used.
    Unmatched reservations are kept with null chat columns.
    """
    reservation_cols = ["reservation_id", "company_id", "reservation_date"]
    reservations = (
        read(spark, source, "reservations").select(reservation_cols).distinct()
    )
    chats = (
        load_chats_with_start_times(spark, source)
        .groupBy("company_id", "attendance_id", F.col("created_at").alias("chat_at"))
        .agg(F.min("channel").alias("channel"))
    )
    attributed = as_of_join(
        reservations, chats, ["company_id"], "reservation_date", "chat_at", LOOKBACK
    )
    return attributed.select(*reservation_cols, "attendance_id", "channel", "chat_at")
