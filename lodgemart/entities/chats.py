"""Live chats. An attendance is one chat; its conversations link it to companies and channels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.entities.codes import channels
from lodgemart.functions.aggregates import has_multiple_values
from lodgemart.functions.dates import day_of
from lodgemart.operators.joins import adaptive_join
from lodgemart.sources import Source, read

WEB_CHAT = "chat_web"
WHATSAPP = "whatsapp"
# Product names for these two channels.
WEB_CHAT_PRODUCT = "bot"
WHATSAPP_PRODUCT = "WhatsApp"


def chat_product() -> Column:
    """Map a web chat or WhatsApp ``channel`` to its product name."""
    return F.when(F.col("channel") == WEB_CHAT, WEB_CHAT_PRODUCT).otherwise(
        WHATSAPP_PRODUCT
    )


def get_conversations_with_channel(
    conversations: DataFrame, code_lists: DataFrame
) -> DataFrame:
    """Return ``attendance_id``, ``company_id`` and ``channel`` for named-channel conversations."""
    return (
        conversations.filter(F.col("attendance_id").isNotNull())
        .join(channels(code_lists), "contact_channel_id")
        .select("attendance_id", "company_id", "channel")
    )


def get_product_conversations(
    conversations: DataFrame, code_lists: DataFrame
) -> DataFrame:
    """Return web chat and WhatsApp conversations with their channel names."""
    with_channel = get_conversations_with_channel(conversations, code_lists)
    return with_channel.filter(F.col("channel").isin(WEB_CHAT, WHATSAPP))


def with_start_times(conversations: DataFrame, attendances: DataFrame) -> DataFrame:
    """Inner join conversations to their attendance's earliest ``created_at``.

    Attendances are deduplicated first to avoid join fan-out.
    """
    start_times = attendances.groupBy("attendance_id").agg(
        F.min("created_at").alias("created_at")
    )
    return adaptive_join(conversations, start_times, "attendance_id")


def load_chats_with_start_times(spark: SparkSession, source: Source) -> DataFrame:
    """Load conversations that have a channel name, company id and start time (``created_at``)."""
    conversations = get_conversations_with_channel(
        read(spark, source, "attendance_conversations"),
        read(spark, source, "code_lists"),
    )
    return with_start_times(
        conversations.filter(F.col("company_id").isNotNull()),
        read(spark, source, "attendances").filter(F.col("created_at").isNotNull()),
    )


def get_first_chat_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ``first_day`` with a chat per company and product ``channel``; null if undated.

    Web chat is included only for companies with at least two distinct web chats.
    """
    conversations = get_product_conversations(
        read(spark, source, "attendance_conversations"),
        read(spark, source, "code_lists"),
    )
    return (
        with_start_times(conversations, read(spark, source, "attendances"))
        .groupBy("company_id", "channel")
        .agg(
            day_of(F.min("created_at")).alias("first_day"),
            has_multiple_values("attendance_id").alias("repeated"),
        )
        .filter((F.col("channel") != WEB_CHAT) | F.col("repeated"))
        .drop("repeated")
    )
