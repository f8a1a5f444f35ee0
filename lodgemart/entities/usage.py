"""Daily guest conversation counts per company and channel."""

import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.aggregates import total
from lodgemart.functions.columns import ColumnOrName
from lodgemart.operators.cumulative import find_threshold_dates

CHANNELS = (
    "site",
    "whatsapp",
    "voice",
    "instagram",
    "facebook",
    "email",
    "booking",
    "expedia",
    "tiktok",
)
# ``human`` counts conversations handled by a human agent on any channel.
COUNTERS = (*CHANNELS, "human")

# A company activates one of these channels when its conversation count reaches the threshold.
ACTIVATION_CHANNELS = ("site", "whatsapp", "voice")
ACTIVATION_MIN_CONVERSATIONS = 7


def counter(channel: str) -> str:
    """Return the name of a channel's conversation count column."""
    return f"count_{channel}"


def is_channel_used(channel: str) -> Column:
    """Check whether the row has any conversations on a channel; false if the count is null."""
    return F.zeroifnull(counter(channel)) > 0


def usage() -> Column:
    """Sum the row's conversation counts across all channels."""
    return reduce(
        operator.add, (F.zeroifnull(counter(channel)) for channel in CHANNELS)
    )


def channel_bit(channel: str) -> int:
    """Return the bit flag for a channel."""
    return 1 << CHANNELS.index(channel)


def channel_bitmask() -> Column:
    """Encode the channels used in the row as a bitmask."""
    bits = (
        F.when(is_channel_used(channel), channel_bit(channel)).otherwise(0)
        for channel in CHANNELS
    )
    return reduce(operator.add, bits)


def has_channel(bitmask: Column, channel: str) -> Column:
    """Check whether the channel's bit is set in ``bitmask``."""
    return bitmask.bitwiseAND(channel_bit(channel)) != 0


def explode_channels() -> Column:
    """Generate one row per channel, with its name (``channel``) and bit flag (``bit``)."""
    channel_structs = (
        F.struct(
            F.lit(channel).alias("channel"), F.lit(channel_bit(channel)).alias("bit")
        )
        for channel in CHANNELS
    )
    return F.inline(F.array(*channel_structs))


def filter_daily_usage(
    daily_usage: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Filter to rows with a company id and date, with optional inclusive date bounds."""
    day = F.col("grouped_date")
    filtered = daily_usage.filter(F.col("company_id").isNotNull() & day.isNotNull())
    if first is not None:
        filtered = filtered.filter(day >= first)
    if last is not None:
        filtered = filtered.filter(day <= last)
    return filtered


def sum_channel_usage(
    daily_usage: DataFrame,
    keys: Sequence[ColumnOrName],
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Sum conversation counts by ``keys``, one column per channel; 0 if all counts are null."""
    return daily_usage.groupBy(*keys).agg(
        *(total(counter(name)).alias(name) for name in channels)
    )


def get_activation_dates(
    daily_usage: DataFrame, channels: Sequence[str] = ACTIVATION_CHANNELS
) -> DataFrame:
    """Return each company's activation dates, one column per channel; null if not activated."""
    count_columns = {channel: counter(channel) for channel in channels}
    return find_threshold_dates(
        daily_usage,
        "company_id",
        "grouped_date",
        count_columns,
        ACTIVATION_MIN_CONVERSATIONS,
    )


def get_first_call_dates(daily_usage: DataFrame) -> DataFrame:
    """Return the ``first_day`` with a voice call for each company with one; null if undated."""
    calls = daily_usage.filter(F.col(counter("voice")) > 0)
    return calls.groupBy("company_id").agg(F.min("grouped_date").alias("first_day"))
