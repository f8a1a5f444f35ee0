"""Streaming jobs that update tables incrementally as source rows arrive.

Each job reads unprocessed rows from the files under ``<source>/<table>.parquet`` or from streaming
DataFrames, updates its table in ``target`` one micro-batch at a time, and returns that table. If
``poll_seconds`` is set, it keeps running and polls for new rows at that interval.

Rows can arrive arbitrarily late, so no watermarks are used. Small state is kept in Spark's state
store. State that grows with the data is kept in partitioned tables, from which each batch reads
only what it needs; unlike the state store, these allow pre-aggregating a batch before the shuffle.
"""

from lodgemart.streaming.chats import stream_chat_join
from lodgemart.streaming.flow import stream_flow_activation, stream_flow_sessions
from lodgemart.streaming.reservations import (
    stream_daily_sales,
    stream_latest_booking_engine,
    stream_pixel_coverage,
    stream_reservation_dedup,
)
from lodgemart.streaming.usage import stream_channel_activation

__all__ = [
    "stream_channel_activation",
    "stream_chat_join",
    "stream_daily_sales",
    "stream_flow_activation",
    "stream_flow_sessions",
    "stream_latest_booking_engine",
    "stream_pixel_coverage",
    "stream_reservation_dedup",
]
