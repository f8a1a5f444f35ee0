"""Incremental loads that keep stored tables up to date without a full rebuild."""

from lodgemart.loads.change_feed import mart_change_feed
from lodgemart.loads.chat_activations import chat_activation_merge
from lodgemart.loads.daily_sales import daily_sales_late_refresh
from lodgemart.loads.erasure import departed_company_erasure
from lodgemart.loads.snapshots import sales_snapshot_backfill
from lodgemart.loads.typed import reservation_prices, reservations_typed_load
from lodgemart.loads.versions import current_reservations

__all__ = [
    "chat_activation_merge",
    "current_reservations",
    "daily_sales_late_refresh",
    "departed_company_erasure",
    "mart_change_feed",
    "reservation_prices",
    "reservations_typed_load",
    "sales_snapshot_backfill",
]
