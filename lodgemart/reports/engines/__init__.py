"""Reports on booking engine usage, history and market share trends."""

from lodgemart.reports.engines.history import (
    booking_engine_history,
    latest_reservation_per_company,
)
from lodgemart.reports.engines.moves import (
    booking_engine_switches,
    engine_share_projection,
)
from lodgemart.reports.engines.reach import (
    approx_engine_reach,
    top_companies_per_engine,
)

__all__ = [
    "approx_engine_reach",
    "booking_engine_history",
    "booking_engine_switches",
    "engine_share_projection",
    "latest_reservation_per_company",
    "top_companies_per_engine",
]
