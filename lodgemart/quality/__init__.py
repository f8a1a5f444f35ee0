"""Source checks: invalid values, referential integrity, price outliers, duplicates and outages."""

from lodgemart.quality.duplicates import (
    contract_name_matches,
    duplicate_reservation_suspects,
)
from lodgemart.quality.links import source_link_audit
from lodgemart.quality.members import json_member_inventory
from lodgemart.quality.prices import missing_brl_price_fill, price_outliers
from lodgemart.quality.reconciliation import (
    human_service_reconciliation,
    revenue_overcount,
    revenue_reconciliation,
)
from lodgemart.quality.repairs import company_id_repairs, engine_name_repairs
from lodgemart.quality.skew import approx_heavy_companies
from lodgemart.quality.timeliness import recording_delays, source_daily_volumes
from lodgemart.quality.tracking import pixel_outages
from lodgemart.quality.values import source_value_validation

__all__ = [
    "approx_heavy_companies",
    "company_id_repairs",
    "contract_name_matches",
    "duplicate_reservation_suspects",
    "engine_name_repairs",
    "human_service_reconciliation",
    "json_member_inventory",
    "missing_brl_price_fill",
    "pixel_outages",
    "price_outliers",
    "recording_delays",
    "revenue_overcount",
    "revenue_reconciliation",
    "source_daily_volumes",
    "source_link_audit",
    "source_value_validation",
]
