"""The eight data marts published by the daily refresh."""

from lodgemart.marts.channel_activation import channel_activation_dates
from lodgemart.marts.company_sales import sales_by_company
from lodgemart.marts.contacts import contact_directory
from lodgemart.marts.engine_coverage import (
    booking_engine_companies,
    booking_engine_coverage,
)
from lodgemart.marts.flow_contracts import live_flow_contracts
from lodgemart.marts.pre_churn import pre_churn_channel_profile
from lodgemart.marts.product_activation import product_first_activation
from lodgemart.marts.recent_reservations import reservations_last_3_months

__all__ = [
    "booking_engine_companies",
    "booking_engine_coverage",
    "channel_activation_dates",
    "contact_directory",
    "live_flow_contracts",
    "pre_churn_channel_profile",
    "product_first_activation",
    "reservations_last_3_months",
    "sales_by_company",
]
