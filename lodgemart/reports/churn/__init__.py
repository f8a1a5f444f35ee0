"""Reports on churn risk and on activity before and after churn."""

from lodgemart.reports.churn.aftermath import usage_after_churn
from lodgemart.reports.churn.exposure import churn_exposure_hops
from lodgemart.reports.churn.lead_up import (
    churn_lead_up_curve,
    pre_churn_sales_per_contract,
)
from lodgemart.reports.churn.rates import churn_by_channel_use

__all__ = [
    "churn_by_channel_use",
    "churn_exposure_hops",
    "churn_lead_up_curve",
    "pre_churn_sales_per_contract",
    "usage_after_churn",
]
