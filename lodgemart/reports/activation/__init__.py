"""Reports on company onboarding, product adoption and the revenue impact of activation."""

from lodgemart.reports.activation.dates import activation_dates_compared
from lodgemart.reports.activation.funnel import onboarding_funnel
from lodgemart.reports.activation.lift import activation_revenue_lift
from lodgemart.reports.activation.paths import product_adoption_paths

__all__ = [
    "activation_dates_compared",
    "activation_revenue_lift",
    "onboarding_funnel",
    "product_adoption_paths",
]
