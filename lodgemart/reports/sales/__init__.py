"""Sales reports: reservation revenue by company and over time."""

from lodgemart.reports.sales.attribution import chat_to_reservation_attribution
from lodgemart.reports.sales.breakdown import approx_price_quantiles, revenue_cube
from lodgemart.reports.sales.conversion import conversion_benchmark
from lodgemart.reports.sales.ranking import revenue_concentration, sales_leaderboard
from lodgemart.reports.sales.trends import revenue_movements, rolling_revenue

__all__ = [
    "approx_price_quantiles",
    "chat_to_reservation_attribution",
    "conversion_benchmark",
    "revenue_concentration",
    "revenue_cube",
    "revenue_movements",
    "rolling_revenue",
    "sales_leaderboard",
]
