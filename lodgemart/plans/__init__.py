"""Multi-step pipelines: the daily refresh and exports to downstream systems."""

from lodgemart.plans.handover import csv_result_round_trip
from lodgemart.plans.refresh import refresh_all_marts

__all__ = ["csv_result_round_trip", "refresh_all_marts"]
