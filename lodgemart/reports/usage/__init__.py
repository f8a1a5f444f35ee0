"""Usage reports: guest conversation volume, channel adoption and company retention."""

from lodgemart.reports.usage.adoption import (
    approx_trailing_active_companies,
    channel_bundles,
)
from lodgemart.reports.usage.peaks import peak_chat_load
from lodgemart.reports.usage.retention import (
    inactivity_gaps,
    usage_cohort_retention,
    usage_drop_alerts,
)
from lodgemart.reports.usage.volumes import (
    channel_active_days,
    channel_running_totals,
    chat_volume_by_channel,
)

__all__ = [
    "approx_trailing_active_companies",
    "channel_active_days",
    "channel_bundles",
    "channel_running_totals",
    "chat_volume_by_channel",
    "inactivity_gaps",
    "peak_chat_load",
    "usage_cohort_retention",
    "usage_drop_alerts",
]
