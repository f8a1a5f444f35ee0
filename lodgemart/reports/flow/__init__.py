"""Subscription and usage reports for Flow, the workflow product."""

from lodgemart.reports.flow.billing import flow_entitlement_audit, message_credit_audit
from lodgemart.reports.flow.runs import (
    flow_time_to_first_run,
    workflow_failure_streaks,
    workflow_monthly_health,
)
from lodgemart.reports.flow.subscriptions import (
    flow_contract_survival,
    flow_plan_movements,
)

__all__ = [
    "flow_contract_survival",
    "flow_entitlement_audit",
    "flow_plan_movements",
    "flow_time_to_first_run",
    "message_credit_audit",
    "workflow_failure_streaks",
    "workflow_monthly_health",
]
