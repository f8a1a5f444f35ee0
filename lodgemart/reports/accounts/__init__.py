"""Customer account reports covering settings, contracts, workspaces and owners."""

from lodgemart.reports.accounts.documents import (
    company_contract_links,
    company_settings_flatten,
    organization_company_links,
)
from lodgemart.reports.accounts.groups import customer_groups
from lodgemart.reports.accounts.overview import company_overview

__all__ = [
    "company_contract_links",
    "company_overview",
    "company_settings_flatten",
    "customer_groups",
    "organization_company_links",
]
