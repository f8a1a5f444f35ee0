"""Sales contracts, Flow subscriptions and churn."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.entities.codes import get_countries
from lodgemart.functions.dates import day_of
from lodgemart.operators.joins import lookup_join

# Length of both the usage lookback window and the churn prediction horizon.
CHURN_WINDOW_DAYS = 90
CHURN_WINDOW = timedelta(days=CHURN_WINDOW_DAYS)

TAX_NUMBER_DIGITS = 14


def is_paying() -> Column:
    """Check whether the contract is approved and not churned. Flag strings must match exactly."""
    return (F.col("approved") == "true") & (F.col("churn") == "false")


def tax_number() -> Column:
    """Normalize the owner's tax number (CNPJ) to digits; null if the length is invalid."""
    digits = F.regexp_replace("cnpj", "[^0-9]+", "")
    return F.when(F.length(digits) == TAX_NUMBER_DIGITS, digits)


def get_latest_country_ids(contracts: DataFrame) -> DataFrame:
    """Return the nullable ``country_id`` of each company's latest contract."""
    return contracts.groupBy("company_id").agg(
        F.max_by("country_id", "id").alias("country_id")
    )


def get_company_countries(contracts: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Return the ``country_name`` of each company's latest contract, dropping unknown countries."""
    latest = get_latest_country_ids(contracts)
    return latest.join(get_countries(code_lists), "country_id").select(
        "company_id", "country_name"
    )


def get_active_flow_subscriptions(
    contracts: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Return ``company_id`` and the active Flow subscription for each paying contract with one."""
    flow_contracts = contracts.filter(is_paying() & (F.col("has_flow") == "true"))
    active = subscriptions.filter(
        F.col("churned").isNull() | (F.col("churned") == "false")
    )
    return lookup_join(
        flow_contracts.select("company_id", "flow_contract_id"),
        active,
        ["flow_contract_id"],
    )


def get_first_churn_dates(contracts: DataFrame) -> DataFrame:
    """Return the earliest ``churn_day`` per company with a contract; null if it never churned."""
    return (
        contracts.filter(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(day_of(F.min("churned_at")).alias("churn_day"))
    )


def get_customers_at_cutoff(contracts: DataFrame, cutoff: date) -> DataFrame:
    """Return companies with no churn before the cutoff and their ``churned`` label.

    The label is true if the company churned within ``CHURN_WINDOW`` of the cutoff.
    """
    churn_day = F.col("churn_day")
    churned = F.coalesce(churn_day < cutoff + CHURN_WINDOW, F.lit(False))
    return (
        get_first_churn_dates(contracts)
        .filter(churn_day.isNull() | (churn_day >= cutoff))
        .select("company_id", churned.alias("churned"))
    )
