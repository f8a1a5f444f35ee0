"""Organizations, linked companies and events for Flow, the workflow product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.json import parse_json_array, json_scalar, scalar
from lodgemart.operators.joins import lookup_join

# JSON keys of an organization's localized name, in order of preference.
NAME_LANGUAGES = ("pt-br", "en-us", "es-es", "text")
# The service's own partner id, and the setting that excludes an organization from reporting.
INTERNAL_PARTNER_ID = 1
UNMONITORED_SETTING = "ignore-alerts"
# The application event that is logged when a workflow sends a message.
MESSAGE_SENT = 5
# Products that finished runs and sent messages are attributed to, respectively.
RUN_PRODUCT = "Flow"
MESSAGE_PRODUCT = "Flow - Envio WA"


def organization_name() -> Column:
    """Return the organization's name in the first available language of ``NAME_LANGUAGES``."""
    return json_scalar("name_i18n", *NAME_LANGUAGES)


def raw_company_ids() -> Column:
    """Parse the organization's raw company ids. Non-scalar elements become null."""
    return F.transform(parse_json_array("ids_external_partner"), scalar)


def linked_company_ids() -> Column:
    """Return the linked company ids, removing the double quotes that some were stored with."""
    return F.transform(
        raw_company_ids(), lambda company_id: F.replace(company_id, F.lit('"'))
    )


def filter_monitored_organizations(organizations: DataFrame) -> DataFrame:
    """Filter to internal organizations whose configuration does not opt out of reporting."""
    return organizations.filter(
        (F.col("id_partner") == INTERNAL_PARTNER_ID)
        & ~F.col("configuration").contains(UNMONITORED_SETTING)
    )


def get_organization_companies(organizations: DataFrame) -> DataFrame:
    """Explode to one row per ``id_organization`` and distinct linked ``company_id`` (nullable)."""
    company_id = F.explode(F.array_distinct(linked_company_ids())).alias("company_id")
    return organizations.select("id_organization", company_id)


def join_organization_companies(
    metrics: DataFrame, organizations: DataFrame
) -> DataFrame:
    """Join each monitored organization's metrics to every linked ``company_id``.

    ``metrics`` must be pre-aggregated to a bounded number of rows per ``id_organization``.
    """
    return lookup_join(
        get_organization_companies(filter_monitored_organizations(organizations)),
        metrics,
        ["id_organization"],
    )


def is_run() -> Column:
    """Check whether the event is a workflow run, regardless of status."""
    return F.col("kind") == "schedule"


def is_finished_run() -> Column:
    """Check whether the event is a finished workflow run."""
    return is_run() & (F.col("status") == "finished")


def is_failed_run() -> Column:
    """Check whether the event is a failed workflow run."""
    return is_run() & (F.col("status") == "failed")


def is_sent_message() -> Column:
    """Check whether the event records a message sent by a workflow."""
    return (F.col("kind") == "app_event") & (F.col("id_app_event") == MESSAGE_SENT)


def get_product_usage(events: DataFrame, organizations: DataFrame) -> DataFrame:
    """Return ``activated_at`` and ``last_used_at`` per ``company_id`` and Flow ``product``."""
    product = F.when(is_run(), RUN_PRODUCT).otherwise(MESSAGE_PRODUCT)
    organization_usage = (
        events.filter(is_finished_run() | is_sent_message())
        .groupBy("id_organization", product.alias("product"))
        .agg(
            F.min("created_at").alias("activated_at"),
            F.max("created_at").alias("last_used_at"),
        )
    )
    return widest_use(join_organization_companies(organization_usage, organizations))


def widest_use(uses: DataFrame) -> DataFrame:
    """Return the earliest ``activated_at`` and latest ``last_used_at`` per company and product."""
    return uses.groupBy("company_id", "product").agg(
        F.min("activated_at").alias("activated_at"),
        F.max("last_used_at").alias("last_used_at"),
    )
