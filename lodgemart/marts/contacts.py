"""Contact details for enabled companies."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.entities.companies import with_settings
from lodgemart.entities.flow import raw_company_ids, organization_name
from lodgemart.marts.mart import ASCENDING, Mart
from lodgemart.operators.joins import fan_out_join
from lodgemart.sources import Source, read


def contact_directory(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the enabled companies with their phone numbers and Flow organization.

    A company gets one row per reference from an active organization, or a single row with a null
    organization name if there is no match.
    """
    return MART.publish(spark, source, target, database=database)


def build(spark: SparkSession, source: Source, _run_date: date) -> DataFrame:
    """Build the contact directory mart."""
    phone_numbers = (
        with_settings(read(spark, source, "companies"))
        .filter("enabled")
        .select(
            "company_id",
            F.col("whatsapp_number").alias("whatsappNumber"),
            F.col("voip_number").alias("voipNumber"),
        )
    )
    organization_names = (
        read(spark, source, "organizations")
        .filter(F.col("status") == "active")
        .select("ids_external_partner", organization_name().alias("flowName"))
        .select(F.explode(raw_company_ids()).alias("company_id"), "flowName")
    )
    return fan_out_join(phone_numbers, organization_names, ["company_id"], "left")


MART = Mart("contact_directory", build, {"company_id": ASCENDING})
