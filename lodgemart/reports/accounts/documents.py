"""Flatten company and organization JSON columns into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.entities.companies import (
    contract_ref,
    first_contract_ref,
    with_known_company_flag,
    with_settings,
)
from lodgemart.entities.flow import linked_company_ids, organization_name
from lodgemart.functions.json import entries
from lodgemart.functions.numbers import parse_integer
from lodgemart.operators.joins import lookup_join
from lodgemart.sources import Source, read


def company_settings_flatten(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the status, phone numbers and first contract of each companies row into columns."""
    return (
        with_settings(read(spark, source, "companies"))
        .select(
            "company_id",
            "disabled",
            "enabled",
            "whatsapp_number",
            "voip_number",
            first_contract_ref().alias("contract_ref"),
        )
        .withColumn("contract_id", parse_integer("contract_ref"))
    )


def organization_company_links(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each organization's company ids into a bridge table.

    Each element produces a row with its ``position``, including duplicate, unparseable and
    unknown ids.
    """
    links = (
        read(spark, source, "organizations")
        .withColumn("organization_name", organization_name())
        .select(
            "id_organization",
            F.posexplode(linked_company_ids()).alias("position", "company_id"),
            "organization_name",
        )
    )
    return with_known_company_flag(links, read(spark, source, "companies"))


def company_contract_links(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each contract a company references exists and belongs to that company.

    ``state`` is ``own``, ``other``, ``missing`` or ``not_a_number``. ``is_first`` flags the
    contracts that the marts attribute to the company.
    """
    refs = F.transform(entries("company_contracts"), contract_ref)
    referenced_contracts = (
        read(spark, source, "companies")
        .withColumn("first_ref", first_contract_ref())
        .withColumn("contract_ref", F.explode(refs))
        .filter(F.col("contract_ref").isNotNull())
        .groupBy("company_id", "contract_ref")
        .agg(
            F.bool_or(F.col("contract_ref").eqNullSafe(F.col("first_ref"))).alias(
                "is_first"
            )
        )
        .withColumn("id", parse_integer("contract_ref"))
    )
    contract_owners = read(spark, source, "contracts").select(
        "id", F.col("company_id").alias("holder"), F.lit(True).alias("found")
    )
    state = (
        F.when(F.col("id").isNull(), "not_a_number")
        .when(F.col("found").isNull(), "missing")
        .when(F.col("holder") == F.col("company_id"), "own")
        .otherwise("other")
    )
    return lookup_join(referenced_contracts, contract_owners, ["id"], "left").select(
        "company_id", "contract_ref", state.alias("state"), "is_first"
    )
