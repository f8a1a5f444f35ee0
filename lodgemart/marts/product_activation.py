"""First activation date per company and product."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.entities.codes import get_countries
from lodgemart.entities.companies import first_contract_ref
from lodgemart.entities.products import get_first_product_dates
from lodgemart.functions.numbers import parse_integer
from lodgemart.marts.mart import DESCENDING, Mart
from lodgemart.operators.joins import fan_out_join, lookup_join
from lodgemart.sources import Source, read


def product_first_activation(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish each company's first activation date per product, with its contract and country.

    The products are web chat, WhatsApp, voice, workflows, workflow messages and message credits.
    The contract is the first one the company references. Rows with unmatched or null company ids
    are retained, and a company with two rows in ``companies`` has its output rows duplicated.
    """
    return MART.publish(spark, source, target, database=database)


def build(spark: SparkSession, source: Source, _run_date: date) -> DataFrame:
    """Build the product activation mart."""
    activations = get_first_product_dates(spark, source).select(
        "company_id",
        "product",
        F.col("first_day").cast("string").alias("activation_dt"),
    )
    return fan_out_join(
        activations, _get_first_contracts(spark, source), ["company_id"], "left"
    )


def _get_first_contracts(spark: SparkSession, source: Source) -> DataFrame:
    contract_refs = (
        read(spark, source, "companies")
        .select("company_id", first_contract_ref().alias("contract_id"))
        .withColumn("id", parse_integer("contract_id"))
    )
    contracts = (
        read(spark, source, "contracts")
        .join(get_countries(read(spark, source, "code_lists")), "country_id", "left")
        .select(
            "id",
            "business_name",
            "company_name",
            "cnpj",
            "country_name",
            "country_initials",
        )
    )
    return lookup_join(contract_refs, contracts, ["id"], "left").drop("id")


MART = Mart("product_first_activation", build, {"activation_dt": DESCENDING})
