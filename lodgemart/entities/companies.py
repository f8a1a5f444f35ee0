"""Companies (customer hotels), their settings and their contract references."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.json import (
    first_entry,
    parse_json_object,
    member_scalar,
    parse_nested_object,
)
from lodgemart.operators.joins import lookup_join
from lodgemart.operators.rows import with_column_computed_once

# Maps output column names to keys in the settings JSON.
SETTINGS = {
    "disabled": "disabled",
    "whatsapp_number": "whatsAppNumberGupshup",
    "voip_number": "code7PhoneNumber",
}


def is_main_account() -> Column:
    """Check whether ``company_id`` is a main account. Sub-account ids contain a dot."""
    return ~F.col("company_id").contains(".")


def contract_ref(entry: Column) -> Column:
    """Extract the contract id from a ``company_contracts`` entry as a string."""
    return member_scalar(parse_nested_object(entry), "contractId")


def first_contract_ref() -> Column:
    """Extract the contract id from the first ``company_contracts`` entry as a string."""
    return contract_ref(first_entry("company_contracts"))


def with_settings(companies: DataFrame) -> DataFrame:
    """Extract ``SETTINGS`` from each row's JSON into columns and add an ``enabled`` flag.

    A company is enabled unless its ``disabled`` setting is a scalar other than ``false``.
    """
    members = F.col("_members")
    return (
        with_column_computed_once(companies, "_members", parse_json_object("json"))
        .withColumns(
            {name: member_scalar(members, key) for name, key in SETTINGS.items()}
        )
        .withColumn("enabled", F.coalesce("disabled", F.lit("false")) == "false")
        .drop("_members")
    )


def get_company_ids(companies: DataFrame) -> DataFrame:
    """Return the distinct ``company_id`` values."""
    return companies.select("company_id").distinct()


def with_known_company_flag(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add a ``known`` flag indicating whether ``company_id`` exists in ``companies``."""
    known_ids = get_company_ids(companies).withColumn("known", F.lit(True))
    joined = lookup_join(df, known_ids, ["company_id"], "left")
    return joined.select(*df.columns, F.col("known").isNotNull().alias("known"))


def get_company_statuses(companies: DataFrame) -> DataFrame:
    """Return each company's row count (``listings``) and whether any row is ``enabled``."""
    return (
        with_settings(companies)
        .groupBy("company_id")
        .agg(F.count("*").alias("listings"), F.bool_or("enabled").alias("enabled"))
    )
