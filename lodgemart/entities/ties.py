"""Graph edges that link companies through a shared Flow organization or owner."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.entities.companies import get_company_ids
from lodgemart.entities.contracts import tax_number
from lodgemart.entities.flow import get_organization_companies
from lodgemart.operators.joins import lookup_join
from lodgemart.sources import Source, read


def build_company_edges(spark: SparkSession, source: Source) -> DataFrame:
    """Build edges from known companies (``node``) to their organizations and owners (``hub``)."""
    org_edges = get_organization_companies(read(spark, source, "organizations")).select(
        "company_id", F.format_string("organization %d", "id_organization").alias("hub")
    )
    owner_edges = read(spark, source, "contracts").select(
        "company_id", tax_number().alias("hub")
    )
    known_ids = get_company_ids(read(spark, source, "companies"))
    edges = lookup_join(
        org_edges.unionByName(owner_edges).dropna(), known_ids, ["company_id"]
    )
    return edges.withColumnRenamed("company_id", "node")
