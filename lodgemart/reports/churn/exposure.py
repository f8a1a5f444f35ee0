"""Churn exposure, measured as graph distance to churned companies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.entities.companies import get_company_ids
from lodgemart.entities.contracts import get_first_churn_dates
from lodgemart.entities.ties import build_company_edges
from lodgemart.operators.graph import find_nearest_sources
from lodgemart.sources import Source, read


def churn_exposure_hops(spark: SparkSession, source: Source) -> DataFrame:
    """Count each company's hops to the nearest churned company via shared organizations or owners.

    Churned companies have 0 hops. Companies with no path to a churned company are excluded.
    """
    churned_nodes = (
        get_first_churn_dates(read(spark, source, "contracts"))
        .dropna()
        .join(get_company_ids(read(spark, source, "companies")), "company_id")
        .select(F.col("company_id").alias("node"))
    )
    nearest_churned = find_nearest_sources(
        build_company_edges(spark, source), churned_nodes
    )
    return nearest_churned.withColumnsRenamed(
        {"node": "company_id", "source": "nearest_churned"}
    )
