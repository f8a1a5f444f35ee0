"""Group companies that belong to the same customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.entities.companies import get_company_ids
from lodgemart.entities.ties import build_company_edges
from lodgemart.operators.graph import find_component_roots
from lodgemart.operators.joins import lookup_join
from lodgemart.sinks.scratch import materialize
from lodgemart.sources import Source, read


def customer_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group companies into connected components by shared organizations and tax numbers.

    ``group_id`` is the smallest company id in the group. An isolated company forms its own group.
    """
    non_root_members = find_component_roots(
        materialize(build_company_edges(spark, source))
    ).toDF("company_id", "root")
    non_root_counts = non_root_members.groupBy(F.col("root").alias("group_id")).agg(
        F.count("*").alias("followers")
    )
    company_groups = (
        get_company_ids(read(spark, source, "companies"))
        .join(non_root_members, "company_id", "left")
        .select("company_id", F.coalesce("root", "company_id").alias("group_id"))
    )
    return lookup_join(company_groups, non_root_counts, ["group_id"], "left").select(
        "company_id", "group_id", (F.zeroifnull("followers") + 1).alias("group_size")
    )
