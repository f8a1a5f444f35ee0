"""Active paying Flow contracts and their pricing plans."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.entities.codes import plans
from lodgemart.entities.contracts import get_active_flow_subscriptions
from lodgemart.marts.mart import ASCENDING, Mart
from lodgemart.sources import Source, read


def live_flow_contracts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the paying contracts with an active Flow subscription on a known plan.

    Status flags determine which are active; a churn timestamp alone does not exclude a contract.
    """
    return MART.publish(spark, source, target, database=database)


def build(spark: SparkSession, source: Source, _run_date: date) -> DataFrame:
    """Build the Flow contracts mart."""
    subscriptions = get_active_flow_subscriptions(
        read(spark, source, "contracts"), read(spark, source, "flow_contracts")
    )
    return subscriptions.join(
        plans(read(spark, source, "code_lists")), "pricing_plan_id"
    ).select(
        "company_id",
        F.col("plan_name").alias("flow_plan_name"),
        F.col("approved_at").alias("flow_approved_at"),
        "churned",
        "churned_at",
    )


MART = Mart("live_flow_contracts", build, {"company_id": ASCENDING})
