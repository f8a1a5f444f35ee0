"""Small, static lookups for countries, pricing plans and contact channels, stored in one table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_countries(code_lists: DataFrame) -> DataFrame:
    """Return the country lookup: ``country_id``, ``country_name`` and ``country_initials``."""
    return code_lists.filter(F.col("kind") == "country").select(
        F.col("code_id").alias("country_id"),
        F.col("name").alias("country_name"),
        F.col("initials").alias("country_initials"),
    )


def plans(code_lists: DataFrame) -> DataFrame:
    """Return the pricing plan lookup: ``pricing_plan_id`` and ``plan_name``."""
    return code_lists.filter(F.col("kind") == "plan").select(
        F.col("code_id").alias("pricing_plan_id"), F.col("name").alias("plan_name")
    )


def channels(code_lists: DataFrame) -> DataFrame:
    """``contact_channel_id`` and ``channel`` of the named channels. Ids may share a name."""
    return code_lists.filter(
        (F.col("kind") == "channel") & F.col("name").isNotNull()
    ).select(
        F.col("code_id").alias("contact_channel_id"), F.col("name").alias("channel")
    )
