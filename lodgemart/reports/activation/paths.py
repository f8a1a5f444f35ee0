"""The order in which companies adopt products."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.entities.products import get_first_product_dates
from lodgemart.sources import Source


def product_adoption_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Count transitions between consecutive product activations, with the median gap in days.

    ``from_product`` is null for a company's first product. Same-day activations are ordered by
    product name. ``share`` is the fraction of all transitions from ``from_product``.
    """
    activation_window = Window.partitionBy("company_id").orderBy("first_day", "product")
    total_outgoing = F.sum("companies").over(Window.partitionBy("from_product"))
    return (
        get_first_product_dates(spark, source)
        .dropna()
        .select(
            F.lag("product").over(activation_window).alias("from_product"),
            F.col("product").alias("to_product"),
            F.date_diff("first_day", F.lag("first_day").over(activation_window)).alias(
                "days"
            ),
        )
        .groupBy("from_product", "to_product")
        .agg(F.count("*").alias("companies"), F.median("days").alias("median_days"))
        .withColumn("share", F.col("companies") / total_outgoing)
    )
