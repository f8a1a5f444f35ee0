"""Detect data skew by company in the source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.operators.frequent import find_heavy_hitters
from lodgemart.operators.rows import union_all
from lodgemart.sources import Source, read

LARGE_TABLES = ("reservations", "daily_indicators", "attendance_conversations")


def approx_heavy_companies(
    spark: SparkSession, source: Source, share: float = 0.01
) -> DataFrame:
    """Find the companies with at least ``share`` of the rows in each large table.

    Runs in one pass and shuffles only sketches. Companies just below the threshold may also appear.
    """
    return union_all(
        find_heavy_hitters(
            read(spark, source, table), F.col("company_id"), share
        ).select(
            F.lit(table).alias("table_name"),
            F.col("value").alias("company_id"),
            "estimated_rows",
            "total_rows",
        )
        for table in LARGE_TABLES
    )
