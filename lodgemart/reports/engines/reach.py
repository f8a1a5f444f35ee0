"""Company counts and top companies by revenue for each booking engine."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.entities.companies import is_main_account
from lodgemart.entities.reservations import is_tracked, aggregate_monthly_sales
from lodgemart.functions.aggregates import distinct_sketch
from lodgemart.functions.dates import month_of
from lodgemart.sources import Source, read


def top_companies_per_engine(
    spark: SparkSession, source: Source, top_n: int = 5
) -> DataFrame:
    """Return the top companies by revenue for each booking engine and month.

    Spark applies the limit in every task before the shuffle, so no task sorts all of an
    engine's rows.
    """
    revenue_window = Window.partitionBy("booking_engine", "month").orderBy(
        F.desc("revenue"), F.desc("sales"), "company_id"
    )
    return (
        aggregate_monthly_sales(read(spark, source, "reservations"), "booking_engine")
        .withColumn("position", F.row_number().over(revenue_window))
        .filter(F.col("position") <= top_n)
        .select("booking_engine", "month", "position", "company_id", "sales", "revenue")
    )


def approx_engine_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct tracked companies and pixel events per engine and ``created_at`` month.

    Rows with a null ``month`` roll up all months by merging the monthly HyperLogLog sketches.
    """
    sketch_columns = {"companies": "company_id", "pixel_events": "id_pixel_event"}
    monthly_sketches = (
        read(spark, source, "reservations")
        .filter(is_tracked() & is_main_account() & F.col("created_at").isNotNull())
        .groupBy("booking_engine", month_of("created_at").alias("month"))
        .agg(
            F.count("*").alias("reservations"),
            *(
                distinct_sketch(column).alias(name)
                for name, column in sketch_columns.items()
            ),
        )
    )
    grouping_sets = [["booking_engine", "month"], ["booking_engine"]]
    return monthly_sketches.groupingSets(grouping_sets, "booking_engine", "month").agg(
        F.sum("reservations").alias("reservations"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in sketch_columns
        ),
    )
