"""Sales and price breakdowns by country, month, booking engine and origin."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.entities.contracts import get_company_countries
from lodgemart.entities.reservations import origin, with_price, aggregate_sales
from lodgemart.functions.dates import month_of
from lodgemart.sources import Source, read

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def revenue_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales by country, month and origin (human or bot), including all subtotals.

    ``level`` is the grouping id, a bitmask of rolled-up dimensions (country=4, month=2, origin=1).
    It distinguishes subtotals from sales with a null country or date.
    """
    company_sales = aggregate_sales(
        read(spark, source, "reservations"),
        "company_id",
        month_of("reservation_date").alias("month"),
        origin().alias("origin"),
    )
    countries = get_company_countries(
        read(spark, source, "contracts"), read(spark, source, "code_lists")
    )
    return (
        company_sales.join(
            countries.withColumnRenamed("country_name", "country"), "company_id", "left"
        )
        .cube("country", "month", "origin")
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.sum("sales").alias("sales"),
            F.sum("revenue").alias("revenue"),
            F.count_distinct("company_id").alias("companies"),
        )
        .select("level", "country", "month", "origin", "sales", "revenue", "companies")
    )


def approx_price_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of BRL prices per engine and origin.

    All parseable prices are included, even those above the price limit for sales.
    """
    quantiles = F.percentile_approx(
        "price", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_price(read(spark, source, "reservations"))
        .filter(F.col("price").isNotNull())
        .groupBy("booking_engine", origin().alias("origin"))
        .agg(
            F.count("*").alias("prices"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
