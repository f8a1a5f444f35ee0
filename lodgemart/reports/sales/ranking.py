"""Revenue ranking and concentration across companies."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.defaults import RUN_DATE
from lodgemart.entities.companies import get_company_ids
from lodgemart.entities.reservations import (
    booked_since_days_ago,
    aggregate_monthly_sales,
    aggregate_sales,
)
from lodgemart.functions.aggregates import sum_if
from lodgemart.functions.numbers import ceil_div, round_cents
from lodgemart.operators.running import ROW_COUNT, with_running_aggregates
from lodgemart.sources import Source, read


def sales_leaderboard(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Rank all companies by revenue in the last 30 days, with the cumulative revenue share.

    Uses the same sort order as ``sales_by_company``, but deduplicates companies.
    """
    recent_reservations = read(spark, source, "reservations").filter(
        booked_since_days_ago(run_date, 30)
    )
    totals = (
        get_company_ids(read(spark, source, "companies"))
        .join(aggregate_sales(recent_reservations, "company_id"), "company_id", "left")
        .select(
            "company_id",
            F.zeroifnull("sales").alias("sales_30d"),
            round_cents(F.zeroifnull("revenue")).alias("revenue_30d"),
        )
    )
    order_by = [F.desc("revenue_30d"), F.desc("sales_30d"), "company_id"]
    # Sum whole cents to avoid floating-point error, so offsetting revenues total exactly 0.
    cents_agg = (F.sum, F.rint(F.col("revenue_30d") * 100))
    return with_running_aggregates(
        totals, [], order_by, position=ROW_COUNT, cents=cents_agg
    ).select(
        "company_id",
        "position",
        "sales_30d",
        "revenue_30d",
        F.try_divide("cents", "cents_overall").alias("cumulative_share"),
    )


def revenue_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Measure monthly revenue concentration across companies.

    Returns the median revenue, top-decile share and Gini coefficient among companies with
    positive revenue. All three are derived from each company's rank within the month.
    """
    revenue = F.col("revenue")
    rank = F.col("rank")
    company_count = F.col("rank_overall")
    positive_revenue = (
        aggregate_monthly_sales(read(spark, source, "reservations"))
        .filter(revenue > 0)
        .drop("sales")
    )
    # The number of companies ranked below this one minus the number ranked above it.
    centered_rank = 2 * rank - company_count - 1
    is_top_decile = rank > company_count - ceil_div(company_count, 10)
    return (
        with_running_aggregates(
            positive_revenue, ["month"], ["revenue", "company_id"], rank=ROW_COUNT
        )
        .groupBy("month")
        .agg(
            F.count("*").alias("companies"),
            F.sum(revenue).alias("revenue"),
            F.avg(F.when(F.abs(centered_rank) <= 1, revenue)).alias("median_revenue"),
            (sum_if(is_top_decile, revenue) / F.sum(revenue)).alias("top_decile_share"),
            (F.avg(centered_rank * revenue) / F.sum(revenue)).alias("gini"),
        )
    )
