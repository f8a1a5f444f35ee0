"""Conversation-to-sale conversion rates, benchmarked against companies in the same country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.entities.contracts import get_latest_country_ids
from lodgemart.entities.reservations import aggregate_monthly_sales
from lodgemart.entities.usage import filter_daily_usage, usage
from lodgemart.functions.aggregates import min_if
from lodgemart.functions.dates import month_of
from lodgemart.operators.joins import lookup_join
from lodgemart.operators.running import with_running_aggregates
from lodgemart.sinks.scratch import materialize
from lodgemart.sources import Source, read


def conversion_benchmark(
    spark: SparkSession, source: Source, min_conversations: int = 7
) -> DataFrame:
    """Benchmark each company's monthly sales per conversation against peers in its country.

    ``peers`` counts the companies in that month and country that meet ``min_conversations``,
    including the company itself. Companies with a null country form their own peer group.
    ``percentile`` is the share of peers with a strictly lower conversion rate. The median is exact,
    and ranking a large country is distributed across tasks.
    """
    monthly_sales = aggregate_monthly_sales(read(spark, source, "reservations"))
    rates = materialize(
        filter_daily_usage(read(spark, source, "daily_indicators"))
        .groupBy("company_id", month_of("grouped_date").alias("month"))
        .agg(F.sum(usage()).alias("conversations"))
        .filter(F.col("conversations") >= max(min_conversations, 1))
        .join(monthly_sales, ["company_id", "month"], "left")
        .join(
            get_latest_country_ids(read(spark, source, "contracts")),
            "company_id",
            "left",
        )
        .select("company_id", "month", "country_id", "conversations", "sales")
        .fillna({"sales": 0})
        .withColumn("conversion", F.col("sales") / F.col("conversations"))
    )
    # A struct join key makes the joins below null-safe on country.
    market_rates = rates.withColumn("market", F.struct("month", "country_id"))
    rate_counts = market_rates.groupBy("market", "conversion").count()
    ranked = materialize(
        with_running_aggregates(
            rate_counts, ["market"], ["conversion"], rank=(F.sum, "count")
        )
    )

    rank = F.col("rank")
    peer_count = F.col("rank_overall")
    middle_sum = min_if(2 * rank >= peer_count, "conversion") + min_if(
        2 * rank > peer_count, "conversion"
    )
    medians = ranked.groupBy("market").agg((middle_sum / 2).alias("peer_median"))
    peer_stats = lookup_join(ranked, medians, ["market"])
    return lookup_join(market_rates, peer_stats, ["market", "conversion"]).select(
        *rates.columns,
        peer_count.alias("peers"),
        "peer_median",
        ((rank - F.col("count")) / peer_count).alias("percentile"),
    )
