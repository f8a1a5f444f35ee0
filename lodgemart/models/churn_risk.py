"""Churn risk prediction per company."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.defaults import CHURN_CUTOFF
from lodgemart.entities.contracts import (
    CHURN_WINDOW,
    CHURN_WINDOW_DAYS,
    get_first_churn_dates,
)
from lodgemart.entities.usage import channel_bitmask, counter, filter_daily_usage, usage
from lodgemart.functions.aggregates import total, sum_if_or_zero
from lodgemart.models.fitting import fit_logistic_regression, log_report, log_scale
from lodgemart.sinks.scratch import materialize
from lodgemart.sources import Source, read

L2_PENALTY = 10


def churn_risk_model(
    spark: SparkSession,
    source: Source,
    cutoff: date = CHURN_CUTOFF,
    training_cutoffs: int = 3,
) -> DataFrame:
    """Predict each active company's ``risk`` of churning within 90 days of the cutoff.

    A logistic regression is trained on usage level, usage trend and channel count at earlier
    cutoffs. The returned ``churned`` column is the observed outcome, used only for evaluation.
    ``training_cutoffs`` limits the training set to that many earlier cutoffs, 90 days apart.
    """
    first_day = cutoff - (training_cutoffs + 1) * CHURN_WINDOW
    daily_usage = filter_daily_usage(read(spark, source, "daily_indicators"), first_day)
    examples = materialize(
        _build_examples(daily_usage, read(spark, source, "contracts"), cutoff)
    )
    is_current = F.col("cutoff") == cutoff
    risk = fit_logistic_regression(
        examples.filter(~is_current), "churned", _build_features(), L2_PENALTY
    )
    scored = examples.filter(is_current).withColumn("risk", risk)
    rankings = {"model": F.col("risk"), "lowest_usage": -log_scale("last_month")}
    log_report("Churn risk", compute_roc_auc(scored, "churned", rankings))
    return scored.select("company_id", "churned", "risk")


def compute_roc_auc(
    df: DataFrame, label: str, rankings: dict[str, Column]
) -> DataFrame:
    """Compute the ROC AUC of each ``ranking``. The AUC is null unless both classes are present.

    Scores are rounded to four decimals to bound the number of distinct values to sort.
    """
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy("ranking").orderBy("score")
    )
    concordant_pairs = F.sum(F.col("positives") * F.col("beaten"))
    return (
        df.select(
            label, *(F.round(score, 4).alias(name) for name, score in rankings.items())
        )
        .unpivot(label, list(rankings), "ranking", "score")
        .groupBy("ranking", "score")
        .agg(
            F.count_if(label).alias("positives"),
            F.count_if(~F.col(label)).alias("negatives"),
        )
        .withColumn("beaten", cumulative_negatives - F.col("negatives") / 2)
        .groupBy("ranking")
        .agg(
            F.try_divide(
                concordant_pairs, F.sum("positives") * F.sum("negatives")
            ).alias("auc")
        )
    )


def _build_examples(
    daily_usage: DataFrame, contracts: DataFrame, cutoff: date
) -> DataFrame:
    """Return prior usage and the churn label for each company active at each ``cutoff``."""
    last_day = cutoff - timedelta(days=1)
    days_back = F.date_diff(F.lit(last_day), "grouped_date")
    lag_days = days_back % CHURN_WINDOW_DAYS
    days_to_churn = F.date_diff("churn_day", "cutoff")
    return (
        filter_daily_usage(daily_usage, last=last_day)
        .withColumn("usage", usage())
        .groupBy(
            "company_id",
            F.date_sub(F.lit(cutoff), days_back - lag_days).alias("cutoff"),
        )
        .agg(
            sum_if_or_zero(lag_days < 7, "usage").alias("last_week"),
            sum_if_or_zero(lag_days < 30, "usage").alias("last_month"),
            sum_if_or_zero(lag_days >= 30, "usage").alias("earlier"),
            total(counter("human")).alias("served"),
            F.bit_count(F.bit_or(channel_bitmask())).alias("channels"),
        )
        .join(get_first_churn_dates(contracts), "company_id")
        .filter(days_to_churn.isNull() | (days_to_churn >= 0))
        .withColumn(
            "churned", F.coalesce(days_to_churn < CHURN_WINDOW_DAYS, F.lit(False))
        )
        .drop("churn_day")
    )


def _build_features() -> list[Column]:
    return [
        log_scale("last_week"),
        log_scale("last_month"),
        log_scale("last_month") - log_scale("earlier"),
        log_scale("served"),
        F.col("channels"),
    ]
