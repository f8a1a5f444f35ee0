"""Estimate the effect of product adoption on churn, adjusting for confounders."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.defaults import CHURN_CUTOFF
from lodgemart.entities.contracts import CHURN_WINDOW, get_customers_at_cutoff
from lodgemart.entities.reservations import recorded_by, aggregate_sales
from lodgemart.entities.usage import (
    get_activation_dates,
    counter,
    filter_daily_usage,
    usage,
)
from lodgemart.functions.aggregates import sum_if, sum_if_or_zero
from lodgemart.functions.dates import start_of_day, within_days
from lodgemart.models.fitting import fit_logistic_regression, log_scale
from lodgemart.operators.joins import lookup_join
from lodgemart.sinks.scratch import materialize
from lodgemart.sources import Source, read

CHANNEL_PRODUCTS = ("whatsapp", "voice")
PRODUCTS = (*CHANNEL_PRODUCTS, "flow")
L2_PENALTY = 1


def product_effect_on_churn(
    spark: SparkSession, source: Source, cutoff: date = CHURN_CUTOFF
) -> DataFrame:
    """Estimate how having WhatsApp, voice or Flow at the cutoff affects churn probability.

    Large, established companies buy more and churn less, so ``raw_difference`` overstates a
    product's benefit. ``effect`` compares users and non-users after balancing usage on other
    channels, sales, tenure and other products (overlap weights; Li, Morgan and Zaslavsky, 2018).
    It is causal only without unmeasured confounding, and is null if either group is empty.
    """
    customers = materialize(_get_active_customers(spark, source, cutoff))
    treatment_flags = {product: F.col(product).alias("has_it") for product in PRODUCTS}
    treatment_structs = (
        F.struct(F.lit(product).alias("product"), flag)
        for product, flag in treatment_flags.items()
    )
    observations = customers.select("*", F.inline(F.array(*treatment_structs)))
    propensity = fit_logistic_regression(
        observations,
        "has_it",
        _build_covariates(),
        L2_PENALTY,
        per=("product", PRODUCTS),
    )
    # A company's overlap weight is its probability of being in the opposite treatment group.
    return _compare_treatment_groups(
        observations.withColumn(
            "weight", F.abs(F.col("has_it").cast("int") - propensity)
        )
    )


def _get_active_customers(
    spark: SparkSession, source: Source, cutoff: date
) -> DataFrame:
    """Return a point-in-time snapshot of customers active shortly before the cutoff."""
    start_date = cutoff - CHURN_WINDOW
    end_date = cutoff - timedelta(days=1)
    contracts = read(spark, source, "contracts")
    daily_usage = filter_daily_usage(
        read(spark, source, "daily_indicators"), last=end_date
    )
    other_usage = usage() - sum(
        F.zeroifnull(counter(name)) for name in CHANNEL_PRODUCTS
    )
    activity = daily_usage.groupBy("company_id").agg(
        F.date_diff(F.lit(cutoff), F.min("grouped_date")).alias("tenure"),
        sum_if(F.col("grouped_date") >= start_date, other_usage).alias("other_usage"),
    )
    booked_in_window = within_days(
        "reservation_date", start_date, end_date
    ) & recorded_by(end_date)
    sales = aggregate_sales(
        read(spark, source, "reservations").filter(booked_in_window), "company_id"
    )
    approved_contracts = read(spark, source, "flow_contracts").filter(
        F.col("approved_at") < start_of_day(cutoff)
    )
    company_contracts = contracts.select("company_id", "flow_contract_id")
    flow_subscribers = (
        lookup_join(company_contracts, approved_contracts, ["flow_contract_id"])
        .groupBy("company_id")
        .agg(F.min("approved_at").alias("flow"))
    )
    return (
        get_customers_at_cutoff(contracts, cutoff)
        .join(activity.dropna(subset="other_usage"), "company_id")
        .join(get_activation_dates(daily_usage, CHANNEL_PRODUCTS), "company_id")
        .join(sales, "company_id", "left")
        .join(flow_subscribers, "company_id", "left")
        .withColumns({product: F.col(product).isNotNull() for product in PRODUCTS})
    )


def _build_covariates() -> list[Column]:
    numeric_features = [log_scale(name) for name in ("other_usage", "sales", "tenure")]
    other_products = [F.col(name) & (F.col("product") != name) for name in PRODUCTS]
    return numeric_features + other_products


def _compare_treatment_groups(observations: DataFrame) -> DataFrame:
    is_treated = F.col("has_it")
    churned = F.col("churned")
    weight = F.col("weight")
    weighted_rate = F.try_divide(sum_if_or_zero(churned, weight), F.sum(weight))
    sum_of_squares = sum_if_or_zero(churned, weight**2) * (1 - weighted_rate) ** 2
    sum_of_squares += sum_if_or_zero(~churned, weight**2) * weighted_rate**2
    group_stats = observations.groupBy("product", "has_it").agg(
        F.count("*").alias("companies"),
        F.avg(churned.cast("int")).alias("raw_rate"),
        weighted_rate.alias("rate"),
        F.try_divide(sum_of_squares, F.sum(weight) ** 2).alias("variance"),
    )

    def treatment_difference(metric: str) -> Column:
        return sum_if(is_treated, metric) - sum_if(~is_treated, metric)

    return group_stats.groupBy("product").agg(
        sum_if_or_zero(is_treated, "companies").alias("users"),
        sum_if_or_zero(~is_treated, "companies").alias("non_users"),
        sum_if(is_treated, "raw_rate").alias("user_churn_rate"),
        sum_if(~is_treated, "raw_rate").alias("non_user_churn_rate"),
        treatment_difference("raw_rate").alias("raw_difference"),
        treatment_difference("rate").alias("effect"),
        F.sqrt(sum_if(is_treated, "variance") + sum_if(~is_treated, "variance")).alias(
            "standard_error"
        ),
    )
