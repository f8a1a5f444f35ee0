"""Load reservations with numeric prices so downstream consumers do not have to parse strings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.entities.companies import get_company_ids
from lodgemart.entities.reservations import PRICE_COLUMNS, with_numeric_prices
from lodgemart.functions.dates import month_of
from lodgemart.functions.numbers import parse_price
from lodgemart.operators.joins import adaptive_join
from lodgemart.sinks.layouts import partition_by_month
from lodgemart.sinks.publish import publish
from lodgemart.sinks.scratch import materialize, resolve_target_folder
from lodgemart.sinks.table import Table, replace_together
from lodgemart.sources import Source, read

# Temporary columns that hold the parsed prices during validation.
_NUMERIC_PRICE_COLUMNS = {price: f"{price}_number" for price in PRICE_COLUMNS}


def reservations_typed_load(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load valid reservations into ``typed_reservations``, partitioned by booking month.

    Invalid rows go unchanged to ``rejected_reservations`` with a ``reason``: ``unknown_company``,
    ``no_date`` or ``bad_price``. Both tables are overwritten. Returns the ``outcome`` of every row.
    """
    target = resolve_target_folder(spark, target)
    typed = Table(
        spark, f"{target}/typed_reservations", partition_by_month("reservation_date")
    )
    rejected = Table(spark, f"{target}/rejected_reservations")

    reservations = read(spark, source, "reservations")
    validated = materialize(
        _validate_reservations(reservations, read(spark, source, "companies"))
    )
    is_valid = F.col("reason").isNull()
    parsed_prices = {
        price: F.col(parsed) for price, parsed in _NUMERIC_PRICE_COLUMNS.items()
    }
    replace_together(
        {
            typed: validated.filter(is_valid)
            .withColumns(parsed_prices)
            .select(reservations.columns),
            rejected: validated.filter(~is_valid).select(
                *reservations.columns, "reason"
            ),
        }
    )

    loaded = _select_outcomes(typed.read(), F.lit("loaded"))
    return loaded.unionByName(
        _select_outcomes(with_numeric_prices(rejected.read()), F.col("reason"))
    )


def reservation_prices(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish both prices of every reservation as numbers, rounded to two decimals."""
    prices = with_numeric_prices(read(spark, source, "reservations"))
    table = Table(spark, f"{resolve_target_folder(spark, target)}/reservation_prices")
    publish(prices.select("reservation_id", "company_id", *PRICE_COLUMNS), table)
    return table.read()


def _validate_reservations(reservations: DataFrame, companies: DataFrame) -> DataFrame:
    """Add the parsed prices and a rejection ``reason`` (null for valid rows) in a single pass."""
    known_companies = get_company_ids(companies).withColumn("known", F.lit(True))
    parse_failures = (
        F.isnotnull(price) & F.isnull(parsed)
        for price, parsed in _NUMERIC_PRICE_COLUMNS.items()
    )
    reason = (
        F.when(F.col("known").isNull(), "unknown_company")
        .when(F.col("reservation_date").isNull(), "no_date")
        .when(F.greatest(*parse_failures), "bad_price")
    )
    return (
        adaptive_join(reservations, known_companies, "company_id", "left")
        .withColumns(
            {
                parsed: parse_price(price)
                for price, parsed in _NUMERIC_PRICE_COLUMNS.items()
            }
        )
        .withColumn("reason", reason)
    )


def _select_outcomes(df: DataFrame, outcome: Column) -> DataFrame:
    return df.select(
        "reservation_id",
        "company_id",
        month_of("reservation_date").alias("month"),
        F.col("total_price_brl").alias("price_brl"),
        outcome.alias("outcome"),
    )
