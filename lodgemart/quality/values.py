"""Validate source price, JSON and boolean columns for values the marts would treat as null."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.entities.companies import contract_ref
from lodgemart.functions.aggregates import total
from lodgemart.functions.json import first_entry, parse_json_array, parse_json_object
from lodgemart.functions.numbers import parse_integer, parse_price
from lodgemart.operators.rows import union_all
from lodgemart.sinks.scratch import resolve_target_folder
from lodgemart.sinks.table import Table
from lodgemart.sources import Source, read
from lodgemart.sources.reader import check_schemas


class BadValuesError(ValueError):
    """Raised when strict validation finds invalid source values."""


@dataclass(frozen=True)
class _TableChecks:
    row_id: str
    rules: dict[str, Callable[[Column], Column]]


def _is_price(text: Column) -> Column:
    return parse_price(text).isNotNull()


def _is_flag(text: Column) -> Column:
    return text.isin("true", "false")


def _is_object(text: Column) -> Column:
    return parse_json_object(text).isNotNull()


def _is_array(text: Column) -> Column:
    return parse_json_array(text).isNotNull()


def _is_array_or_object(text: Column) -> Column:
    return _is_array(text) | _is_object(text)


def _is_contract_list(text: Column) -> Column:
    ref_or_default = F.coalesce(contract_ref(first_entry(text)), F.lit("0"))
    return _is_array_or_object(text) & parse_integer(ref_or_default).isNotNull()


_TABLE_CHECKS = {
    "reservations": _TableChecks(
        "reservation_id", {"total_price": _is_price, "total_price_brl": _is_price}
    ),
    "companies": _TableChecks(
        "company_id", {"json": _is_object, "company_contracts": _is_contract_list}
    ),
    "organizations": _TableChecks(
        "id_organization", {"name_i18n": _is_object, "ids_external_partner": _is_array}
    ),
    "credit_accounts": _TableChecks(
        "id_account", {"external_ids": _is_array_or_object}
    ),
    "contracts": _TableChecks(
        "id", {"approved": _is_flag, "churn": _is_flag, "has_flow": _is_flag}
    ),
    "flow_contracts": _TableChecks("flow_contract_id", {"churned": _is_flag}),
}


def source_value_validation(
    spark: SparkSession, source: Source, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Count null and invalid values in each source price, JSON and boolean column.

    Invalid values are quarantined in ``bad_values`` with their table, column and row id. Raises
    ``SchemaMismatchError`` if a source does not match its declared schema. With ``strict``, any
    invalid value raises ``BadValuesError``, which prevents a refresh from publishing.
    """
    check_schemas(spark, source, list(_TABLE_CHECKS))
    tables = {name: read(spark, source, name) for name in _TABLE_CHECKS}

    quarantine = Table(spark, f"{resolve_target_folder(spark, target)}/bad_values")
    quarantine.replace(
        union_all(_find_bad_values(name, df) for name, df in tables.items())
    )
    bad_values = quarantine.read()
    if strict and not bad_values.isEmpty():
        raise BadValuesError(
            f"{bad_values.count()} bad source values are listed in {quarantine.path}"
        )

    counts = [_count_rows_per_column(name, df) for name, df in tables.items()]
    counts.append(
        bad_values.select("table_name", "column_name", F.lit(1).alias("bad_rows"))
    )
    return (
        union_all(counts)
        .groupBy("table_name", "column_name")
        .agg(
            *(
                total(name).alias(name)
                for name in ("total_rows", "null_rows", "bad_rows")
            )
        )
    )


def _find_bad_values(table_name: str, df: DataFrame) -> DataFrame:
    checks = _TABLE_CHECKS[table_name]
    check_results = (
        F.struct(
            F.lit(column).alias("column_name"),
            F.when(~is_valid(F.col(column)), F.col(column)).alias("value"),
        )
        for column, is_valid in checks.rules.items()
    )
    return df.select(
        F.lit(table_name).alias("table_name"),
        F.col(checks.row_id).cast("string").alias("row_id"),
        F.inline(F.array(*check_results)),
    ).filter(F.col("value").isNotNull())


def _count_rows_per_column(table_name: str, df: DataFrame) -> DataFrame:
    column_counts = (
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.count("*").alias("total_rows"),
            (F.count("*") - F.count(column)).alias("null_rows"),
        )
        for column in _TABLE_CHECKS[table_name].rules
    )
    return df.agg(F.array(*column_counts).alias("columns")).select(F.inline("columns"))
