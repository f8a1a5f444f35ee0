"""Erase churned customers' data from stored copies of the source tables."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.defaults import RUN_DATE
from lodgemart.entities.flow import get_organization_companies
from lodgemart.functions.dates import start_of_day
from lodgemart.functions.json import first_entry, scalar
from lodgemart.operators.joins import lookup_join
from lodgemart.operators.rows import union_all
from lodgemart.sinks.scratch import materialize, resolve_target_folder
from lodgemart.sinks.table import Table
from lodgemart.sources import Source, read

log = logging.getLogger(__name__)

# The erasure key for each table. Each table comes before the one that maps it to companies,
# so the mappings are still available when an interrupted run is retried.
ERASURE_KEYS = {
    "attendances": "attendance_id",
    "attendance_conversations": "company_id",
    "wallets": "id_account",
    "credit_accounts": "id_account",
    "flow_events": "id_organization",
    "organizations": "id_organization",
    "reservations": "company_id",
    "daily_indicators": "company_id",
    "companies": "company_id",
}


def departed_company_erasure(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_date: date = RUN_DATE,
    retention_days: int = 90,
) -> DataFrame:
    """Erase the companies whose contracts all churned before the retention period began.

    Operates on table copies in the target, creating any that are missing. Chats and organizations
    shared with a retained company are kept. Returns source, erased and kept row counts per table.

    Superseded files written by this run are deleted immediately. Files from earlier runs still
    contain the erased rows; they are logged as a warning and left for the retention job to delete.
    """
    target = resolve_target_folder(spark, target)
    tables = {name: Table(spark, f"{target}/{name}") for name in ERASURE_KEYS}
    for name, table in tables.items():
        if not table.exists():
            table.replace(read(spark, source, name))

    churned = _get_churned_companies(
        read(spark, source, "contracts"), run_date - timedelta(retention_days)
    )
    keys = _get_keys_to_erase(materialize(churned), tables)
    for name, key in ERASURE_KEYS.items():
        _erase_rows(tables[name], keys[key])

    return union_all(
        read(spark, source, name)
        .select(F.lit(True).alias("original"))
        .union(table.read().select(F.lit(False)))
        .select(
            F.lit(name).alias("table_name"),
            F.count_if("original").alias("rows_before"),
            (F.count_if("original") - F.count_if(~F.col("original"))).alias(
                "rows_erased"
            ),
            F.count_if(~F.col("original")).alias("rows_kept"),
        )
        for name, table in tables.items()
    )


def _get_churned_companies(contracts: DataFrame, cutoff_date: date) -> DataFrame:
    all_churned = F.bool_and(
        F.coalesce(F.col("churned_at") < start_of_day(cutoff_date), F.lit(False))
    )
    by_company = contracts.dropna(subset="company_id").groupBy("company_id")
    return by_company.agg(all_churned.alias("departed")).filter("departed")


def _get_keys_to_erase(
    churned: DataFrame, tables: dict[str, Table]
) -> dict[str, DataFrame]:
    """Map each key column to the values that belong exclusively to churned companies."""
    accounts = tables["credit_accounts"].read()
    company_mappings = {
        "attendance_id": tables["attendance_conversations"].read(),
        "id_account": accounts.withColumn(
            "company_id", scalar(first_entry("external_ids"))
        ),
        "id_organization": get_organization_companies(
            tables["organizations"].read()
        ).dropna(),
    }
    return {"company_id": churned.select("company_id")} | {
        key: materialize(
            lookup_join(
                mapping_df.select(key, "company_id"), churned, ["company_id"], "left"
            )
            .groupBy(key)
            .agg(F.bool_and(F.isnotnull("departed")).alias("abandoned"))
            .filter("abandoned")
            .select(key)
        )
        for key, mapping_df in company_mappings.items()
    }


def _erase_rows(table: Table, keys: DataFrame) -> None:
    with table.pinned():
        df = table.read()
        if not df.join(keys, keys.columns, "semi").isEmpty():
            table.replace(df.join(keys, keys.columns, "anti").select(df.columns))
    table.expire(timedelta(0))
    if stale_locations := table.unused_locations():
        log.warning(
            "Erased rows remain in these folders of earlier runs: %s", stale_locations
        )
