from inspect import signature

import pytest

from lodgemart.cli import CUTOFFS, main
from lodgemart.jobs import JOBS
from lodgemart.reports.flow import flow_contract_survival
from lodgemart.sinks.table import Table
from lodgemart.sources import SCHEMAS, read
from tests.support.compare import assert_matches_statement, assert_rows
from tests.support.sources import at, booking, day, write_source


def run_cli(job_name, source, target, *options):
    return main([job_name, "--source", source, "--target", str(target), *options])


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_mart_is_published_for_given_run_date(spark, tmp_path):
    reservations = [booking("a", "2023-11-29", "1"), booking("a", "2023-11-28", "2")]
    source = write_source(tmp_path / "source", reservations=reservations)
    assert (
        run_cli(
            "reservations_last_3_months", source, tmp_path, "--run-date", "2024-02-29"
        )
        == 0
    )
    published_df = Table(spark, tmp_path / "reservations_last_3_months").read()
    assert_rows(published_df, [("a", 1, None, 1.0, 1.0)])


def test_report_reads_from_catalog_and_stores_unrounded_values(
    spark, messy_source, tmp_path
):
    spark.sql("CREATE DATABASE extracts")
    flow_contracts_df = read(spark, messy_source, "flow_contracts")
    flow_contracts_df.write.format("orc").saveAsTable("extracts.flow_contracts")
    run_cli(
        "flow_contract_survival",
        "catalog:extracts",
        tmp_path,
        "--run-date",
        "2025-05-31",
    )
    stored_df = Table(spark, tmp_path / "flow_contract_survival").read()
    assert_matches_statement(stored_df, flow_contract_survival, messy_source)


def test_load_processes_only_given_periods(spark, tmp_path):
    created_dates = ["2025-01-01", "2025-01-02", "2025-01-03"]
    reservations = [
        booking("a", "2025-01-01", "1", created_at=at(created_date))
        for created_date in created_dates
    ]
    source = write_source(tmp_path / "source", reservations=reservations)
    periods = ["..2025-01-02", "2025-01-02..2025-01-03"]
    run_cli("daily_sales_late_refresh", source, tmp_path, "--periods", *periods)
    stored_df = Table(spark, tmp_path / "daily_sales").read()
    assert_rows(stored_df.select("sales", "load_number"), [(2, 2)])


def test_strict_refresh_exits_with_status_1_on_invalid_source(
    spark, messy_source, tmp_path, caplog
):
    assert run_cli("refresh_all_marts", messy_source, tmp_path, "--strict") == 1
    assert "bad source values" in caplog.text


def test_catalog_names_can_be_overridden_per_source_and_mart(
    spark, messy_source, tmp_path
):
    for database in ("north", "south"):
        spark.sql(f"CREATE DATABASE {database}")
    for table in SCHEMAS:
        spark.sql(
            f"CREATE VIEW north.{table} AS SELECT * FROM parquet.`{messy_source}/{table}.parquet`"
        )
    spark.sql(
        "CREATE VIEW south.plans AS SELECT * FROM north.code_lists WHERE kind = 'plan'"
    )
    spark.sql(
        "CREATE VIEW south.codes AS SELECT * FROM north.code_lists WHERE kind <> 'plan'"
    )
    spark.sql(
        "CREATE VIEW south.hotels AS SELECT * FROM north.companies WHERE company_id = '007'"
    )
    table_args = [
        "--tables",
        "companies=south.hotels",
        "code_lists=south.plans,south.codes",
    ]
    view_args = ["--database", "north", "--views", "sales_by_company=south.sales"]
    assert (
        run_cli("refresh_all_marts", "catalog:north", tmp_path, *table_args, *view_args)
        == 0
    )
    assert_rows(spark.table("south.sales").select("company_id"), [("007",)])
    published_df = spark.table("north.live_flow_contracts")
    assert_matches_statement(published_df, JOBS["live_flow_contracts"], messy_source)


def test_model_cutoff_is_derived_from_run_date(spark, tmp_path):
    reservations = [booking("a", "2030-01-01", "1", created_at=at("2030-01-01"))]
    source = write_source(tmp_path / "source", reservations=reservations)
    run_cli("reservation_forecast", source, tmp_path, "--run-date", "2030-01-10")
    forecast_df = Table(spark, tmp_path / "reservation_forecast").read()
    assert min(row.week_start for row in forecast_df.collect()) == day("2030-01-07")


def test_every_job_with_cutoff_parameter_has_cutoff_rule():
    jobs_with_cutoff = {
        name for name, job in JOBS.items() if "cutoff" in signature(job).parameters
    }
    assert jobs_with_cutoff == CUTOFFS.keys()
