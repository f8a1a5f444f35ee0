from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import replace

import pytest

from lodgemart.defaults import RUN_DATE
from lodgemart.jobs import JOBS
from lodgemart.marts.mart import Mart
from lodgemart.plans import refresh_all_marts
from lodgemart.plans.refresh import MARTS, RefreshError, get_publication_status, refresh
from lodgemart.quality.values import BadValuesError, source_value_validation
from lodgemart.sinks.table import Table
from lodgemart.sources import SCHEMAS, read
from lodgemart.sources.reader import SchemaMismatchError
from tests.support.compare import assert_matches_statement, assert_rows
from tests.support.session import with_failing_row
from tests.support.sources import booking, write_source


def test_refresh_overwrites_every_mart(spark, sample_source, messy_source, tmp_path):
    refresh_all_marts(spark, sample_source, tmp_path)
    report = refresh_all_marts(spark, messy_source, tmp_path)
    tables = {mart.name: mart.table(spark, tmp_path).read() for mart in MARTS}
    assert_rows(
        report,
        [(n, name, tables[name].count()) for n, name in enumerate(tables, start=1)],
    )
    for name, df in tables.items():
        assert_matches_statement(df, JOBS[name], messy_source)


def test_sql_view_reflects_each_refresh(spark, empty_source, messy_source, tmp_path):
    spark.sql("CREATE DATABASE published")
    for source in (empty_source, messy_source):
        refresh(spark, source, tmp_path, RUN_DATE, MARTS[:1], database="published")
        df = spark.sql("SELECT * FROM published.contact_directory")
        assert_matches_statement(df, JOBS["contact_directory"], source)


def test_publishing_single_mart_updates_view_and_cleans_up_old_versions(
    spark, tmp_path
):
    spark.sql("CREATE DATABASE alone")
    name = "reservations_last_3_months"
    for price in "123":
        source = write_source(
            tmp_path / price, reservations=[booking("a", "2025-05-01", price)]
        )
        JOBS[name](spark, source, tmp_path, database="alone")
        assert_rows(
            spark.table(f"alone.{name}").select("total_brl_90_days"), [(float(price),)]
        )
    assert len(Table(spark, tmp_path / name).unused_locations()) == 1


def test_failure_leaves_later_marts_unchanged_and_rerun_completes(
    spark, empty_source, messy_source, tmp_path
):
    def get_row_counts():
        return [mart.table(spark, tmp_path).read().count() for mart in MARTS]

    refresh(spark, empty_source, tmp_path, RUN_DATE)
    failing_mart = replace(
        MARTS[2], build=lambda *args: with_failing_row(MARTS[2].build(*args))
    )
    with pytest.raises(RefreshError, match="planted failure") as exc_info:
        refresh(
            spark,
            messy_source,
            tmp_path,
            RUN_DATE,
            [*MARTS[:2], failing_mart, *MARTS[3:]],
        )

    assert exc_info.value.mart == "booking_engine_coverage"
    assert list(exc_info.value.published) == [
        "contact_directory",
        "reservations_last_3_months",
    ]
    assert get_row_counts() == [*exc_info.value.published.values(), 0, 0, 0, 0, 0, 0]
    assert not any(mart.table(spark, tmp_path).unused_locations() for mart in MARTS[2:])

    counts = list(refresh(spark, messy_source, tmp_path, RUN_DATE).values())
    assert all(counts) and get_row_counts() == counts


class SynchronousPool(ThreadPoolExecutor):
    """Executor that blocks until each submitted write finishes, making tests deterministic."""

    def submit(self, *args):
        future = super().submit(*args)
        wait([future])
        return future


@pytest.mark.parametrize(
    ("broken", "views", "expected"),
    [("c", None, "abcd"), (None, {"c": "no_such_database.c"}, "abcdef")],
)
def test_failure_skips_builds_beyond_lookahead(
    spark, tmp_path, monkeypatch, broken, views, expected
):
    built = []

    def make_mart(name):
        def build(*_):
            built.append(name)
            return (
                with_failing_row(spark.range(1)) if name == broken else spark.range(1)
            )

        return Mart(name, build, order={})

    monkeypatch.setattr("lodgemart.plans.refresh.ThreadPoolExecutor", SynchronousPool)
    marts = [make_mart(name) for name in "abcdefgh"]
    with pytest.raises(RefreshError) as exc_info:
        refresh(spark, {}, tmp_path, RUN_DATE, marts, views=views)

    assert (exc_info.value.mart, exc_info.value.published) == ("c", {"a": 1, "b": 1})
    assert "".join(built) == expected
    later_tables = [mart.table(spark, tmp_path) for mart in marts[3:]]
    assert not any(table.exists() or table.unused_locations() for table in later_tables)


def test_start_at_leaves_earlier_marts_unchanged(
    spark, empty_source, messy_source, tmp_path
):
    counts = refresh(spark, messy_source, tmp_path, RUN_DATE, MARTS[:1])
    report = refresh_all_marts(
        spark, empty_source, tmp_path, start_at="sales_by_company"
    )
    assert [row.row_count for row in report.collect()] == [
        *counts.values(),
        *[None] * 5,
        0,
        0,
    ]
    with pytest.raises(ValueError, match="none of the marts"):
        refresh_all_marts(spark, empty_source, tmp_path, start_at="sales")


def test_missing_source_column_fails_refresh_before_publishing(
    spark, empty_source, tmp_path
):
    source = {table: read(spark, empty_source, table) for table in SCHEMAS}
    source["wallets"] = source["wallets"].drop("status")
    with pytest.raises(SchemaMismatchError, match="wallets.status"):
        refresh_all_marts(spark, source, tmp_path)
    assert not any(
        row.published for row in get_publication_status(spark, tmp_path).collect()
    )


def test_strict_refresh_reports_bad_values_and_publishes_no_marts(spark, tmp_path):
    # Both values are deliberately unparseable.
    source = write_source(
        tmp_path / "source",
        reservations=[booking("a", None, "1.234,56", total_price="5")],
        companies=[{"company_id": "a", "json": '{"cut'}],
    )
    with pytest.raises(BadValuesError, match="2 bad source values"):
        refresh_all_marts(spark, source, tmp_path, strict=True)
    assert_rows(
        Table(spark, tmp_path / "bad_values").read(),
        [
            ("reservations", "1", "total_price_brl", "1.234,56"),
            ("companies", "a", "json", '{"cut'),
        ],
    )
    assert not any(mart.table(spark, tmp_path).exists() for mart in MARTS)


def test_validation_reports_missing_columns_and_type_mismatches(spark, empty_source):
    source = {table: read(spark, empty_source, table) for table in SCHEMAS}
    contracts = source["contracts"]
    source["contracts"] = contracts.drop("cnpj").withColumn(
        "id", contracts.id.cast("string")
    )
    with pytest.raises(SchemaMismatchError) as exc_info:
        source_value_validation(spark, source)
    assert str(exc_info.value).split("; ") == [
        "contracts.id: expected bigint, found string",
        "contracts.cnpj: expected string, found no column",
    ]
