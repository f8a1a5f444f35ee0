"""Check the jobs' query plans with automatic broadcast joins disabled, as for large tables."""

import inspect
import re

import pytest

from lodgemart.defaults import RUN_DATE
from lodgemart.jobs import JOBS
from lodgemart.plans.refresh import MARTS
from lodgemart.reports.engines import top_companies_per_engine
from tests.support.messy import generate_messy_tables
from tests.support.scans import counting_scans
from tests.support.session import get_query_plan

pytestmark = pytest.mark.usefixtures("no_broadcast")

REPORTS = [
    job for job in JOBS.values() if "target" not in inspect.signature(job).parameters
]
MARTS_BY_NAME = {mart.name: mart for mart in MARTS}
LARGE_TABLES = [
    "reservations",
    "daily_indicators",
    "flow_events",
    "attendances",
    "attendance_conversations",
]

# Joins without an equi-join key, and row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
# A window spec that starts with its ordering or frame has no partition columns.
GLOBAL_WINDOW_PATTERN = r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)"


def assert_distributed(plan):
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert not re.search(GLOBAL_WINDOW_PATTERN, plan)


def get_table_scans(plan, table):
    """Return the pushed filters and column names for each scan of a table."""
    scans = [node for node in plan.split("\n\n") if f"/{table}.parquet" in node]
    return [
        (
            "".join(re.findall(r"PushedFilters: (.*)", scan)),
            re.findall(r"(\w+):\w", scan.partition("ReadSchema: ")[2]),
        )
        for scan in scans
    ]


@pytest.mark.parametrize("name", MARTS_BY_NAME)
def test_mart_plan_is_distributed_and_scans_large_tables_at_most_once(
    spark, messy_source, name
):
    plan = get_query_plan(MARTS_BY_NAME[name].build(spark, messy_source, RUN_DATE))
    assert_distributed(plan)
    for table in LARGE_TABLES:
        assert len(get_table_scans(plan, table)) <= 1


@pytest.mark.parametrize(
    "name",
    [
        "booking_engine_coverage",
        "duplicate_reservation_suspects",
        "pixel_outages",
        "pre_churn_channel_profile",
        "price_outliers",
        "product_first_activation",
        "reservations_typed_load",
        "sales_by_company",
    ],
)
def test_job_reads_large_tables_at_most_once_across_all_stages(
    spark, messy_source, tmp_path, name
):
    with counting_scans(spark, tmp_path) as scans:
        JOBS[name](spark, messy_source).collect()
    row_counts = {
        table: len(rows) for table, rows in generate_messy_tables(seed=1).items()
    }
    passes = {
        table: scans.below(f"/{table}.parquet") / row_counts[table]
        for table in LARGE_TABLES
    }
    assert max(passes.values()) == 1, passes


@pytest.mark.parametrize("job", REPORTS)
def test_report_plan_is_distributed(spark, empty_source, job):
    assert_distributed(get_query_plan(job(spark, empty_source)))


def test_assert_distributed_rejects_unpartitioned_window(spark):
    with pytest.raises(AssertionError):
        assert_distributed(
            get_query_plan(spark.range(9).selectExpr("rank() OVER (ORDER BY id)"))
        )


def test_three_month_mart_pushes_down_date_filter_and_prunes_columns(
    spark, messy_source
):
    plan = get_query_plan(
        MARTS_BY_NAME["reservations_last_3_months"].build(spark, messy_source, RUN_DATE)
    )
    ((filters, columns),) = get_table_scans(plan, "reservations")
    assert "GreaterThanOrEqual(reservation_date,2025-02-28" in filters
    assert columns == ["company_id", "user_id", "reservation_date", "total_price_brl"]


def test_price_is_parsed_once_per_row(spark, messy_source):
    plan = get_query_plan(
        MARTS_BY_NAME["sales_by_company"].build(spark, messy_source, RUN_DATE)
    )
    assert plan.count("try_cast(total_price_brl") == 1


def test_top_n_limit_is_applied_before_shuffle(spark, messy_source):
    plan = get_query_plan(top_companies_per_engine(spark, messy_source))
    assert re.search(r"row_number\(\), 5, Partial", plan)
