"""The daily refresh: build all marts and replace their tables in a fixed order."""

from collections.abc import Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.defaults import RUN_DATE
from lodgemart.marts import (
    channel_activation,
    company_sales,
    contacts,
    engine_coverage,
    flow_contracts,
    pre_churn,
    product_activation,
    recent_reservations,
)
from lodgemart.marts.mart import Mart, release
from lodgemart.operators.rows import union_all
from lodgemart.quality.values import source_value_validation
from lodgemart.sinks.publish import StagedResult
from lodgemart.sinks.scratch import resolve_target_folder
from lodgemart.sources import SCHEMAS, Source, catalog_source
from lodgemart.sources.reader import check_schemas

MARTS = (
    contacts.MART,
    recent_reservations.MART,
    engine_coverage.MART,
    channel_activation.MART,
    flow_contracts.MART,
    product_activation.MART,
    company_sales.MART,
    pre_churn.MART,
)


class RefreshError(RuntimeError):
    """Raised when a mart fails. Earlier marts stay ``published``; later ones are unchanged."""

    def __init__(self, mart: str, published: dict[str, int], cause: Exception):
        super().__init__(f"The refresh stopped at {mart}: {cause}")
        self.mart = mart
        self.published = published


def refresh_all_marts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_date: date = RUN_DATE,
    strict: bool = False,
    database: str | None = None,
    start_at: str | None = None,
    views: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build and publish all eight marts in order, and report the row count of each.

    Nothing is published if a source is missing a column or, with ``strict``, contains a value that
    fails validation. If ``database`` is set, each mart is also registered there as a view of the
    same name. ``views`` overrides the database and view name for individual marts.

    Raises ``RefreshError`` at the first mart that fails. Rerunning needs no cleanup; pass that
    mart as ``start_at`` to resume without rebuilding the earlier ones.
    """
    mart_names = [mart.name for mart in MARTS]
    for name in (start_at, *(views or ())):
        if name not in (None, *mart_names):
            raise ValueError(f"{name} is none of the marts {', '.join(mart_names)}")
    remaining = MARTS[mart_names.index(start_at) :] if start_at else MARTS

    target = resolve_target_folder(spark, target)
    check_schemas(spark, source, list(SCHEMAS), exact_types=False)
    if strict:
        source_value_validation(spark, source, target, strict=True)
    refresh(spark, source, target, run_date, remaining, database=database, views=views)
    return get_publication_status(spark, target).drop("published")


def refresh_named_marts(
    spark: SparkSession,
    tables: Mapping[str, str],
    views: Mapping[str, str],
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Refresh from catalog tables to catalog views, which may all be in different databases.

    ``tables`` maps sources to tables as in ``catalog_source``, and ``views`` maps marts to views.
    Returns each mart's ``target_database`` and the ``row_count`` read through its view.
    """
    if unmapped := [mart.name for mart in MARTS if mart.name not in views]:
        raise ValueError(f"No view is named for {', '.join(unmapped)}")
    refresh_all_marts(
        spark, catalog_source(spark, tables=tables), target, run_date, views=views
    )
    return union_all(
        spark.table(views[mart.name]).select(
            F.lit(position).alias("position"),
            F.lit(mart.name).alias("mart"),
            F.lit(views[mart.name].rpartition(".")[0]).alias("target_database"),
            F.count("*").alias("row_count"),
        )
        for position, mart in enumerate(MARTS, start=1)
    )


def get_publication_status(spark: SparkSession, target: str) -> DataFrame:
    """Return each mart's current ``published`` status and ``row_count`` in the target."""
    status_dfs = []
    for position, mart in enumerate(MARTS, start=1):
        table = mart.table(spark, target)
        keys = [F.lit(position).alias("position"), F.lit(mart.name).alias("mart")]
        status = F.lit(table.exists()).alias("published")
        # A placeholder row keeps an empty or missing mart in the report.
        status_dfs.append(
            spark.range(1, numPartitions=1).select(
                *keys, status, F.lit(0).alias("rows")
            )
        )
        if table.exists():
            status_dfs.append(
                table.read().select(*keys, status, F.lit(1).alias("rows"))
            )
    return (
        union_all(status_dfs)
        .groupBy("position", "mart", "published")
        .agg(F.when(F.col("published"), F.sum("rows")).alias("row_count"))
        .orderBy("position")
    )


def refresh(
    spark: SparkSession,
    source: Source,
    target: str,
    run_date: date,
    marts: Sequence[Mart] = MARTS,
    concurrency: int = 4,
    database: str | None = None,
    views: Mapping[str, str] | None = None,
) -> dict[str, int]:
    """Publish marts in order and return their row counts by name.

    Up to ``concurrency`` marts are staged at a time, so that straggler tasks do not leave the
    cluster idle. Staged data is invisible to readers: tables are replaced strictly in order.

    If a mart fails, the staged output of later marts is discarded. To limit wasted work, a mart
    holds its concurrency slot until it is published, and no write is submitted after one fails.
    """

    def stage_mart(mart: Mart) -> StagedResult:
        spark.sparkContext.setJobDescription(mart.name)
        return mart.draft(spark, source, target, run_date)

    published: dict[str, int] = {}
    futures: list[Future] = []
    with ThreadPoolExecutor(concurrency) as pool:
        for position, mart in enumerate(marts):
            if not any(map(_has_failed, futures)):
                for pending in marts[len(futures) : position + concurrency]:
                    # Each thread needs its own copy of the caller's job properties.
                    futures.append(
                        pool.submit(
                            inheritable_thread_target(spark)(stage_mart), pending
                        )
                    )
            try:
                view = (views or {}).get(mart.name, mart.view_in(database))
                published[mart.name] = release(futures[position].result(), view)
            except Exception as error:
                _abort_staged_writes(futures[position + 1 :])
                raise RefreshError(mart.name, published, error) from error
    return published


def _has_failed(draft: Future) -> bool:
    return draft.done() and draft.exception() is not None


def _abort_staged_writes(futures: Sequence[Future]) -> None:
    """Cancel pending writes, then wait for the others to finish and discard their output.

    Killing them would be quicker, but a killed task may still write after its folder is removed.
    """
    started = [future for future in futures if not future.cancel()]
    for future in started:
        if future.exception() is None:
            future.result().discard()
