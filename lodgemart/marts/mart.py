"""Shared mart definition: name, build function, sort order and target table."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.defaults import RUN_DATE
from lodgemart.sinks.catalog import create_or_replace_view
from lodgemart.sinks.publish import StagedResult, draft
from lodgemart.sinks.scratch import resolve_target_folder
from lodgemart.sinks.table import Table
from lodgemart.sources import Source

ASCENDING = F.asc_nulls_last
DESCENDING = F.desc_nulls_last


@dataclass(frozen=True)
class Mart:
    """A published table. ``order`` maps its sort columns to ``ASCENDING`` or ``DESCENDING``."""

    name: str
    build: Callable[[SparkSession, Source, date], DataFrame]
    order: dict[str, Callable]

    def table(self, spark: SparkSession, target: str) -> Table:
        """Return the mart's table in the target folder."""
        return Table(spark, f"{target}/{self.name}")

    def draft(
        self, spark: SparkSession, source: Source, target: str, run_date: date
    ) -> StagedResult:
        """Build and stage the mart without replacing the published table."""
        return draft(self.build(spark, source, run_date), self.table(spark, target))

    def view_in(self, database: str | None) -> str | None:
        """Return the mart's qualified view name, if a database is given."""
        return database and f"{database}.{self.name}"

    def read(self, spark: SparkSession, target: str) -> DataFrame:
        """Read and sort the published rows, stored unsorted because scans do not preserve order."""
        return self._sorted(self.table(spark, target).read())

    def publish(
        self,
        spark: SparkSession,
        source: Source,
        target: str | None,
        run_date: date = RUN_DATE,
        database: str | None = None,
    ) -> DataFrame:
        """Replace the mart's table and its view in ``database``, and return its rows."""
        target = resolve_target_folder(spark, target)
        release(self.draft(spark, source, target, run_date), self.view_in(database))
        return self.read(spark, target)

    def _sorted(self, df: DataFrame) -> DataFrame:
        if not self.order:
            return df
        # The partition id tiebreaker lets rows with equal sort keys be split across tasks.
        sort_columns = [direction(column) for column, direction in self.order.items()]
        return df.orderBy(*sort_columns, F.spark_partition_id())


def release(staged: StagedResult, view: str | None) -> int:
    """Publish a staged mart, update its catalog view and return its row count.

    With a view, versions published earlier in this run are expired, except for the most recent,
    which is retained for in-flight readers.
    """
    if view and staged.table.exists():
        # The view is stale if the table was last published without it.
        create_or_replace_view(view, staged.table)
        staged.table.expire(timedelta(0))
    row_count = staged.release()
    if view:
        create_or_replace_view(view, staged.table)
    return row_count
