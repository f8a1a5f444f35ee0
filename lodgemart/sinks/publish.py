"""Publish a result: round it, overwrite the target table and log the row count."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lodgemart.functions.columns import quoted
from lodgemart.functions.numbers import round_cents
from lodgemart.sinks.table import StagedLoad, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagedResult:
    """A result that is fully written but not yet committed to its target table."""

    table: Table
    load: StagedLoad
    row_count: int

    def release(self) -> int:
        """Commit the result, overwriting the target table, and return the row count."""
        self.table.commit(self.load)
        log.info("Published %d rows to %s", self.row_count, self.table.path)
        return self.row_count

    def discard(self) -> None:
        """Delete the staged files, leaving the target table unchanged."""
        self.load.folder.remove()


def round_doubles(df: DataFrame) -> DataFrame:
    """Round every double column to two decimal places, regardless of its name."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: round_cents(quoted(name)) for name in double_cols})


def draft(df: DataFrame, table: Table) -> StagedResult:
    """Round and stage a result, counting its rows during the write."""
    observation = Observation()
    load = table.stage(
        round_doubles(df).observe(observation, F.count("*").alias("rows"))
    )
    return StagedResult(table, load, observation.get["rows"])


def publish(df: DataFrame, table: Table) -> int:
    """Overwrite a table with the rounded rows and return the row count after the commit.

    If the write fails, readers continue to see the previous version.
    """
    return draft(df, table).release()
