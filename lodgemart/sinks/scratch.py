"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lodgemart.sinks.folder import OwnedFolder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder that all executors can access and that is deleted on application exit."""
    folder = OwnedFolder(spark, _get_shared_root(spark), f"{prefix}-")
    folder.remove_at_exit()
    return folder.path


def resolve_target_folder(spark: SparkSession, target: str | None) -> str:
    """Return the job's output folder, or a scratch folder for a trial run if ``target`` is None."""
    return create_scratch_folder(spark, "trial") if target is None else str(target)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates the lineage, survives executor loss and freezes non-deterministic values.
    Unlike ``checkpoint()``, it gives the optimizer accurate size statistics and allows column
    pruning downstream.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, "rows"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame and clean up on exit, so that micro-batch files do not accumulate."""
    folder = OwnedFolder(
        rows.sparkSession, _get_shared_root(rows.sparkSession), "batch-"
    )
    try:
        yield _write_and_read(rows, folder.path)
    finally:
        folder.remove()


def materialize_counting(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows, or those matching ``condition``, in one pass."""
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    return (
        materialize(rows.observe(observation, count_expr.alias("rows"))),
        observation.get["rows"],
    )


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    # In local mode, all tasks share the local filesystem.
    return Path(tempfile.gettempdir()).as_uri()
