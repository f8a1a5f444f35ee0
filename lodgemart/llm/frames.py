"""Helpers for reading corpus tables and managing partitions, temporary columns and shuffles."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lodgemart.functions.columns import make_unique_name
from lodgemart.sources.reader import table_path

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BYTES_PER_CORE = 4 << 20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` with all of its columns."""
    return spark.read.parquet(table_path(data_dir, table))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning if its files are too small to use all cores."""
    docs = read_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    size_bytes = docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return docs if size_bytes >= cores * _BYTES_PER_CORE else docs.repartition(cores)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any in ``df``, ignoring case."""
    return make_unique_name(name, df.columns)


def apply_preserving_columns(
    df: DataFrame, temp_cols: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` and drop its ``temp_cols``, preserving input columns with those names."""
    renames = {
        name: unique_column_name(df, f"_{name}")
        for name in df.columns
        if name.lower() in temp_cols
    }
    transformed = transform(df.withColumnsRenamed(renames)).drop(*temp_cols)
    return transformed.withColumnsRenamed(
        {alias: name for name, alias in renames.items()}
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each write's shuffle files as soon as it finishes, within this context."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous)
