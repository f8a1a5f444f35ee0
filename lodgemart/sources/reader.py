"""Read source tables from a folder, a catalog or caller-supplied DataFrames."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lodgemart.sources.schemas import SCHEMAS

# A folder with one ``<table>.parquet`` file or folder per table, or DataFrames keyed by table name.
Source = str | Mapping[str, DataFrame]


class SchemaMismatchError(ValueError):
    """A declared column is missing from a source table or has a different type."""


def table_path(folder: str, table: str) -> str:
    """Return the path of a table within a source folder."""
    return f"{folder}/{table}.parquet"


def read(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read a source table with its declared schema."""
    if isinstance(source, Mapping):
        return source[table].to(SCHEMAS[table])
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(source, table))


def read_stream(
    spark: SparkSession, source: Source, table: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read a source table as a stream with its declared schema.

    A folder source reads the table's single Parquet file, or files arriving at any depth under the
    table's folder. A supplied DataFrame can use any streaming source, such as a message queue.
    """
    if isinstance(source, Mapping):
        if not source[table].isStreaming:
            raise ValueError(
                f"{table} must be given as a folder or as a streaming DataFrame"
            )
        return read(spark, source, table)
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", True)
        # Spark can stream a single file only if the path is a glob pattern.
        .parquet(table_path(source, "{" + table + "}"))
    )


def catalog_source(
    spark: SparkSession,
    database: str | None = None,
    tables: Mapping[str, str] | None = None,
) -> Source:
    """Load source tables by their catalog names in ``tables``, falling back to ``database``.

    Comma-separated names are unioned, for example when code lists are stored in separate tables.
    """
    default_names = {table: f"{database}.{table}" for table in SCHEMAS if database}
    catalog_names = {
        table: name
        for table, name in default_names.items()
        if spark.catalog.tableExists(name)
    }
    catalog_names |= tables or {}
    if unknown := catalog_names.keys() - SCHEMAS.keys():
        raise ValueError(f"There is no source table {', '.join(sorted(unknown))}")
    return {
        table: reduce(DataFrame.unionByName, map(spark.table, name.split(",")))
        for table, name in catalog_names.items()
    }


def check_schemas(
    spark: SparkSession, source: Source, tables: list[str], exact_types: bool = True
) -> None:
    """Raise ``SchemaMismatchError`` listing all missing columns and type mismatches.

    A plain read does not detect a dropped column, because Spark fills it with nulls. It does fail
    on types that it cannot convert, so ``exact_types`` can be disabled.
    """
    errors = []
    for table in tables:
        stored_types = _read_stored_types(spark, source, table)
        for field in SCHEMAS[table]:
            expected = field.dataType.simpleString()
            actual = stored_types.get(field.name, "no column")
            if field.name not in stored_types or (exact_types and actual != expected):
                errors.append(
                    f"{table}.{field.name}: expected {expected}, found {actual}"
                )
    if errors:
        raise SchemaMismatchError("; ".join(errors))


def _read_stored_types(
    spark: SparkSession, source: Source, table: str
) -> dict[str, str]:
    if isinstance(source, Mapping):
        return dict(source[table].dtypes) if table in source else {}
    return dict(spark.read.parquet(table_path(source, table)).dtypes)
