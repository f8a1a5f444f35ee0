"""Helpers to temporarily override Spark config, inspect query plans and inject write failures."""

from contextlib import contextmanager, redirect_stdout
from io import StringIO

from pyspark.sql import functions as F


@contextmanager
def configured(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_query_plan(df) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def with_failing_row(df):
    """Append a row that raises an error in the task that evaluates it."""
    error_expr = F.raise_error("planted failure")
    columns = (error_expr.cast(field.dataType).alias(field.name) for field in df.schema)
    return df.unionByName(df.sparkSession.range(1).select(*columns))
