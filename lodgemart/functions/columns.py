"""Helpers for column names and references."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote an identifier with backticks so that Spark treats it literally, including dots."""
    return "`" + name.replace("`", "``") + "`"


def make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Append underscores until ``name`` differs from all existing names, ignoring case."""
    lowercase_names = {existing.lower() for existing in existing_names}
    while name.lower() in lowercase_names:
        name += "_"
    return name
