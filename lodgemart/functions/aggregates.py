"""Conditional aggregates. Each documents its result when no rows match."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgemart.functions.columns import ColumnOrName, as_column, quoted


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum over rows matching the condition; null if they have no non-null values."""
    return F.sum(F.when(condition, as_column(value)))


def total(value: ColumnOrName) -> Column:
    """Sum a column; 0 if it has no non-null values."""
    return F.zeroifnull(F.sum(value))


def sum_if_or_zero(condition: Column, value: ColumnOrName) -> Column:
    """Sum over rows matching the condition; 0 if they have no non-null values."""
    return F.zeroifnull(sum_if(condition, value))


def min_if(condition: Column, value: ColumnOrName) -> Column:
    """Return the minimum over rows matching the condition; null if there is none."""
    return F.min(F.when(condition, as_column(value)))


def has_activity(counter: ColumnOrName) -> Column:
    """Check whether a counter's sum is positive; false, not null, if it has no non-null values."""
    return total(counter) > 0


def has_multiple_values(value: ColumnOrName) -> Column:
    """Check for at least two distinct values, avoiding the extra shuffle of a distinct count."""
    return F.coalesce(F.min(value) < F.max(value), F.lit(False))


def distinct_sketch(value: ColumnOrName) -> Column:
    """Build a HyperLogLog sketch of the non-null values, with a standard error of 0.8%.

    Values are hashed first because the sketch would otherwise skip empty strings.
    """
    return F.hll_sketch_agg(
        F.when(as_column(value).isNotNull(), F.xxhash64(value)), lgConfigK=14
    )


def days_percentile(days_col: str, fraction: float) -> Column:
    """Return the exact discrete percentile of a day-count column; null if there are no values.

    An exact percentile keeps one counter per distinct value, so the date range bounds memory use.
    """
    return F.expr(
        f"percentile_disc({fraction}) WITHIN GROUP (ORDER BY {quoted(days_col)})"
    ).cast("int")
