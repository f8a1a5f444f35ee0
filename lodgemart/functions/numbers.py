"""Numeric parsing, currency rounding and integer division."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgemart.functions.columns import ColumnOrName, as_column

# Monetary amounts within this tolerance are considered equal.
HALF_CENT = 0.005

# Spark's casts alone would also accept "NaN", "1.5f", "0x1p3" and text padded with tabs.
_DECIMAL = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_INTEGER = r"\A[+-]?\d+\z"


def parse_price(text: ColumnOrName) -> Column:
    """Parse a decimal string as a finite double, ignoring surrounding spaces; null if invalid."""
    text = as_column(text)
    # Modulo infinity leaves finite values unchanged and turns an overflow into NaN. Unlike a
    # comparison, it evaluates the expensive cast only once.
    finite = F.nanvl(text.try_cast("double") % math.inf, F.lit(None))
    return F.when(text.rlike(_DECIMAL), finite)


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an optionally signed string of digits as a 64-bit integer; null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER), text.try_cast("long"))


def round_cents(amount: ColumnOrName) -> Column:
    """Round to two decimals by scaling by 100 and rounding half to even.

    This matches NumPy and pandas. Spark's ``round`` and ``bround`` use the decimal
    representation instead and differ by a cent for some amounts.
    """
    return F.rint(as_column(amount) * 100) / 100


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide a non-negative integer and round up, using only integer arithmetic."""
    return F.call_function("div", dividend + (divisor - 1), F.lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide a signed integer and round down, using only integer arithmetic."""
    truncated_quotient = F.call_function("div", dividend, F.lit(divisor))
    return truncated_quotient - (dividend % divisor < 0).cast("int")
