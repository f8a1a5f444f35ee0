"""Normalize names for matching."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgemart.functions.columns import ColumnOrName


def normalize_name(name: ColumnOrName) -> Column:
    """Lowercase ASCII letters, then collapse and trim whitespace. Accents are preserved."""
    lowercased = F.translate(name, ascii_uppercase, ascii_lowercase)
    return F.trim(F.regexp_replace(lowercased, r"[ \t\r\n]+", " "))
