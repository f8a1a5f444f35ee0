"""Readers and declared schemas for the operational source tables."""

from lodgemart.sources.reader import Source, catalog_source, read, read_stream
from lodgemart.sources.schemas import SCHEMAS

__all__ = ["SCHEMAS", "Source", "catalog_source", "read", "read_stream"]
