"""Expose published tables to SQL clients as catalog views."""

from lodgemart.functions.columns import quoted
from lodgemart.sinks.table import Table


def create_or_replace_view(view_name: str, table: Table) -> None:
    """Create or replace a catalog view over an unpartitioned table's current snapshot.

    Replacing a view is an atomic catalog update, so readers see either the old or the new rows.
    """
    queries = (f"SELECT * FROM parquet.{quoted(path)}" for path in table.locations())
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS {' UNION ALL '.join(queries)}"
    )
