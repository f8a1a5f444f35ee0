"""Build source tables from lists of dicts. Omitted columns default to null."""

from datetime import date, datetime
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lodgemart.sources import SCHEMAS

at = datetime.fromisoformat
day = date.fromisoformat


def records(columns: str, *rows):
    """Convert row tuples to dicts keyed by the space-separated names in ``columns``."""
    return [dict(zip(columns.split(), row)) for row in rows]


def booking(company_id, time, price, **overrides):
    """Build a ``reservations`` row."""
    booking_fields = {"reservation_date": time and at(time), "total_price_brl": price}
    return {
        "reservation_id": 1,
        "company_id": company_id,
        **booking_fields,
        **overrides,
    }


def chats(*rows):
    """Build both chat tables from (attendance ID, company ID, channel ID, time) per conversation."""
    attendance_rows = [
        (attendance_id, time and at(time)) for attendance_id, *_, time in rows
    ]
    return {
        "attendances": records("attendance_id created_at", *attendance_rows),
        "attendance_conversations": records(
            "attendance_id company_id contact_channel_id", *rows
        ),
    }


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(rows, schema=to_arrow_schema(SCHEMAS[table_name]))


def make_source_df(spark, table_name, rows):
    """Create a DataFrame with the schema of the given source table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_source(source_dir: Path, **tables) -> str:
    """Write all source tables to a directory as Parquet. Omitted tables are written empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            source_dir / f"{table_name}.parquet",
        )
    return str(source_dir)


def write_stream_file(input_dir: Path, table_name, rows) -> None:
    """Atomically add a file to a stream's input directory by renaming it once fully written."""
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / "_incoming"
    pq.write_table(make_arrow_table(table_name, rows), staging_path)
    staging_path.rename(table_dir / f"{uuid4().hex}.parquet")
