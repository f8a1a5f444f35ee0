"""Incremental load of the current version of each reservation."""

from pyspark.sql import DataFrame, SparkSession

from lodgemart.entities.reservations import VERSION_ORDER, current_versions
from lodgemart.sinks.layouts import ID_BLOCK, partition_by_id_block
from lodgemart.sinks.merge import compact, upsert
from lodgemart.sinks.scratch import resolve_target_folder
from lodgemart.sinks.table import Table
from lodgemart.sources import Source, read


def current_reservations(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    id_block: int = ID_BLOCK,
) -> DataFrame:
    """Upsert a batch of reservations, keeping the latest version of each reservation.

    An older version never overwrites a newer one, so batches may overlap, arrive out of order or
    be replayed. The table is sorted in blocks of ``id_block`` ids. Each batch reads only the pages
    that contain its ids and writes only the changed rows.
    """
    path = f"{resolve_target_folder(spark, target)}/current_reservations"
    table = Table(
        spark,
        path,
        partition_by_id_block("reservation_id", id_block),
        keys=["reservation_id"],
    )
    batch = read(spark, source, "reservations").select("reservation_id", *VERSION_ORDER)
    upsert(table, batch, current_versions)
    compact(table)
    return table.read()
