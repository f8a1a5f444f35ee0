"""Exactly-once row processing across overlapping batches and late-arriving data."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.operators.rows import sum_by_key
from lodgemart.sinks.layouts import partition_by_id_block
from lodgemart.sinks.merge import compact, read_matching_rows
from lodgemart.sinks.scratch import materialized
from lodgemart.sinks.table import Table


def apply_unprocessed_rows(
    table: Table,
    batch_df: DataFrame,
    id_column: str,
    apply_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``apply_batch`` with the rows not yet applied to the table and the batch id to commit.

    ``batch_df`` holds distinct rows with their counts in ``copies``. Only copies beyond the highest
    count in any earlier batch are new. A ledger in the table's directory tracks processed rows,
    sorted by ``id_column`` so that each batch reads only the pages containing its ids.

    The ledger acts as a write-ahead log: if a run fails before the table is updated, the next run
    replays the pending batch.
    """
    ledger = Table(
        table.spark, f"{table.path}/ledger", partition_by_id_block(id_column)
    )
    with table.pinned(), ledger.pinned():
        if table.exists() and not ledger.exists():
            raise ValueError(
                f"{table.path} has no ledger of what it holds; load it anew"
            )
        if ledger.has_batch(pending_id := table.next_batch()):
            apply_batch(
                ledger.read().filter(F.col("batch") == pending_id).drop("batch"),
                pending_id,
            )
        with materialized(batch_df) as df, materialized(
            _get_unprocessed_rows(df, ledger, id_column)
        ) as new_rows:
            if not (table.exists() and new_rows.isEmpty()):
                batch_id = table.next_batch()
                ledger.append(new_rows.withColumn("batch", F.lit(batch_id)), batch_id)
                apply_batch(new_rows, batch_id)
    compact(ledger)


def _get_unprocessed_rows(df: DataFrame, ledger: Table, id_column: str) -> DataFrame:
    if not ledger.exists():
        return df
    processed = (
        read_matching_rows(ledger, id_column, df)
        .drop("batch")
        .withColumn("copies", -F.col("copies"))
    )
    net_counts = sum_by_key(df.unionByName(processed), *df.drop("copies").columns)
    return net_counts.filter(F.col("copies") > 0).select(df.columns)
