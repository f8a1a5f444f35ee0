"""Run a streaming query that writes to a table."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from lodgemart.sinks.merge import compact
from lodgemart.sinks.table import Table

# How long files replaced by a stream are retained so that active readers can finish.
GRACE_PERIOD = timedelta(hours=1)


def run_stream(
    stream_df: DataFrame,
    table: Table,
    batch_fn: Callable[[DataFrame, int], None],
    poll_seconds: int | None,
    mode: str = "append",
    state: Sequence[Table] = (),
    reads_once: bool = False,
) -> DataFrame:
    """Call ``batch_fn`` with each micro-batch and its id, then return the table's contents.

    Without ``poll_seconds`` the query ends after processing the available data; with it, the query
    runs until stopped. The checkpoint is stored in the table's directory. On restart, an unfinished
    batch is replayed with the same rows and id, so ``batch_fn`` must be idempotent. Append-mode
    batches are cached, unless ``reads_once`` indicates that ``batch_fn`` scans them only once.

    After each batch the target and ``state`` tables are compacted as needed, and files that the
    stream wrote and then replaced more than ``GRACE_PERIOD`` ago are deleted.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Raw rows are scanned for keys and again for values; aggregated output is scanned once.
        if mode == "append" and not reads_once:
            batch_df.persist()
        try:
            with table.pinned():
                batch_fn(batch_df, batch_id)
        finally:
            batch_df.unpersist()
        for output_table in (*state, table):
            compact(output_table)
            output_table.expire(GRACE_PERIOD)

    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{table.path}/checkpoint")
    )
    if poll_seconds is None:
        query = writer.trigger(availableNow=True).start()
    else:
        query = writer.trigger(processingTime=f"{poll_seconds} seconds").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read()
