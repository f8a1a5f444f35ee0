"""Running aggregates and ranks over arbitrarily large groups.

A window function sorts each group in a single task. That works for a company's daily rows, which
are bounded by the date range, but not for its reservations or for all companies in a month.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgemart.functions.columns import ColumnOrName, as_column
from lodgemart.sinks.scratch import materialize

# An aggregate function (``F.sum``, ``F.min`` or ``F.max``) and its input value.
RunningAggregate = tuple[Callable[[ColumnOrName], Column], ColumnOrName | int]
# The 1-based row number within each key.
ROW_COUNT: RunningAggregate = (F.sum, 1)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key, up to and including the current row.

    ``<name>_overall`` holds the same aggregate over all rows of the key. Rows that tie on
    ``order`` are processed in arbitrary order by a single task, so ties should be rare.

    Rows are range-partitioned by ``keys`` and ``order`` into equally sized slices. A small key
    fits in one slice, while a hot key spans many. Each slice of a key is aggregated independently,
    seeded by an extra leading row that holds the aggregate of the preceding slices.
    """
    if not keys:
        single_key_df = df.withColumn("_all", F.lit(True))
        return with_running_aggregates(
            single_key_df, ["_all"], order, **aggregates
        ).drop("_all")

    input_cols = {
        name: F.lit(as_column(value)) for name, (_, value) in aggregates.items()
    }
    agg_fns = {name: agg_fn for name, (agg_fn, _) in aggregates.items()}
    # Range boundaries are sampled, so materialize the slices to keep them stable across reads.
    sliced_df = materialize(
        df.withColumns(input_cols)
        .repartitionByRange(*keys, *order)
        .withColumn("_slice", F.spark_partition_id())
    )

    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    seed_rows = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()))
        .select(
            *keys,
            "_slice",
            F.lit(True).alias("_carried"),
            *(
                agg_fn(name).over(full_window).alias(f"{name}_overall")
                for name, agg_fn in agg_fns.items()
            ),
            *(
                agg_fn(name).over(preceding_window).alias(name)
                for name, agg_fn in agg_fns.items()
            ),
        )
    )

    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(F.asc_nulls_last("_carried"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    output_cols = {
        name: agg_fn(name).over(running_window) for name, agg_fn in agg_fns.items()
    }
    output_cols |= {
        f"{name}_overall": F.first(f"{name}_overall").over(running_window)
        for name in agg_fns
    }
    return (
        sliced_df.unionByName(seed_rows, allowMissingColumns=True)
        # Each slice was written as one file and gets one task; hash partitioning would cause skew.
        .repartitionById(max(len(sliced_df.inputFiles()), 1), "_slice")
        .withColumns(output_cols)
        .filter(F.col("_carried").isNull())
        .drop("_slice", "_carried")
    )
