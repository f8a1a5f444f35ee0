"""Find heavy hitters (frequent values) in a single pass with bounded memory."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pre-merge sketches in this many groups so that no task merges a sketch from every partition.
_MERGE_GROUPS = 64
# A frequent-items sketch tracking m values overcounts by at most this factor * total rows / m.
_ERROR_FACTOR = 3.5


def find_heavy_hitters(df: DataFrame, value: Column, share: float) -> DataFrame:
    """Find the values that account for at least ``share`` of the rows with a non-null value.

    Returns ``value``, ``estimated_rows`` and the exact ``total_rows``. Estimates never undercount,
    and overcount by less than ``share / 3`` of the total, so there are no false negatives. At
    most ``2 / share`` rows are returned.
    """
    top_k = F.lit(math.ceil(2 / share))
    max_items_tracked = F.lit(math.ceil(3 * _ERROR_FACTOR / share))
    partial_sketches = (
        df.select(value.alias("value"))
        .dropna()
        .groupBy((F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("value"), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    merged_sketch = partial_sketches.groupBy(F.lit(True).alias("any_rows")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    estimates = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    return merged_sketch.select(
        F.inline(estimates).alias("value", "estimated_rows"), "total_rows"
    ).filter(F.col("estimated_rows") >= F.floor(F.col("total_rows") * share))
