"""Partitioning strategies for tables whose partitions can be overwritten independently.

Each strategy's partition count is bounded by the date range or by an argument. Arguments are
encoded in the partition column name so that a table can detect layout changes.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgemart.functions.dates import month_of
from lodgemart.functions.numbers import floor_div

# Number of consecutive ids that share a partition.
ID_BLOCK = 1_000_000
# Number of buckets for tables partitioned by company.
COMPANY_BUCKETS = 16
# A batch of recent ids spans few blocks, so each block is split across this many write tasks.
_WRITERS_PER_BLOCK = 16


@dataclass(frozen=True)
class PartitionLayout:
    """A partition column and its expression. Readers see the column only if the input had it.

    Rows in a partition with different ``writer`` values may be written by different tasks. Each
    file is sorted by the ``order`` column, so point lookups on it read only a few pages.
    """

    name: str
    value: Callable[[], Column]
    writer: Callable[[], Column] = lambda: F.lit(0)
    order: str | None = None


def partition_by_value(column: str) -> PartitionLayout:
    """Partition by each distinct value of a date or run number column."""
    return PartitionLayout(column, lambda: F.col(column))


def partition_by_month(column: str, sort_column: str | None = None) -> PartitionLayout:
    """Partition by the month of a date or timestamp column."""
    return PartitionLayout(
        f"{column}_month", lambda: month_of(column), order=sort_column
    )


def partition_by_hash(column: str, num_buckets: int) -> PartitionLayout:
    """Hash-partition into a fixed number of buckets, for keys with no useful ordering."""
    name = f"{column}_hash_{num_buckets}"
    return PartitionLayout(
        name, lambda: F.pmod(F.xxhash64(column), F.lit(num_buckets)), order=column
    )


def partition_by_id_block(
    column: str, block: int = ID_BLOCK, num_buckets: int = 1024
) -> PartitionLayout:
    """Assign blocks of consecutive ids to buckets round-robin so recent ids span few partitions."""
    return PartitionLayout(
        f"{column}_block_{block}_{num_buckets}",
        lambda: F.pmod(floor_div(F.col(column), block), F.lit(num_buckets)),
        lambda: floor_div(F.col(column), max(block // _WRITERS_PER_BLOCK, 1)),
        order=column,
    )
