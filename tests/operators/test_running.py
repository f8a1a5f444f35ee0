import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lodgemart.operators.running import ROW_COUNT, with_running_aggregates
from tests.support.compare import assert_rows

pytestmark = pytest.mark.usefixtures("no_broadcast", "many_partitions")


def make_numbers_df(spark, num_rows):
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 0).when(row_id % 10 != 1, row_id % 7)
    value = F.when(row_id % 5 != 0, F.hash(row_id) % 100)
    return spark.range(num_rows).withColumns({"key": key, "value": value})


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(spark, keys):
    df = make_numbers_df(spark, 3000)
    result_df = with_running_aggregates(
        df,
        keys,
        [F.desc("id")],
        place=ROW_COUNT,
        total=(F.sum, "value"),
        low=(F.min, "value"),
    )
    running_window = Window.partitionBy(*keys).orderBy(F.desc("id"))
    expected_df = df.select(
        "id",
        F.row_number().over(running_window),
        F.sum("value").over(running_window),
        F.min("value").over(running_window),
        F.sum("value").over(Window.partitionBy(*keys)),
    )
    assert_rows(
        result_df.select("id", "place", "total", "low", "total_overall"),
        expected_df.collect(),
    )


def test_hot_key_is_split_across_partitions(spark):
    ranked_df = with_running_aggregates(
        make_numbers_df(spark, 60_000), ["key"], ["id"], place=ROW_COUNT
    )
    partition_counts = ranked_df.groupBy(F.spark_partition_id()).agg(F.count("place"))
    assert max(row_count for _, row_count in partition_counts.collect()) < 15_000
