import pytest
from pyspark.sql import functions as F

from lodgemart.operators.frequent import find_heavy_hitters
from lodgemart.operators.joins import (
    adaptive_join,
    fan_out_join,
    lookup_join,
    filter_by_key_ranges,
    null_safe_anti_join,
)
from tests.support.compare import assert_rows
from tests.support.session import configured, get_query_plan


def make_skewed_df(spark, num_rows, value_col, hot_key=0):
    """Build a DataFrame whose keys are one-third `hot_key`, one-sixth null and otherwise uniform."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, hot_key).when(row_id % 6 != 1, row_id % 200)
    return spark.range(num_rows, numPartitions=4).select(
        key.alias("key"), row_id.alias(value_col)
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, no_broadcast, how):
    df = make_skewed_df(spark, 3000, "fact")
    lookup_df = spark.range(300).select(
        (F.col("id") % 150).alias("key"), F.col("id").alias("detail")
    )
    assert_rows(
        lookup_join(df, lookup_df, ["key"], how),
        df.join(lookup_df, "key", how).collect(),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("right_hot", [0, 5])
def test_salted_fan_out_join_matches_unsalted_join(spark, no_broadcast, how, right_hot):
    left = make_skewed_df(spark, 300, "ours")
    right = make_skewed_df(spark, 120, "theirs", right_hot)
    assert_rows(
        fan_out_join(left, right, ["key"], how), left.join(right, "key", how).collect()
    )


def test_lookup_join_splits_hot_key_across_partitions(
    spark, no_broadcast, many_partitions
):
    lookup_df = spark.range(200).groupBy(F.col("id").alias("key")).count()
    joined_df = lookup_join(
        make_skewed_df(spark, 60_000, "fact"), lookup_df, ["key"], "left"
    )
    partition_counts = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("fact"), F.sum("count")
    )
    assert max(row_count for _, row_count, _ in partition_counts.collect()) < 6000


def test_adaptive_join_triggers_aqe_skew_join_between_aggregations_on_join_key(
    spark, no_broadcast, many_partitions
):
    df = make_skewed_df(spark, 60_000, "fact")
    lookup_df = spark.range(200).groupBy(F.col("id").alias("key")).count()
    size_settings = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    with configured(
        spark, {f"spark.sql.adaptive.{setting}": "1k" for setting in size_settings}
    ):
        totals_df = (
            adaptive_join(df, lookup_df, "key", "left")
            .groupBy("key")
            .sum("fact", "count")
        )
        baseline_df = (
            df.join(lookup_df, "key", "left").groupBy("key").sum("fact", "count")
        )
        assert_rows(totals_df, baseline_df.collect())
        assert "skew=true" in get_query_plan(
            totals_df
        ) and "skew=true" not in get_query_plan(baseline_df)


def test_fan_out_join_of_small_inputs_spreads_output_across_partitions(spark):
    left, right = (
        make_skewed_df(spark, 900, name).coalesce(1) for name in ("ours", "theirs")
    )
    partition_counts = (
        fan_out_join(left, right, ["key"], "left")
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(row_count for _, row_count in partition_counts.collect()) < 300 * 300 / 4


def test_rejects_join_types_incompatible_with_salting(spark, no_broadcast):
    df = make_skewed_df(spark, 300, "fact")
    with pytest.raises(ValueError, match="full"):
        lookup_join(df, df, ["key"], "full")


@pytest.mark.parametrize("kind", ["int", "double", "string"])
def test_salting_preserves_join_key_type_coercion(spark, no_broadcast, kind):
    df = make_skewed_df(spark, 3000, "fact")
    lookup_df = spark.range(200).select(F.col("id").cast(kind))
    lookup_df = lookup_df.toDF("key")
    assert_rows(
        lookup_join(df, lookup_df, ["key"]), df.join(lookup_df, "key").collect()
    )


def test_null_safe_anti_join_treats_nulls_as_equal(spark):
    left = spark.createDataFrame(
        [(None, 1), (None, 2), ("a", None)], "name string, number int"
    )
    right = spark.createDataFrame([(None, 1), ("a", None)], "name string, number int")
    assert_rows(null_safe_anti_join(left, right, ["name", "number"]), [(None, 2)])


def test_key_range_filter_is_pushed_down_to_scan(spark, tmp_path):
    spark.range(100).write.parquet(str(tmp_path / "ids"))
    stored_df = spark.read.parquet(str(tmp_path / "ids"))
    filtered_df = filter_by_key_ranges(stored_df, spark.range(40, 43, step=2), "id")
    assert_rows(filtered_df, [(40,), (41,), (42,)])
    assert "GreaterThanOrEqual(id,40), LessThanOrEqual(id,42)" in get_query_plan(
        filtered_df
    )
    assert_rows(filter_by_key_ranges(stored_df, spark.range(0), "id"), [])


def test_heavy_hitter_estimates_stay_within_error_bound_at_high_cardinality(spark):
    row_id = F.col("id")
    value = F.when(row_id % 100 == 0, -1).when(row_id % 250 == 1, -2).otherwise(row_id)
    heavy_hitters = find_heavy_hitters(
        spark.range(200_000, numPartitions=70), value, share=0.01
    ).collect()
    assert [(row.value, row.total_rows) for row in heavy_hitters] == [(-1, 200_000)]
    assert 2000 <= heavy_hitters[0].estimated_rows < 2000 + 200_000 * 0.01 / 3


@pytest.mark.parametrize("join", [lookup_join, fan_out_join])
def test_salt_columns_do_not_collide_with_input_columns(spark, no_broadcast, join):
    df = spark.range(20).selectExpr(
        "0 AS k", "id AS _left_salt", "'ours' AS _RIGHT_SALT"
    )
    lookup_df = spark.range(1).selectExpr("0 AS k", "'theirs' AS _salt")
    assert_rows(
        join(df, lookup_df, ["k"]), [(0, i, "ours", "theirs") for i in range(20)]
    )


def test_salting_supports_dotted_column_names_and_complex_types(spark, no_broadcast):
    edge_case_exprs = [
        "id AS `a.b`",
        "array(map('n', id)) AS maps",
        "parse_json('{}') AS document",
    ]
    df = spark.range(20).selectExpr("0L AS id", *edge_case_exprs)
    lookup_df = spark.range(1)
    joined_df = lookup_join(df, lookup_df, ["id"]).selectExpr(
        "`a.b`", "maps[0].n", "to_json(document)"
    )
    assert_rows(joined_df, [(i, i, "{}") for i in range(20)])
