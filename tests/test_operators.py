import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, row_number, spark_partition_id

from riskloom.operators import integrity, joins, ranking
from tests.comparing import collect_sorted_rows, collect_sorted_values


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 30,000 rows, where a third have key 0 and a few have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 <> 1 THEN id % 500 END AS key"
    return spark.range(30_000, numPartitions=5).selectExpr("id", key_expr)


def get_largest_partition_share(df) -> float:
    partition_sizes = collect_sorted_values(
        df.groupBy(spark_partition_id()).count(), "count"
    )
    return max(partition_sizes) / sum(partition_sizes)


def test_is_broadcastable_applies_exact_row_limit(spark, configure):
    configure({"spark.riskloom.maxBroadcastRows": "10"})
    assert joins.is_broadcastable(spark.range(10))
    assert not joins.is_broadcastable(spark.range(11))


def test_is_broadcastable_stops_after_one_task_without_shuffle(spark):
    sc = spark.sparkContext
    sc.setJobGroup("size check", "a large table")
    assert not joins.is_broadcastable(spark.range(40_000_000, numPartitions=40))
    sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup("size check")
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert [tracker.getStageInfo(stage).numTasks for stage in stages] == [1]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("max_broadcast_rows", ["1000", "0"])
def test_lookup_join_matches_builtin_join(
    spark, lopsided, as_if_large, configure, how, max_broadcast_rows
):
    lookup_df = spark.range(400).selectExpr("id AS key", "id * 2 AS value")
    configure(
        {
            "spark.riskloom.maxBroadcastRows": max_broadcast_rows,
            "spark.riskloom.rowsPerSlice": "500",
        }
    )
    actual_df = joins.lookup_join(lopsided, lookup_df, ["key"], how, spread_by="id")
    expected_df = lopsided.join(lookup_df, "key", how)
    assert actual_df.columns == expected_df.columns
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_lookup_join_salts_hot_key(spark, lopsided, as_if_large, configure):
    configure(
        {"spark.riskloom.maxBroadcastRows": "0", "spark.riskloom.rowsPerSlice": "200"}
    )
    lookup_df = spark.range(500).selectExpr("id AS key")
    salted_df = joins.lookup_join(lopsided, lookup_df, ["key"], spread_by="id")
    assert get_largest_partition_share(lopsided.join(lookup_df, "key")) > 1 / 3
    assert get_largest_partition_share(salted_df) < 0.2


def test_many_to_many_join_matches_builtin_join_and_limits_skew(
    lopsided, as_if_large, configure
):
    configure({"spark.riskloom.rowsPerSlice": "16"})
    left_df = lopsided.filter("id < 600").withColumnRenamed("id", "a")
    right_df = lopsided.filter("id BETWEEN 450 AND 900").withColumnRenamed("id", "b")
    joined_df = joins.join_many_to_many(left_df, right_df, ["key"], "a", "b")
    assert collect_sorted_rows(joined_df, "key", "a", "b") == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    hot_key_counts = tuple(df.filter("key = 0").count() for df in (left_df, right_df))
    assert collect_sorted_rows(
        joined_df.filter("key = 0").select("n_left", "n_right").distinct()
    ) == [hot_key_counts]
    assert get_largest_partition_share(joined_df) < 0.25


def test_running_totals_match_window_sum(lopsided, as_if_large):
    df = lopsided.dropna()
    actual_df = ranking.running_totals(df, [desc("id")], {"total": col("id")}, ["key"])
    expected_df = df.withColumn(
        "total", F.sum("id").over(Window.partitionBy("key").orderBy(desc("id")))
    )
    assert collect_sorted_rows(actual_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )


def test_row_numbers_follow_sort_order_regardless_of_partitioning(
    lopsided, as_if_large
):
    numbered_df = ranking.number_rows(
        lopsided.repartition(7), ["id"], "number", after=2**40
    )
    assert numbered_df.count() == 30_000
    assert numbered_df.filter(col("number") != col("id") + 2**40 + 1).isEmpty()


@pytest.mark.parametrize("cluster_by", [None, "key"])
def test_ids_are_contiguous_and_deterministic(
    lopsided, as_if_large, configure, cluster_by
):
    configure({"spark.riskloom.rowsPerSlice": "400"})
    input_df = lopsided.fillna(-1)
    first_df, second_df = (
        ranking.assign_ids(df, "new_id", 10, "id", cluster_by)
        for df in (input_df, input_df.repartition(3))
    )
    assert collect_sorted_values(first_df, "new_id") == list(range(11, 30_011))
    assert collect_sorted_rows(first_df) == collect_sorted_rows(second_df)
    assert get_largest_partition_share(first_df) < 0.25


@pytest.mark.parametrize("max_broadcast_rows", ["1000", "0"])
def test_ids_are_ordered_across_salted_and_unsalted_clusters(
    lopsided, as_if_large, configure, max_broadcast_rows
):
    configure(
        {
            "spark.riskloom.maxBroadcastRows": max_broadcast_rows,
            "spark.riskloom.rowsPerSlice": "400",
        }
    )
    df = lopsided.union(lopsided.filter("id < 50"))
    n_salt_buckets = ceil(count("*").over(Window.partitionBy("key")) / 400)
    salted_df = df.dropna().withColumn("slice", joins.salt("id", n_salt_buckets))
    expected_df = salted_df.select(
        row_number().over(Window.orderBy("key", "slice", "id")) + 10, "id", "key"
    )
    assert collect_sorted_rows(
        ranking.assign_ids(df, "new_id", 10, "id", "key")
    ) == collect_sorted_rows(expected_df)


def test_orphan_checks_ignore_null_keys(spark):
    child_df = spark.createDataFrame([(1,), (5,), (5,), (None,)], "id bigint")
    assert collect_sorted_rows(
        integrity.find_orphan_keys(child_df, spark.range(3), ["id"])
    ) == [(5, 2)]
    assert collect_sorted_rows(
        integrity.count_orphans(child_df, spark.range(3), ["id"])
    ) == [(4, 1, 2, 1)]
