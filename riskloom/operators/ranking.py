"""Distributed ranking, running totals and ID assignment that avoid sorting a whole table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from riskloom.operators.joins import lookup_join, salt
from riskloom.session import checkpoint, rows_per_slice

SortOrder = Sequence[Column | str]


def top_k(df: DataFrame, order_by: SortOrder, k: int, rank_col: str) -> DataFrame:
    """Return the top `k` rows, ranked from 1. Each task keeps a heap of size `k`, and only `k` rows are ranked."""
    rank = row_number().over(Window.orderBy(*order_by)).alias(rank_col)
    return df.orderBy(*order_by).limit(k).select(rank, "*")


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int, rank_col: str
) -> DataFrame:
    """Return the top `k` rows of each group, ranked from 1.

    For `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`, tasks limit each group to `k` rows before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= k)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    return top_k_per_group(df, group_cols, order_by, 1, "_rank").drop("_rank")


def running_totals(
    df: DataFrame,
    order_by: SortOrder,
    measures: dict[str, Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group cumulative sum for each entry in `measures`, up to and including the current row.

    Rows are range-partitioned, so a large group spans many tasks. Range boundaries are sampled and vary between
    executions of a plan; the checkpoint ensures both passes use the same ones.
    `order_by` must have no ties within a group, and `group_cols` must not contain nulls.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    return _running_totals_by_slice(
        partitioned_df, group_cols, ["_range"], order_by, measures
    ).drop("_range")


def number_rows(
    df: DataFrame, order_by: SortOrder, output_col: str, after: int = 0
) -> DataFrame:
    """Assign consecutive row numbers in `order_by` order, starting at `after` + 1.

    After one range shuffle, each task numbers its sorted rows, offset by the row count of all preceding partitions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    index_cols = {
        "_range": spark_partition_id(),
        "_count": monotonically_increasing_id(),
    }
    indexed_df = checkpoint(sorted_df.withColumns(index_cols))
    range_stats = indexed_df.groupBy("_range").agg(
        count("*").alias("size"), F.max("_count").alias("last")
    )
    offsets = range_stats.select(
        "_range",
        (F.sum("size").over(Window.orderBy("_range")) - col("last")).alias("_shift"),
    )
    joined_df = lookup_join(
        indexed_df, checkpoint(offsets), ["_range"], spread_by="_count"
    )
    return joined_df.select(
        *df.columns, (col("_count") + col("_shift") + after).alias(output_col)
    )


def assign_ids(
    df: DataFrame,
    id_col: str,
    after: int,
    row_key: str,
    cluster_by: str | None = None,
    cluster_sizes: DataFrame | None = None,
) -> DataFrame:
    """Assign unique, consecutive IDs starting at `after` + 1, in a deterministic but arbitrary order.

    Cheaper than `number_rows` for wide rows, which are shuffled once and never checkpointed. The output is grouped into
    bounded slices with one `cluster_by` value each, ready to be written as files. `row_key` must name a unique column.
    Pass `cluster_sizes` to reuse a checkpointed `count` of rows per `cluster_by` value.
    """
    slice_size = rows_per_slice(df.sparkSession)
    if cluster_by is None:
        sized_df = df.withColumn("_n_slices", lit(df.count() // slice_size + 1))
        slice_cols = ["_slice"]
    else:
        cluster_sizes = (
            checkpoint(df.groupBy(cluster_by).count())
            if cluster_sizes is None
            else cluster_sizes
        )
        cluster_sizes = cluster_sizes.filter(col(cluster_by).isNotNull()).withColumn(
            "_n_slices", ceil(col("count") / slice_size)
        )
        sized_df = lookup_join(
            df, cluster_sizes.drop("count"), [cluster_by], spread_by=row_key
        )
        slice_cols = [cluster_by, "_slice"]
    sliced_df = sized_df.withColumn("_slice", salt(row_key, col("_n_slices")))
    slice_counts = None
    if cluster_by is not None:
        # Only multi-slice clusters need recounting. If there are none, Spark skips that scan.
        single_slice_counts = cluster_sizes.filter("_n_slices = 1").select(
            cluster_by, lit(0), "count"
        )
        slice_counts = single_slice_counts.union(
            sliced_df.filter("_n_slices > 1").groupBy(*slice_cols).count()
        ).toDF(*slice_cols, id_col)
    numbered_df = _running_totals_by_slice(
        sliced_df, [], slice_cols, [row_key], {id_col: lit(1)}, slice_counts
    )
    return numbered_df.select((col(id_col) + after).alias(id_col), *df.columns)


def _running_totals_by_slice(
    df: DataFrame,
    group_cols: Sequence[str],
    slice_cols: list[str],
    order_by: SortOrder,
    measures: dict[str, Column],
    slice_totals: DataFrame | None = None,
) -> DataFrame:
    """Compute running totals within each slice, then add the totals of all preceding slices in the group.

    Pass `slice_totals` to reuse precomputed per-slice sums.
    """
    keys = [*group_cols, *slice_cols]
    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*slice_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    if slice_totals is None:
        slice_totals = df.groupBy(*keys).agg(
            *(F.sum(value).alias(name) for name, value in measures.items())
        )
    offsets = slice_totals.select(
        *keys,
        *(
            F.sum(name).over(offset_window).alias(f"_carried_{name}")
            for name in measures
        ),
    )
    return (
        df.withColumns(
            {name: F.sum(value).over(slice_window) for name, value in measures.items()}
        )
        .join(offsets, keys)
        .withColumns(
            {
                name: col(name) + coalesce(f"_carried_{name}", lit(0))
                for name in measures
            }
        )
        .drop(*(f"_carried_{name}" for name in measures))
    )
