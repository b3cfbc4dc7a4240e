"""Skew-aware joins that broadcast when a table is small enough and salt hot keys otherwise."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from riskloom.session import checkpoint, max_broadcast_rows, rows_per_slice

KEY_SAMPLE_FRACTION = 0.01


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether `df` is within the broadcast row limit.

    The check reads no columns and needs no shuffle: partitions are scanned incrementally until the limit is exceeded.
    """
    limit = max_broadcast_rows(df.sparkSession)
    return len(df.select().take(limit + 1)) <= limit


def salt(spread_by: str, n_salts: Column | int) -> Column:
    """Return a deterministic salt in `[0, n_salts)`, so a retried task sends each row to the same partition."""
    return pmod(xxhash64(spread_by), n_salts).cast("int")


def explode_salts(n_salts: Column) -> Column:
    """Replicate the row once for each possible `salt` value."""
    return explode(sequence(lit(0), n_salts.cast("int") - 1))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str = "inner",
    *,
    spread_by: str,
    small: bool | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to a stored or checkpointed `lookup_df` with one row per key.

    A small lookup table is broadcast. Otherwise hot keys are detected by sampling and salted on `spread_by`, and
    their lookup rows are replicated per salt. Sampling only affects partitioning; the result matches a plain join.
    `how` is `inner`, `left`, `semi` or `anti`. When joining to the same table several times, pass
    `is_broadcastable(lookup_df)` as `small` to avoid repeating the size check.
    """
    if is_broadcastable(lookup_df) if small is None else small:
        return df.join(broadcast(lookup_df), keys, how)

    sampled_keys = df.select(*keys).sample(KEY_SAMPLE_FRACTION, seed=0)
    samples_per_salt = KEY_SAMPLE_FRACTION * rows_per_slice(df.sparkSession)
    hot_keys = checkpoint(
        sampled_keys.groupBy(xxhash64(*keys).alias("_key_hash"))
        .agg(ceil(count("*") / samples_per_salt).alias("_n_salts"))
        .filter("_n_salts > 1")
    )
    if hot_keys.isEmpty():
        return df.join(lookup_df, keys, how)
    hot_keys = broadcast(hot_keys) if is_broadcastable(hot_keys) else hot_keys

    def with_salt(side: DataFrame, salt_expr: Column) -> DataFrame:
        joined_df = side.withColumn("_key_hash", xxhash64(*keys)).join(
            hot_keys, "_key_hash", "left"
        )
        return joined_df.select(*side.columns, salt_expr.alias("_salt"))

    n_salts = coalesce("_n_salts", lit(1))
    salted_df = with_salt(df, salt(spread_by, n_salts))
    replicated_df = with_salt(lookup_df, explode_salts(n_salts))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def count_rows_per_key(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Count each side's rows per key as `n_left` and `n_right`, using one shuffle with partial aggregation."""
    tagged_df = left.select(*keys, lit(True).alias("_left")).union(
        right.select(*keys, lit(False))
    )
    return tagged_df.groupBy(*keys).agg(
        count_if("_left").alias("n_left"), count_if(~col("_left")).alias("n_right")
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: list[str], left_id: str, right_id: str
) -> DataFrame:
    """Inner join on keys with duplicates on both sides, adding the per-key row counts `n_left` and `n_right`.

    Both sides are salted to split each duplicate key's cross product into square blocks that are joined independently.
    Spark's built-in skew handling is based on input size, so it misses keys that are only large in the join output.
    """
    block_size = 4 * math.isqrt(rows_per_slice(left.sparkSession))
    left, right = (
        side.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        for side in (left, right)
    )
    duplicate_keys = checkpoint(
        count_rows_per_key(left, right, keys).filter(
            "least(n_left, n_right) > 0 AND n_left + n_right > 2"
        )
    )
    default_counts = {"n_left": 1, "n_right": 1}
    n_left_salts = ceil(col("n_left") / block_size)
    n_right_salts = ceil(col("n_right") / block_size)
    left = (
        lookup_join(left, duplicate_keys, keys, "left", spread_by=left_id)
        .fillna(default_counts)
        .select(
            "*",
            salt(left_id, n_left_salts).alias("_row"),
            explode_salts(n_right_salts).alias("_column"),
        )
    )
    right = (
        lookup_join(right, duplicate_keys, keys, "left", spread_by=right_id)
        .fillna(default_counts)
        .select(
            *right.columns,
            explode_salts(n_left_salts).alias("_row"),
            salt(right_id, n_right_salts).alias("_column"),
        )
    )
    return left.join(right.hint("merge"), [*keys, "_row", "_column"]).drop(
        "_row", "_column"
    )
