"""Relational integrity constraints, implemented as set-based checks that return the violations."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all columns are non-null. Unlike `dropna`, it does not treat NaN as missing."""
    return reduce(
        lambda left, right: left & right, (col(name).isNotNull() for name in columns)
    )


def first_failed_rule(rules: dict[str, Column]) -> Column:
    """Return the name of the first rule that evaluates to false or null for the row, or null if all pass."""
    return coalesce(
        *(when(~rule.eqNullSafe(True), name) for name, rule in rules.items())
    )


def count_violations(
    df: DataFrame, required_cols: Sequence[str], domain_rules: dict[str, Column]
) -> DataFrame:
    """Count violations per `column_name` and `rule_kind` in one scan. Nulls violate `not_null`, never `domain`."""
    checks = [(name, "not_null", col(name).isNull()) for name in required_cols]
    checks += [(name, "domain", ~is_valid) for name, is_valid in domain_rules.items()]
    counts = [
        struct(
            lit(name).alias("column_name"),
            lit(kind).alias("rule_kind"),
            count_if(is_violation).alias("n_violations"),
        )
        for name, kind, is_violation in checks
    ]
    return df.agg(array(*counts).alias("rules")).select(inline("rules"))


def with_exists_flag(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether the row's key exists in `lookup_df`. Neither side may have hot keys."""
    joined_df = df.join(
        lookup_df.select(*keys, lit(True).alias(flag_col)), keys, "left"
    )
    return joined_df.withColumn(flag_col, col(flag_col).isNotNull())


def find_duplicate_keys(
    incoming_df: DataFrame, existing_df: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Return incoming keys that are duplicated or already exist, with `n_incoming`, `extra_aggs` and `already_stored`."""
    key_counts = (
        incoming_df.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(count("*").alias("n_incoming"), *extra_aggs)
    )
    return with_exists_flag(key_counts, existing_df, keys, "already_stored").filter(
        "n_incoming > 1 OR already_stored"
    )


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the fully non-null foreign keys in `child_df` that are missing from `parent_df`, with their `n_rows`."""
    key_counts = (
        child_df.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(count("*").alias("n_rows"))
    )
    return key_counts.join(parent_df.select(*keys), keys, "anti")


def count_orphans(
    child_df: DataFrame, parent_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Return a single-row summary of `child_df` with `n_rows`, `n_null_keys`, `n_orphan_rows` and `n_orphan_keys`.

    The child is aggregated to one row per key before the join to avoid skew. Parent keys must be unique.
    """
    key_counts = with_exists_flag(
        child_df.groupBy(*keys).count(), parent_df, keys, "has_parent"
    )
    is_orphan = all_not_null(keys) & ~col("has_parent")

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    return key_counts.agg(
        count_rows_where(lit(True)).alias("n_rows"),
        count_rows_where(~all_not_null(keys)).alias("n_null_keys"),
        count_rows_where(is_orphan).alias("n_orphan_rows"),
        count_if(is_orphan).alias("n_orphan_keys"),
    )
