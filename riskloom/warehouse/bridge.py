"""The scoring bridge: matches payment rows that have no transaction id to stored facts."""

import math
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, isnan, lit, sign, when

from riskloom.functions.event_time import has_event_time, with_event_time
from riskloom.operators.integrity import all_not_null
from riskloom.operators.joins import count_rows_per_key, join_many_to_many
from riskloom.schemas import FACT_KEY, PAYMENT_KEY
from riskloom.warehouse.store import DATE_COLUMN, Transaction, count_rows_by_date
from riskloom.warehouse.tables import FACTS

BRIDGE_COLUMNS = [*FACT_KEY, *PAYMENT_KEY, "transaction_type", "geo_area_id"]
DATES_CONSISTENT_MARKER = "the dates of all facts follow from their times"
# Above this limit the closest time ranges are merged, which reads more facts but keeps the predicate short.
MAX_TIME_RANGES = 32


def select_bridge_columns(facts: DataFrame) -> DataFrame:
    return facts.select(*BRIDGE_COLUMNS)


def filter_to_payment_days(facts: DataFrame, payments: DataFrame) -> DataFrame:
    """Filter `facts` to the daily time ranges covered by `payments`.

    A file covers days while the warehouse covers years. Predicate pushdown skips the other days' row groups.
    Times outside the supported calendar get their own ranges, so that they don't widen the others.
    """
    seconds = col("time_seconds")
    day = when(has_event_time(), floor(seconds / 86_400))
    by_day = payments.filter(seconds.isNotNull()).groupBy(day, sign(seconds))
    daily_bounds = by_day.agg(F.min(seconds), F.max(seconds)).collect()
    ranges = sorted(
        (first, last) for _, _, first, last in daily_bounds if not math.isnan(first)
    )
    widest_gaps = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )[: MAX_TIME_RANGES - 1]
    split_indices = sorted({0, *widest_gaps, len(ranges)})
    predicates = [
        seconds.between(ranges[start][0], ranges[stop - 1][1])
        for start, stop in pairwise(split_indices)
    ]
    filtered = facts.filter(reduce(or_, predicates, lit(False)))
    # File statistics don't cover NaN, so checking for it in the same predicate would prevent pushdown entirely.
    return (
        filtered
        if len(ranges) == len(daily_bounds)
        else filtered.union(facts.filter(isnan(seconds)))
    )


def read_matchable_facts(txn: Transaction, payments: DataFrame) -> DataFrame:
    """Read the fact partitions for the dates in `payments`, without listing other partitions.

    Loads derive each date from the event time. Imported facts are checked once for consistency with that rule; on a
    mismatch, all partitions are read.
    """
    origin = txn.warehouse.time_origin
    if DATES_CONSISTENT_MARKER not in txn.marks:
        derived = with_event_time(
            txn.read(FACTS).withColumnRenamed(DATE_COLUMN, "stored_date"), origin
        )
        txn.marks[DATES_CONSISTENT_MARKER] = derived.filter(
            f"NOT stored_date <=> {DATE_COLUMN}"
        ).isEmpty()
    if txn.marks[DATES_CONSISTENT_MARKER]:
        return txn.read(FACTS, count_rows_by_date(with_event_time(payments, origin)))
    return filter_to_payment_days(txn.read(FACTS), payments)


def match_rows(payments: DataFrame, facts: DataFrame, row_id: str) -> DataFrame:
    """Join payments to facts on time, customer and amount. `is_ambiguous` flags matches that aren't one-to-one."""
    bridge = select_bridge_columns(filter_to_payment_days(facts, payments))
    pairs = join_many_to_many(
        payments.select(row_id, *PAYMENT_KEY),
        bridge,
        PAYMENT_KEY,
        row_id,
        "transaction_id",
    )
    return pairs.select(
        row_id, *BRIDGE_COLUMNS, expr("n_left > 1 OR n_right > 1").alias("is_ambiguous")
    )


def audit_matches(payments: DataFrame, facts: DataFrame) -> DataFrame:
    """Return a one-row summary of unmatched rows and join fan-out. Pairs are counted without being materialized."""
    n_rows = col("n_left")
    n_facts = col("n_right")
    is_matched = all_not_null(PAYMENT_KEY) & (n_rows > 0) & (n_facts > 0)

    def sum_if(value: Column, condition: Column | bool = True) -> Column:
        return coalesce(F.sum(when(lit(condition), value)), lit(0))

    return count_rows_per_key(payments, facts, PAYMENT_KEY).agg(
        sum_if(n_rows).alias("n_file_rows"),
        sum_if(n_facts).alias("n_bridge_rows"),
        sum_if(n_rows * n_facts, is_matched).alias("n_pairs"),
        sum_if(n_rows, is_matched).alias("n_matched_rows"),
        sum_if(n_rows, ~is_matched).alias("n_unmatched_rows"),
        sum_if(n_facts, is_matched & (n_rows == 1)).alias("n_insertable"),
        sum_if(n_facts, is_matched & (n_rows > 1)).alias("n_ambiguous_facts"),
    )
