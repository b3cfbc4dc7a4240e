"""Incremental matching of a scoring row stream against a fact stream.

Either side may arrive first, with unbounded delay. A stream-stream join would keep every key in the state store
indefinitely and process a hot key in one task. Instead, seen keys are stored in a table partitioned by date. Each
batch reads only its own partitions and is aggregated by key. This matches every key that has no duplicates in
either stream within the batch; only rows with duplicate keys go through the many-to-many join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, count_if, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from riskloom.config import TIME_ORIGIN
from riskloom.functions.event_time import with_event_time
from riskloom.operators.integrity import all_not_null
from riskloom.operators.joins import is_broadcastable, join_many_to_many, lookup_join
from riskloom.schemas import (
    AMOUNT,
    BIGINT,
    DATE,
    DOUBLE,
    FACT_ID,
    FACT_KEY,
    PAYMENT_KEY,
    build_schema,
)
from riskloom.session import checkpoint
from riskloom.streaming.runner import build_warehouse_writer
from riskloom.warehouse.store import (
    DATE_COLUMN,
    Table,
    Transaction,
    Warehouse,
    count_rows_by_date,
)

MATCHES = Table(
    "scoring_matches", build_schema(build_schema(scoring_row_id=BIGINT), FACT_ID)
)
# Holds rows from both streams: facts have a null `scoring_row_id`, and scoring rows have a null fact id and date.
# `transaction_date` is derived from `time_seconds`, so equal keys always land in the same partition.
SEEN_KEYS = Table(
    "seen_payment_keys",
    build_schema(
        MATCHES.schema,
        fact_date=DATE,
        time_seconds=DOUBLE,
        customer_id=BIGINT,
        amount=AMOUNT,
    ),
    by_date=True,
)


def match_streams(
    scoring_rows: DataFrame, facts: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Append each matching pair to `scoring_matches` exactly once, in the batch where its second side arrives."""
    combined = scoring_rows.select("scoring_row_id", *PAYMENT_KEY).unionByName(
        facts.select(*FACT_KEY, *PAYMENT_KEY), allowMissingColumns=True
    )
    return build_warehouse_writer(
        combined.filter(all_not_null(PAYMENT_KEY)), warehouse, _process_match_batch
    )


def _process_match_batch(changes: Transaction, batch: DataFrame) -> None:
    dated = with_event_time(batch.withColumnRenamed(DATE_COLUMN, "fact_date"))
    dated = dated.withColumn(
        DATE_COLUMN, coalesce(DATE_COLUMN, lit(TIME_ORIGIN.date()))
    )
    incoming = checkpoint(dated.to(SEEN_KEYS.schema))
    new_keys = checkpoint(_aggregate_by_key(incoming))
    seen = checkpoint(
        _join_seen_with_new_keys(
            changes.read(SEEN_KEYS, count_rows_by_date(incoming)), new_keys
        )
    )
    changes.append(SEEN_KEYS, incoming)

    is_duplicate = expr("n_new_rows > 1 OR n_new_facts > 1")
    duplicates = _join_on_payment_key(
        incoming, new_keys.filter(is_duplicate).select(*PAYMENT_KEY), "semi"
    )
    unique_key_pairs = _match_unique_keys(
        seen.filter(~is_duplicate), new_keys.filter(~is_duplicate)
    )
    dup_key_pairs = _match_duplicate_keys(
        seen.filter(is_duplicate).select(*duplicates.columns), checkpoint(duplicates)
    )
    changes.append(MATCHES, unique_key_pairs.union(dup_key_pairs))


def _aggregate_by_key(incoming: DataFrame) -> DataFrame:
    """Count scoring rows and facts per key. When a side has exactly one row, the `new_*` columns identify it."""
    return incoming.groupBy(*PAYMENT_KEY).agg(
        count("scoring_row_id").alias("n_new_rows"),
        count_if(col("scoring_row_id").isNull()).alias("n_new_facts"),
        F.max("scoring_row_id").alias("new_row_id"),
        F.max("transaction_id").alias("new_fact_id"),
        F.max("fact_date").alias("new_fact_date"),
    )


def _join_on_payment_key(
    df: DataFrame, keys: DataFrame, how: str, small: bool | None = None
) -> DataFrame:
    df = df.withColumn("own_id", coalesce("scoring_row_id", "transaction_id"))
    return lookup_join(
        df, keys, PAYMENT_KEY, how, spread_by="own_id", small=small
    ).drop("own_id", DATE_COLUMN)


def _join_seen_with_new_keys(seen: DataFrame, new_keys: DataFrame) -> DataFrame:
    """Inner join previously seen rows to the batch's per-key aggregates in `new_keys`."""
    if is_broadcastable(new_keys):
        # Broadcast only the key columns. The semi joins reduce both sides to the keys they share.
        seen = checkpoint(
            _join_on_payment_key(
                seen, new_keys.select(*PAYMENT_KEY), "semi", small=True
            )
        )
        new_keys = new_keys.join(
            broadcast(seen.select(*PAYMENT_KEY).distinct()), PAYMENT_KEY, "semi"
        )
    return _join_on_payment_key(seen, new_keys, "inner", small=False)


def _match_unique_keys(seen: DataFrame, new_keys: DataFrame) -> DataFrame:
    """Match keys with at most one new row per side, both within the batch and against previously seen rows."""
    both_new = new_keys.filter("n_new_rows = 1 AND n_new_facts = 1")
    seen_scoring_rows = seen.filter("scoring_row_id IS NOT NULL AND n_new_facts = 1")
    seen_facts = seen.filter("scoring_row_id IS NULL AND n_new_rows = 1")
    return (
        both_new.select("new_row_id", "new_fact_id", "new_fact_date")
        .union(
            seen_scoring_rows.select("scoring_row_id", "new_fact_id", "new_fact_date")
        )
        .union(seen_facts.select("new_row_id", "transaction_id", "fact_date"))
        .toDF(*MATCHES.schema.names)
    )


def _match_duplicate_keys(seen: DataFrame, incoming: DataFrame) -> DataFrame:
    combined = seen.withColumn("is_new", lit(False)).union(
        incoming.withColumn("is_new", lit(True))
    )
    combined = combined.withColumn(DATE_COLUMN, col("fact_date"))
    # `with_new_row` is part of the join key: new scoring rows join to all facts, seen ones only to new facts.
    rows = combined.dropna(subset="scoring_row_id").selectExpr(
        "scoring_row_id", *PAYMENT_KEY, "is_new AS with_new_row"
    )
    facts = combined.filter("scoring_row_id IS NULL").selectExpr(
        *FACT_KEY,
        *PAYMENT_KEY,
        "explode(if(is_new, array(true, false), array(true))) AS with_new_row"
    )
    join_keys = [*PAYMENT_KEY, "with_new_row"]
    return join_many_to_many(
        rows, facts, join_keys, "scoring_row_id", "transaction_id"
    ).select(*MATCHES.schema.names)
