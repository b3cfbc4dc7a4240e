"""Streaming jobs that maintain each payment's latest score and the investigation queue.

A new score can replace one of any age, so the state is as large as the fact table. It is kept in date-partitioned
tables instead of the state store. Each batch reads only the affected partitions and writes only changed rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bitwise_not,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from riskloom.config import REVIEW_QUEUE_SIZE
from riskloom.operators.history import newest_first
from riskloom.operators.integrity import (
    all_not_null,
    first_failed_rule,
    find_orphan_keys,
)
from riskloom.operators.joins import lookup_join
from riskloom.operators.ranking import first_per_group
from riskloom.reports.loss import expected_loss, get_top_loss_candidates, latest_scores
from riskloom.reports.queue import QUEUE_COLUMNS, investigation_queue
from riskloom.schemas import (
    BOOLEAN,
    FACT_KEY,
    INCOMING_SCORE,
    MODEL_SCORE,
    QUEUE,
    STRING,
    build_schema,
)
from riskloom.session import checkpoint, run_concurrently
from riskloom.streaming.runner import build_warehouse_writer
from riskloom.warehouse.rules import has_valid_score
from riskloom.warehouse.score_runs import with_own_flag
from riskloom.warehouse.store import Table, Transaction, Warehouse, count_rows_by_date
from riskloom.warehouse.tables import AREAS, FACTS, MODEL_SCORES

LATEST_SCORES = Table(
    "latest_scores",
    build_schema(MODEL_SCORE, is_incoming=BOOLEAN),
    by_date=True,
    key=(*FACT_KEY,),
)
REJECTED_SCORES = Table(
    "rejected_scores", build_schema(INCOMING_SCORE, reason=STRING), sparse=True
)
QUEUE_SCORES = Table("queue_scores", MODEL_SCORE, by_date=True, key=(*FACT_KEY,))
QUEUE_BUFFER = Table("queue_reserve", QUEUE)
LIVE_QUEUE = Table("live_queue", QUEUE)

QUEUE_BUFFER_MULTIPLIER = 4
_BUFFER_COMPLETE_MARKER = "the queue's reserve holds every scored payment"


def merge_latest_scores(incoming: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert scores into `latest_scores`, seeded from the stored history. Invalid rows go to `rejected_scores`."""
    with warehouse.transaction() as txn:
        if not txn.holds_files(LATEST_SCORES):
            stored = latest_scores(txn.read(FACTS), txn.read(MODEL_SCORES))
            txn.replace(LATEST_SCORES, stored.withColumn("is_incoming", lit(False)))
    return build_warehouse_writer(incoming, warehouse, _merge_scores)


def _merge_scores(changes: Transaction, batch: DataFrame) -> None:
    orphans = find_orphan_keys(
        batch, changes.read(FACTS, count_rows_by_date(batch)), FACT_KEY
    )
    reason = first_failed_rule(
        {
            "invalid_score": has_valid_score(),
            "unknown_transaction": all_not_null(FACT_KEY) & col("n_rows").isNull(),
        }
    )
    # Add a row id, since duplicate rows are otherwise indistinguishable.
    indexed = batch.withColumn("place", monotonically_increasing_id())
    validated = lookup_join(
        indexed, checkpoint(orphans), FACT_KEY, "left", spread_by="place"
    ).withColumn("reason", reason)
    valid = with_own_flag(validated.filter("reason IS NULL")).select(
        *MODEL_SCORE.names, lit(True).alias("is_incoming")
    )
    # A total order keeps the result independent of arrival order and duplicates.
    precedence = [
        *newest_first(),
        asc("is_incoming"),
        desc("risk_score"),
        desc("threshold_used"),
    ]
    run_concurrently(
        changes.spark,
        [
            lambda: _upsert_latest_scores(changes, LATEST_SCORES, valid, precedence),
            lambda: changes.append(REJECTED_SCORES, validated.dropna(subset="reason")),
        ],
    )


def _upsert_latest_scores(
    changes: Transaction, table: Table, scores: DataFrame, precedence: list[Column]
) -> DataFrame:
    """Deduplicate `scores` by fact key, then upsert and return those that are new or supersede the stored score."""
    incoming = checkpoint(
        first_per_group(scores.select(*table.schema.names), FACT_KEY, precedence)
    )
    stored = changes.read_keys(table, incoming, count_rows_by_date(incoming))
    combined = stored.withColumn("is_new", lit(False)).union(
        incoming.withColumn("is_new", lit(True))
    )
    updates = checkpoint(
        first_per_group(combined, FACT_KEY, [*precedence, "is_new"])
        .filter("is_new")
        .drop("is_new")
    )
    changes.upsert(table, updates)
    return updates


def maintain_queue(
    scores: DataFrame, warehouse: Warehouse, size: int = REVIEW_QUEUE_SIZE
) -> DataStreamWriter:
    """Publish a complete `live_queue` after every batch of scores.

    A lowered score can promote a payment from outside the queue, so a larger top-k buffer is kept (Yi et al. 2003).
    Each batch recomputes expected loss only for changed payments. All payments are re-ranked only when the buffer
    drops below `size` rows.
    """

    def update_queue(changes: Transaction, batch: DataFrame) -> None:
        buffer_size = QUEUE_BUFFER_MULTIPLIER * size
        is_complete = changes.marks.get(
            _BUFFER_COMPLETE_MARKER, not changes.holds_files(QUEUE_SCORES)
        )
        updates = _upsert_latest_scores(changes, QUEUE_SCORES, batch, newest_first())
        buffer = checkpoint(
            investigation_queue(
                _get_candidates_above_cutoff(changes, updates, is_complete), buffer_size
            )
        )
        if not is_complete and buffer.count() < size:
            tables = map(changes.read, (FACTS, AREAS, QUEUE_SCORES))
            losses = get_top_loss_candidates(
                *tables, buffer_size, costs=warehouse.costs
            )
            buffer = checkpoint(investigation_queue(losses, buffer_size))
            is_complete = True
        changes.marks[_BUFFER_COMPLETE_MARKER] = (
            is_complete and buffer.count() < buffer_size
        )
        changes.replace(QUEUE_BUFFER, buffer)
        changes.replace(LIVE_QUEUE, buffer.filter(col("queue_rank") <= size))

    return build_warehouse_writer(scores, warehouse, update_queue)


def _get_candidates_above_cutoff(
    changes: Transaction, updates: DataFrame, is_buffer_complete: bool
) -> DataFrame:
    """Return the payments that rank at or above the previous buffer's last row, and so above all it excluded.

    No cutoff applies if the buffer held every scored payment.
    """
    buffer = changes.read(QUEUE_BUFFER)
    keys = updates.select(*FACT_KEY)
    facts = lookup_join(
        changes.read(FACTS, count_rows_by_date(updates)),
        keys,
        FACT_KEY,
        "semi",
        spread_by="transaction_id",
    )
    updated_losses = expected_loss(facts, changes.read(AREAS), updates)
    candidates = (
        buffer.join(keys, FACT_KEY, "anti")
        .select(*QUEUE_COLUMNS)
        .union(updated_losses.select(*QUEUE_COLUMNS))
    )
    if is_buffer_complete:
        return candidates
    sort_key = struct(
        "expected_loss_aed",
        "risk_score",
        bitwise_not("transaction_id").alias("id_reversed"),
    )
    cutoff = buffer.agg(F.min(sort_key)).first()[0]
    if cutoff is None:
        return candidates.limit(0)
    return candidates.filter(
        sort_key
        >= struct(*(lit(value).alias(name) for name, value in cutoff.asDict().items()))
    )
