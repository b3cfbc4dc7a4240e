"""Load payments into the fact table: atomically per delivery, row by row with a quarantine, or as a merge."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    inline,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from riskloom.config import TIME_ORIGIN
from riskloom.functions.event_time import with_event_time
from riskloom.functions.money import sum_money
from riskloom.operators.joins import is_broadcastable, lookup_join
from riskloom.operators.ranking import first_per_group, running_totals
from riskloom.schemas import BIGINT, PAYMENT_KEY, RAW_PAYMENT, STRING, build_schema
from riskloom.session import (
    checkpoint,
    run_concurrently,
    materialize,
    get_rows_per_commit,
)
from riskloom.warehouse import rules
from riskloom.warehouse.bridge import read_matchable_facts
from riskloom.warehouse.dimensions import ARRIVAL_ORDER, add_areas, upsert_customers
from riskloom.warehouse.store import (
    DATE_COLUMN,
    Snapshot,
    Table,
    Transaction,
    Warehouse,
)
from riskloom.warehouse.tables import AREAS, FACTS

SOURCE_ROW_KEY = ["delivery_id", "source_row_id"]

# One row per received version of a delivery, distinguished by `row_digest`. At most one version is loaded.
DELIVERIES = Table(
    "deliveries",
    build_schema(
        delivery_id=STRING,
        status=STRING,
        failed_stage=STRING,
        n_rows=BIGINT,
        n_dropped=BIGINT,
        row_digest=BIGINT,
    ),
)
# Keys of all loaded, dropped or quarantined rows. They are retained even after the matching facts are deleted.
RECEIVED_ROWS = Table(
    "received_rows", build_schema(delivery_id=STRING, source_row_id=BIGINT)
)
REJECTED_PAYMENTS = Table(
    "rejected_payments",
    build_schema(RAW_PAYMENT, outcome=STRING, reason=STRING),
    sparse=True,
)


def with_delivery_columns(payments: DataFrame) -> DataFrame:
    """Add `delivery_id` and the sort key `delivery_no`, treating each `delivery_date` as one delivery."""
    delivery_date = col("delivery_date")
    return payments.withColumns(
        {"delivery_id": delivery_date.cast("string"), "delivery_no": delivery_date}
    )


def store_payments(
    changes: Transaction,
    payments: DataFrame,
    arrival: tuple[str, ...] = ARRIVAL_ORDER,
    keep_newer: bool = False,
) -> DataFrame:
    """Write validated payments to the star schema and return the inserted facts.

    Rows missing a required value produce no fact, but still update the area and customer dimensions.
    """

    def write_facts() -> DataFrame:
        dated_payments = with_event_time(payments, changes.warehouse.time_origin)
        # A single scan yields both the distinct areas and the number of ids to allocate per date.
        counts = checkpoint(
            dated_payments.groupBy("geo_area", DATE_COLUMN).agg(
                count_if(rules.has_required_values()).alias("n_kept")
            )
        )
        add_areas(changes, counts)
        areas = changes.read(AREAS).withColumnRenamed("geo_area_name", "geo_area")
        broadcast_areas = is_broadcastable(areas)
        counts = lookup_join(
            counts, areas, ["geo_area"], spread_by=DATE_COLUMN, small=broadcast_areas
        )
        counts_by_date = counts.groupBy(DATE_COLUMN).agg(F.sum("n_kept").alias("count"))
        facts = lookup_join(
            dated_payments.filter(rules.has_required_values()),
            areas,
            ["geo_area"],
            spread_by="source_row_id",
            small=broadcast_areas,
        )
        facts = facts.withColumns(
            {name: col(name) == 1 for name in ("is_3ds", "is_tokenized")}
        )
        return changes.insert(FACTS, facts, "source_row_id", counts_by_date)

    def write_customers() -> None:
        upsert_customers(changes, payments, arrival, keep_newer)

    return run_concurrently(changes.spark, [write_facts, write_customers])[0]


def _row_count_aggs() -> list[Column]:
    return [
        F.count("*").alias("n_rows"),
        count_if(~rules.has_required_values()).alias("n_dropped"),
        bit_xor(xxhash64("source_row_id")).alias("row_digest"),
    ]


def _row_count_merge_aggs() -> list[Column]:
    return [
        *(F.sum(name).alias(name) for name in ("n_rows", "n_dropped")),
        bit_xor("row_digest").alias("row_digest"),
    ]


def _encode_customer_attributes() -> Column:
    """Encode valid customer attributes as one integer, so that a customer has a conflict if and only if min != max."""
    return when(
        rules.has_valid_customer(),
        col("age") * 2 + (col("customer_type") == "LOCAL").cast("int"),
    )


def validate_deliveries(
    payments: DataFrame, origin: datetime = TIME_ORIGIN
) -> DataFrame:
    """Return the `status`, first `failed_stage` and row counts per `delivery_id`, computed in a single scan."""
    has_customer_id = col("customer_id").isNotNull()
    attributes = _encode_customer_attributes()
    per_customer = payments.groupBy("delivery_id", "delivery_no", "customer_id").agg(
        *_row_count_aggs(),
        bool_or(rules.staging_violation().isNotNull()).alias("staging"),
        (
            bool_or(has_customer_id & attributes.isNull())
            | (F.min(attributes) != F.max(attributes))
        ).alias("customer"),
        bool_or(rules.has_required_values() & ~rules.is_loadable(origin)).alias("fact"),
    )
    failed_stage = coalesce(
        *(when(bool_or(stage), stage) for stage in ("staging", "customer", "fact"))
    )
    return per_customer.groupBy("delivery_id", "delivery_no").agg(
        when(failed_stage.isNull(), "loaded").otherwise("refused").alias("status"),
        failed_stage.alias("failed_stage"),
        *_row_count_merge_aggs(),
    )


def explain_rejections(
    payments: DataFrame,
    validation_results: DataFrame,
    position_column: str,
    origin: datetime = TIME_ORIGIN,
) -> DataFrame:
    """Return the failing row count (`n_bad`) and first failure (`first_bad`, `reason`) per rejected `delivery_id`.

    Rows are ordered by `position_column`. If a customer has conflicting attributes, all rows involved count as failing.
    """
    rejected = validation_results.filter("status = 'refused'").select(
        "delivery_id", "failed_stage"
    )
    stage = col("failed_stage")
    attributes = _encode_customer_attributes()
    violation = concat(lit("invalid "), rules.stage_violation(stage, origin))
    is_conflict = (stage == "customer") & (F.min(attributes) != F.max(attributes))

    def build_error(count: Column, first_position: Column, reason: Column) -> Column:
        return struct(
            count.alias("n_bad"),
            first_position.alias("first_bad"),
            reason.alias("reason"),
        )

    violation_position, attributes_position = (
        when(value.isNotNull(), col(position_column))
        for value in (violation, attributes)
    )
    errors = array(
        build_error(
            F.count(violation),
            F.min(violation_position),
            min_by(violation, violation_position),
        ),
        when(
            is_conflict,
            build_error(
                F.count(attributes),
                F.min(attributes_position),
                lit("conflicting customer"),
            ),
        ),
    )
    return (
        lookup_join(payments, rejected, ["delivery_id"], spread_by="source_row_id")
        .groupBy("delivery_id", "failed_stage", "customer_id")
        .agg(errors.alias("problems"))
        .select("delivery_id", inline("problems"))
        .groupBy("delivery_id")
        .agg(
            build_error(
                F.sum("n_bad"), F.min("first_bad"), min_by("reason", "first_bad")
            ).alias("problem")
        )
        .select("delivery_id", "problem.*")
    )


def _filter_by_deliveries(df: DataFrame, deliveries: DataFrame) -> DataFrame:
    return lookup_join(
        df,
        deliveries.select("delivery_id"),
        ["delivery_id"],
        "semi",
        spread_by="source_row_id",
    )


def filter_to_payment_deliveries(df: DataFrame, payments: DataFrame) -> DataFrame:
    """Filter `df` to rows whose `delivery_id` appears in `payments`."""
    return _filter_by_deliveries(
        df, checkpoint(payments.select("delivery_id").distinct())
    )


def exclude_processed_rows(payments: DataFrame, processed: DataFrame) -> DataFrame:
    """Return payments whose delivery and row id are not in `processed`. Avoids the shuffle if all deliveries are new."""
    processed_keys = filter_to_payment_deliveries(processed, payments)
    return (
        payments
        if processed_keys.isEmpty()
        else materialize(
            payments.join(processed_keys, SOURCE_ROW_KEY, "anti"), "new-rows"
        )
    )


def _validate_new_deliveries(snapshot: Snapshot, payments: DataFrame) -> DataFrame:
    """Return validation results for deliveries not previously received with the same rows.

    Deliveries are validated independently, so one scan covers them all. A loaded delivery that is resent with different
    rows cannot be loaded in full and is rejected as `changed`; use `load_with_quarantine` to load its new rows.
    """
    delivery_log = snapshot.read(DELIVERIES)
    status_overrides = delivery_log.filter("status = 'loaded'").selectExpr(
        "delivery_id", "'refused' AS again", "'changed' AS change"
    )
    return (
        validate_deliveries(payments, snapshot.warehouse.time_origin)
        .join(delivery_log, ["delivery_id", "n_rows", "row_digest"], "anti")
        .join(status_overrides, "delivery_id", "left")
        .withColumns(
            {
                "status": coalesce("again", "status"),
                "failed_stage": coalesce("change", "failed_stage"),
            }
        )
        .drop("again", "change")
    )


def _apply_validation_results(
    changes: Transaction, payments: DataFrame, validation_results: DataFrame
) -> None:
    """Record the validation results and store the accepted deliveries, as if sequentially in `delivery_no` order."""
    accepted = validation_results.filter("status = 'loaded'")
    write_tasks = [lambda: changes.append(DELIVERIES, validation_results)]
    if not accepted.isEmpty():
        accepted_rows = _filter_by_deliveries(payments, accepted)
        arrival = ("delivery_no", *SOURCE_ROW_KEY)
        write_tasks += [
            lambda: store_payments(changes, accepted_rows, arrival),
            lambda: changes.append(RECEIVED_ROWS, accepted_rows),
        ]
    run_concurrently(changes.spark, write_tasks)


def write_deliveries(changes: Transaction, payments: DataFrame) -> None:
    """Like `load_deliveries`, but within the caller's transaction."""
    validation_results = checkpoint(_validate_new_deliveries(changes, payments))
    if not validation_results.isEmpty():
        _apply_validation_results(changes, payments, validation_results)


def load_deliveries(
    warehouse: Warehouse,
    payments: DataFrame,
    rows_per_commit: int | None = None,
    before_commit: Callable[[DataFrame], None] | None = None,
) -> None:
    """Load each delivery atomically. Safe to retry after an interruption: recorded deliveries are skipped.

    Deliveries are committed in order, in batches of about `rows_per_commit` rows, so earlier batches survive a failure.
    `before_commit` receives a batch's validation results once its files are written, and may raise to abort the commit.
    """
    validation_results = checkpoint(
        _validate_new_deliveries(warehouse.snapshot(), payments)
    )
    cumulative_counts = running_totals(
        validation_results, ["delivery_no", "delivery_id"], {"n_so_far": col("n_rows")}
    )
    batch_expr = expr(
        f"(n_so_far - n_rows) div {rows_per_commit or get_rows_per_commit(warehouse.spark)}"
    )
    batched_results = checkpoint(cumulative_counts.withColumn("group", batch_expr))
    delivery_no = col("delivery_no")
    for batch_id, first, last in sorted(
        batched_results.groupBy("group")
        .agg(F.min(delivery_no), F.max(delivery_no))
        .collect()
    ):
        batch = batched_results.filter(col("group") == batch_id)
        with warehouse.transaction() as txn:
            # The range filter is pushed down to the scan, which skips the row groups of other batches.
            _apply_validation_results(
                txn,
                payments.filter(
                    delivery_no.isNull() | delivery_no.between(first, last)
                ),
                batch,
            )
            if before_commit:
                before_commit(batch)


def build_delivery_report(snapshot: Snapshot) -> DataFrame:
    """Return the delivery log with each delivery's actual `n_facts` and `total_amount` from the fact table."""
    fact_totals = (
        snapshot.read_written(FACTS)
        .groupBy("delivery_id")
        .agg(
            lit("loaded").alias("status"),
            F.count("*").alias("n_facts"),
            sum_money("amount").alias("total_amount"),
        )
    )
    report = (
        snapshot.read(DELIVERIES)
        .drop("row_digest")
        .join(fact_totals, ["delivery_id", "status"], "left")
    )
    return report.withColumns(
        {name: coalesce(name, lit(0)) for name in ("n_facts", "total_amount")}
    )


def load_rows(
    changes: Transaction, payments: DataFrame, keep_newer: bool = False
) -> None:
    """Load valid payments, and write the rest unchanged to `rejected_payments` with a rejection reason."""
    origin = changes.warehouse.time_origin
    loadable = with_delivery_columns(payments.filter(rules.is_loadable(origin)))
    run_concurrently(
        changes.spark,
        [
            lambda: store_payments(changes, loadable, keep_newer=keep_newer),
            lambda: changes.append(
                REJECTED_PAYMENTS, rules.rejected_payments(payments, origin)
            ),
            lambda: changes.append(RECEIVED_ROWS, with_delivery_columns(payments)),
        ],
    )


def load_with_quarantine(warehouse: Warehouse, payments: DataFrame) -> None:
    """Apply `load_rows` to all unprocessed rows, whether their delivery is new, rejected or resent with extra rows."""
    with warehouse.transaction() as txn:
        pending = exclude_processed_rows(
            with_delivery_columns(payments), txn.read(RECEIVED_ROWS)
        )
        pending_counts = checkpoint(
            pending.groupBy("delivery_id", lit("loaded").alias("status")).agg(
                *_row_count_aggs()
            )
        )
        if not pending_counts.isEmpty():
            load_rows(txn, pending)
            delivery_log = txn.read(DELIVERIES)
            loaded = delivery_log.filter("status = 'loaded'").unionByName(
                pending_counts, allowMissingColumns=True
            )
            loaded = loaded.groupBy("delivery_id", "status", "failed_stage").agg(
                *_row_count_merge_aggs()
            )
            still_rejected = delivery_log.filter("status = 'refused'").join(
                pending_counts, "delivery_id", "anti"
            )
            txn.replace(DELIVERIES, loaded.unionByName(still_rejected))


def build_rejection_report(snapshot: Snapshot) -> DataFrame:
    """Count dropped and quarantined rows by reason."""
    return (
        snapshot.read(REJECTED_PAYMENTS)
        .groupBy("outcome", "reason")
        .agg(F.count("*").alias("n_rows"))
    )


def merge_payments(warehouse: Warehouse, payments: DataFrame) -> DataFrame:
    """Deduplicate payments, insert those not already stored, and return each loadable row's `outcome`."""
    loadable = payments.filter(rules.is_loadable(warehouse.time_origin))
    with warehouse.transaction() as txn:
        outcomes = materialize(
            _compute_merge_outcomes(loadable, read_matchable_facts(txn, loadable)),
            "merge-outcomes",
        )
        inserted = outcomes.filter("outcome = 'inserted'")
        if not inserted.isEmpty():
            new_rows = materialize(
                loadable.join(inserted, "source_row_id", "semi"), "new-payments"
            )
            store_payments(txn, with_delivery_columns(new_rows))
    return outcomes


def _compute_merge_outcomes(loadable: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each row's merge outcome. Both sides are deduplicated by payment key first to avoid join fan-out."""
    incoming = loadable.select(*ARRIVAL_ORDER, *PAYMENT_KEY)
    first_rows = first_per_group(incoming, PAYMENT_KEY, ARRIVAL_ORDER).select(
        *PAYMENT_KEY, col("source_row_id").alias("first_row_id")
    )
    stored_ids = facts.groupBy(*PAYMENT_KEY).agg(
        F.min("transaction_id").alias("stored_id")
    )
    per_payment = checkpoint(first_rows.join(stored_ids, PAYMENT_KEY, "left"))
    is_new = col("stored_id").isNull()
    return lookup_join(
        incoming, per_payment, PAYMENT_KEY, spread_by="source_row_id"
    ).select(
        "source_row_id",
        when(~is_new, "already_stored")
        .when(col("source_row_id") == col("first_row_id"), "inserted")
        .otherwise("repeat")
        .alias("outcome"),
        col("stored_id").alias("stored_transaction_id"),
        when(is_new, col("first_row_id")).alias("inserted_row_id"),
    )
