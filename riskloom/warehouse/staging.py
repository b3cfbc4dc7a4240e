"""Ingest delivered CSV files into the staging table and load them into the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, min_by, when

from riskloom.operators.joins import lookup_join
from riskloom.schemas import BIGINT, STRING, build_schema
from riskloom.session import checkpoint, get_files_per_commit, create_local_df
from riskloom.sources import payment_csv
from riskloom.warehouse.loading import DELIVERIES, explain_rejections, load_deliveries
from riskloom.warehouse.rules import staging_violation
from riskloom.warehouse.store import Snapshot, Table, Transaction, Warehouse
from riskloom.warehouse.tables import STAGING

# `reason` describes the error on the first bad line, and is null for successfully staged files.
CSV_FILES = Table(
    "csv_files",
    build_schema(
        file_id=BIGINT,
        file_name=STRING,
        n_lines=BIGINT,
        n_bad_lines=BIGINT,
        first_bad_line=BIGINT,
        reason=STRING,
    ),
)
# The same error details for files that passed staging but were rejected during the load.
LOAD_REJECTIONS = Table(
    "load_refusals",
    build_schema(delivery_id=STRING, n_bad=BIGINT, first_bad=BIGINT, reason=STRING),
)


def stage_files(warehouse: Warehouse, folder: str) -> None:
    """Stage the files in `folder` in bounded batches, mapping columns by position. One bad line rejects the whole file.

    Every file is recorded by name in `csv_files` and never reprocessed, so a corrected file needs a new name.
    """
    source = payment_csv.CsvFolder(warehouse.spark, folder)
    batch_size = get_files_per_commit(warehouse.spark)
    source_files = checkpoint(source.files())
    while True:
        with warehouse.transaction() as txn:
            new_files = source_files.join(txn.read(CSV_FILES), "file_name", "anti")
            batch = new_files.orderBy(*payment_csv.FILE_COLUMNS).take(batch_size)
            if batch:
                lines = payment_csv.read_by_position(
                    source, [file.file_name for file in batch]
                )
                _stage_group(
                    txn, create_local_df(txn.spark, batch, new_files.schema), lines
                )
        if len(batch) < batch_size:
            return


def _stage_group(txn: Transaction, files: DataFrame, lines: DataFrame) -> None:
    error = coalesce("problem", concat(lit("invalid "), staging_violation()))
    counts_by_error = lines.groupBy("file_name", error.alias("problem")).agg(
        count("*").alias("count"), F.min("line_no").alias("first_line")
    )
    bad_line = when(col("problem").isNotNull(), col("first_line"))
    validation_results = counts_by_error.groupBy("file_name").agg(
        F.sum("count").alias("n_lines"),
        F.sum(when(col("problem").isNotNull(), col("count"))).alias("n_bad_lines"),
        F.min(bad_line).alias("first_bad_line"),
        min_by("problem", bad_line).alias("reason"),
    )
    file_results = files.join(validation_results, "file_name", "left")
    recorded_files = txn.append(
        CSV_FILES, file_results.fillna(0, ["n_lines", "n_bad_lines"])
    )
    accepted_files = recorded_files.filter("reason IS NULL").select("file_name")
    txn.append(
        STAGING,
        lookup_join(lines, accepted_files, ["file_name"], "semi", spread_by="line_id"),
    )


def load_staged(warehouse: Warehouse) -> None:
    """Load each staged file as one delivery, by ascending `file_id`, then truncate the staging table."""
    if not warehouse.snapshot().holds_files(STAGING):
        return
    column_mapping = {
        "file_name": "delivery_id",
        "file_id": "delivery_no",
        "line_id": "source_row_id",
    }
    staged = warehouse.read(STAGING).withColumnsRenamed(column_mapping)
    load_deliveries(warehouse, staged)
    with warehouse.transaction() as txn:
        rejections = explain_rejections(
            staged, txn.read(DELIVERIES), "line_no", warehouse.time_origin
        )
        txn.append(LOAD_REJECTIONS, rejections)
        txn.truncate(STAGING)


def build_file_report(snapshot: Snapshot) -> DataFrame:
    """Return each file's `status` (`staged`, `loaded` or `refused`), with any failed stage, reason and bad line details."""
    rejections = snapshot.read(LOAD_REJECTIONS).withColumnRenamed(
        "reason", "load_reason"
    )
    load_results = snapshot.read(DELIVERIES).join(rejections, "delivery_id", "left")
    failed_staging = col("reason").isNotNull()
    return (
        snapshot.read(CSV_FILES)
        .join(
            load_results.withColumnRenamed("delivery_id", "file_name"),
            "file_name",
            "left",
        )
        .select(
            *payment_csv.FILE_COLUMNS,
            when(failed_staging, "refused")
            .otherwise(coalesce("status", lit("staged")))
            .alias("status"),
            when(failed_staging, "staging")
            .otherwise(col("failed_stage"))
            .alias("failed_stage"),
            coalesce("load_reason", "reason").alias("reason"),
            coalesce("first_bad", "first_bad_line").alias("first_bad_line"),
            "n_lines",
            coalesce("n_bad", "n_bad_lines").alias("n_bad_lines"),
            "n_dropped",
        )
    )
