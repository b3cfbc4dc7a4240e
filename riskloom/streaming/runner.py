"""Streaming reads of stored tables and exactly-once writes to the warehouse."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from riskloom.session import get_bytes_per_batch, rows_per_slice
from riskloom.sources.publishing import (
    get_current_version_path,
    has_published_version,
    new_edition,
)
from riskloom.sources.tables import read_table, table_path
from riskloom.warehouse.store import Transaction, Warehouse

MIN_BATCHES = 3


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    work_dir: str,
    columns: Sequence[str] = ("*",),
    min_batches: int = MIN_BATCHES,
) -> DataFrame:
    """Stream `columns` of a table in `data_dir`, in micro-batches of up to `spark.riskloom.bytesPerBatch`.

    A small table still yields about `min_batches` batches. If it has fewer files than that, it is repartitioned into
    `work_dir`. This happens only once, so that a restarted stream sees the same files.
    """
    table = read_table(spark, data_dir, name).select(*columns)
    path = table_path(data_dir, name)
    if len(table.inputFiles()) < min_batches:
        staging_dir = f"{work_dir}/arrivals/{name}"
        if not has_published_version(spark, staging_dir):
            files_per_batch = table.count() // (min_batches * rows_per_slice(spark)) + 1
            with new_edition(spark, staging_dir) as version_path:
                table.repartition(min_batches * files_per_batch).write.parquet(
                    version_path
                )
        path = get_current_version_path(spark, staging_dir)
    n_files, max_file_bytes = (
        spark.read.load(path, "binaryFile").agg(count("*"), F.max("length")).first()
    )
    batch_bytes = min(
        get_bytes_per_batch(spark), max_file_bytes * math.ceil(n_files / min_batches)
    )
    return (
        spark.readStream.schema(table.schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def build_warehouse_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[Transaction, DataFrame], None],
) -> DataStreamWriter:
    """Build a writer that processes each micro-batch in one transaction, exactly once.

    Spark replays a batch whose completion it didn't record. The batch id is committed together with the data, so
    replays can be detected.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        last_batch_key = f"last batch of stream {query_id}"
        with warehouse.transaction() as txn:
            if batch_id > txn.marks.get(last_batch_key, -1):
                process_batch(txn, batch)
                txn.marks[last_batch_key] = batch_id
            else:
                # Evaluate the replayed batch anyway, or stateful operators won't update their state.
                batch.write.format("noop").mode("append").save()

    return stream.writeStream.foreachBatch(write_batch)


def run_available_now(writer: DataStreamWriter, checkpoint_location: str) -> None:
    """Process everything that has arrived since the last run with this checkpoint, then stop."""
    writer.option("checkpointLocation", checkpoint_location).trigger(
        availableNow=True
    ).start().awaitTermination()
