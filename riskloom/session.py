"""Spark session setup, runtime settings, shared temporary storage and concurrent job submission."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def build_session(
    app_name: str = "riskloom", master: str | None = None, conf: dict | None = None
) -> SparkSession:
    """Build a session with the settings the jobs are tuned for. The jobs also run correctly in any other session."""
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        **(conf or {}),
    }
    builder = SparkSession.builder.appName(app_name).config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count of a broadcast table."""
    return int(spark.conf.get("spark.riskloom.maxBroadcastRows", "200000"))


def rows_per_slice(spark: SparkSession) -> int:
    """Return the target number of rows per slice when splitting a skewed key, date or file."""
    return int(spark.conf.get("spark.riskloom.rowsPerSlice", "200000"))


def get_rows_per_commit(spark: SparkSession) -> int:
    """Return the target number of rows per load commit, which bounds the work lost to an interruption."""
    return int(spark.conf.get("spark.riskloom.rowsPerCommit", "500000000"))


def get_files_per_commit(spark: SparkSession) -> int:
    """Return the maximum number of input files staged at a time."""
    return int(spark.conf.get("spark.riskloom.filesPerCommit", "10000"))


def get_folders_per_compaction(spark: SparkSession) -> int:
    """Return how many appended folders of a table or date partition are compacted into one."""
    return max(2, int(spark.conf.get("spark.riskloom.foldersPerMerge", "32")))


def get_bytes_per_batch(spark: SparkSession) -> int:
    """Return the maximum bytes per micro-batch when streaming a stored table. A single larger file can exceed it."""
    return int(spark.conf.get("spark.riskloom.bytesPerBatch", str(16 << 30)))


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which all executors reach and none takes with it."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        is_local = sc.master == "local" or sc.master.startswith("local[")
        if not configured_dir and not is_local:
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="riskloom-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, preserving its partitioning. The result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    # `toDF` assigns new expression IDs. Without them Spark can fail to join the result back to its source.
    return rows.toDF(*rows.columns).checkpoint()


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write `rows` to Parquet and read it back. Unlike a checkpoint, this allows column pruning on later reads."""
    path = new_temp_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_local_df(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows. Uses Arrow so that reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema).coalesce(1)


def compute_task_count(
    spark: SparkSession, n_rows: int, min_rows: int, max_rows: int
) -> int:
    """Return the task count for CPU-bound work: one per core, provided each gets `min_rows` to `max_rows` rows."""
    parallelism = min(spark.sparkContext.defaultParallelism, n_rows // min_rows)
    return max(1, parallelism, math.ceil(n_rows / max_rows))


def ensure_min_partitions(rows: DataFrame, row_id: str) -> DataFrame:
    """Repartition by `row_id` if there are fewer partitions than cores. Use before CPU-heavy work."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() >= n_cores
        else rows.repartition(n_cores, row_id)
    )


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently to use idle cores. Return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
