"""Readers for a corpus directory, which contains one `NAME.parquet` per table.

- `documents(doc_id, text, lang, source, n_chars)`
- `labels(doc_id, quality, toxic)`, for a subset of the documents
- `benchmark(item_id, text)`, the test items that must be excluded from training
- `conversations(conv_id, turn, role, text)`
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from riskloom.sources.publishing import get_size_bytes
from riskloom.sources.tables import table_path

# Spark's minimum input split size.
MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if the scan would produce too few partitions to use every core."""
    documents = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    has_few_files = len(documents.inputFiles()) < n_cores
    if (
        has_few_files
        and get_size_bytes(spark, table_path(data_dir, "documents"))
        < n_cores * MIN_SPLIT_BYTES
    ):
        return documents.repartition(n_cores, "doc_id")
    return documents


def is_held_out() -> Column:
    """Return whether `doc_id` is in the third of documents whose labels are held out for classifier evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())
