"""Scratch storage for the intermediate tables of multi-step jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import new_temp_path
from riskloom.sources.publishing import get_size_bytes

BYTES_PER_FILE = 16 << 20
STEP_SETTINGS = {
    # Delete a step's shuffle files as soon as its table is written instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Fall back from whole-stage codegen when the generated method would be too large for the JVM to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


class ScratchStorage:
    """Materialise DataFrames in the cluster's shared storage to truncate lineage and survive executor loss.

    Tables created by `table` are deleted when the `with` block exits, so DataFrames used later must not depend on them.
    Set `sparse` when each task outputs only a few narrow rows. To avoid small files, the output is then repartitioned
    to a file count based on the size of the largest table so far.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._made: list[str] = []
        self._n_files = 2

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        for table_dir in self._made:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(table_dir)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def table(self, df: DataFrame, name: str, sparse: bool = False) -> DataFrame:
        """Materialise `df` as a temporary table that is deleted when the `with` block exits."""
        table_dir = new_temp_path(self.spark, name)
        self._made.append(table_dir)
        written_df = self._write(df, table_dir, sparse)
        self._n_files = max(
            self._n_files, get_size_bytes(self.spark, table_dir) // BYTES_PER_FILE
        )
        return written_df

    def result(self, df: DataFrame, name: str, sparse: bool = False) -> DataFrame:
        """Materialise `df` as a table that remains readable after the `with` block exits."""
        return self._write(df, new_temp_path(self.spark, name), sparse)

    def _write(self, df: DataFrame, table_dir: str, sparse: bool) -> DataFrame:
        with self.settings(STEP_SETTINGS):
            (df.repartition(self._n_files) if sparse else df).write.parquet(table_dir)
        return self.spark.read.schema(df.schema).parquet(table_dir)

    @contextmanager
    def settings(self, overrides: dict[str, str]) -> Iterator[None]:
        """Temporarily override the session configuration for tables written within the block."""
        previous_conf = {name: self.spark.conf.get(name, None) for name in overrides}
        try:
            for name, value in overrides.items():
                self.spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_conf.items():
                if value is None:
                    self.spark.conf.unset(name)
                else:
                    self.spark.conf.set(name, value)
