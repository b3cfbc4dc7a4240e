"""Atomic publishing through versioned manifests.

Spark writes every output to a new folder. A small versioned JSON manifest, renamed into place afterwards, records
which folders are current. Readers see all of a change or none of it, a failed job leaves only unreferenced
folders, and nothing is ever overwritten or deleted.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import run_concurrently


class ConcurrentWriteError(RuntimeError):
    """Another job published first. None of this job's changes are visible, so it is safe to retry."""


class Manifests:
    """A folder's manifests, on any file system that Spark supports. The highest version is current."""

    def __init__(self, spark: SparkSession, folder: str):
        self._files, self._folder = _resolve_fs_and_path(spark, f"{folder}/_manifests")

    def latest(self) -> tuple[int, dict]:
        """Return the current version and its content, or `(0, {})` if nothing has been published."""
        version = self.latest_version()
        if version == 0:
            return 0, {}
        stream = self._files.open(self._file(version))
        try:
            return version, json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, version: int, content: dict) -> None:
        """Publish `content` as `version`, which must directly follow the version it was based on."""
        temp_path = self._folder.suffix(f"/draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if self._exists(version) or not self._files.rename(
            temp_path, self._file(version)
        ):
            raise ConcurrentWriteError(
                f"{self._file(version)} was published by another job"
            )

    def latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        low, high = 0, 1
        while self._exists(high):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._exists(mid) else (low, mid)
        return low

    def _exists(self, version: int) -> bool:
        return self._files.exists(self._file(version))

    def _file(self, version: int):
        return self._folder.suffix(f"/{version:010d}.json")


def _resolve_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop file system and fully qualified path for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, which is independent of the working directory."""
    return _resolve_fs_and_path(spark, path)[1].toString()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct subfolders of `folder`, or an empty list if it doesn't exist."""
    fs, path = _resolve_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(
        entry.getPath().getName()
        for entry in fs.listStatus(path)
        if entry.isDirectory()
    )


@contextmanager
def new_edition(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new path inside `folder` and publish it as the current version if the block succeeds."""
    manifests = Manifests(spark, folder)
    version = manifests.latest()[0] + 1
    name = f"edition-{version:06d}-{uuid.uuid4().hex[:8]}"
    yield f"{folder}/{name}"
    manifests.publish(version, {"edition": name})


def has_published_version(spark: SparkSession, folder: str) -> bool:
    return Manifests(spark, folder).latest()[0] > 0


def get_current_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest published version in `folder`."""
    version, manifest = Manifests(spark, folder).latest()
    if version == 0:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    return f"{folder}/{manifest['edition']}"


def write_tables(spark: SparkSession, path: str, tables: dict[str, DataFrame]) -> None:
    """Write each table as Parquet to `path/<name>`."""
    run_concurrently(
        spark,
        [partial(df.write.parquet, f"{path}/{name}") for name, df in tables.items()],
    )


def publish_tables(
    spark: SparkSession, folder: str, tables: dict[str, DataFrame]
) -> None:
    """Atomically publish `tables` as a new version of `folder`."""
    with new_edition(spark, folder) as path:
        write_tables(spark, path, tables)


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from the current version of `folder`."""
    return spark.read.parquet(f"{get_current_version_path(spark, folder)}/{name}")
