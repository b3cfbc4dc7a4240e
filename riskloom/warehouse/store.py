"""Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, and a load touches four tables. Each write therefore goes to a new folder,
`TABLE/write=ID/transaction_date=DATE`, and a single manifest then commits the folders of all tables atomically.
"""

import copy
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, expr, greatest, lit
from pyspark.sql.types import StructType

from riskloom.config import COSTS, TIME_ORIGIN, Costs
from riskloom.operators.joins import lookup_join
from riskloom.operators.ranking import assign_ids, first_per_group
from riskloom.schemas import BIGINT, build_schema
from riskloom.session import checkpoint, get_folders_per_compaction, create_local_df
from riskloom.sources.publishing import Manifests, get_absolute_path, list_folders

DATE_COLUMN = "transaction_date"
# Updates are buffered in a side table until they exceed this fraction of the base table, which keeps write
# amplification constant.
MAX_PENDING_UPDATE_RATIO = 0.25

# For each session that exposes a warehouse's tables by name: the warehouse's absolute path and a refresh callback.
_COMMIT_LISTENERS: WeakKeyDictionary[
    SparkSession, tuple[str, Callable[["Warehouse"], object]]
] = WeakKeyDictionary()


@dataclass(frozen=True)
class Table:
    name: str
    schema: StructType
    by_date: bool = False
    """Whether the table is partitioned by `transaction_date`."""
    sparse: bool = False
    """Whether the table receives few of the rows a job scans, so writes are rebalanced to avoid small files."""
    id_column: str | None = None
    """The surrogate key column populated by `Transaction.insert`."""
    derive: Callable[[DataFrame, Costs], DataFrame] | None = None
    """A function that adds the table's generated columns."""
    key: tuple[str, ...] = ()
    """The merge key columns used by `Transaction.upsert`."""

    @property
    def updates(self) -> "Table":
        return Table(
            f"{self.name}_updates",
            build_schema(self.schema, update_no=BIGINT),
            self.by_date,
            sparse=True,
        )


@dataclass
class Warehouse:
    """The tables stored under `root`. Supports a single writer and any number of concurrent readers."""

    spark: SparkSession
    root: str
    costs: Costs = COSTS
    time_origin: datetime = TIME_ORIGIN

    def version(self) -> int:
        """Return the latest manifest version, which increases with every commit."""
        return Manifests(self.spark, self.root).latest_version()

    def follow(self, on_commit: Callable[["Warehouse"], object]) -> None:
        """Register this session's callback, run whenever any job in this application commits to the warehouse."""
        _COMMIT_LISTENERS[self.spark] = (
            get_absolute_path(self.spark, self.root),
            on_commit,
        )

    def snapshot(self) -> "Snapshot":
        return Snapshot(self, Manifests(self.spark, self.root).latest()[1])

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Yield a transaction and commit it on exit. Nothing is committed if the block raises or the job crashes."""
        manifests = Manifests(self.spark, self.root)
        version, old_manifest = manifests.latest()
        txn = Transaction(self, old_manifest)
        yield txn
        new_manifest = {"tables": txn.tables, "marks": txn.marks}
        if new_manifest != old_manifest:
            manifests.publish(version + 1, new_manifest)
            for session, (root, on_commit) in list(_COMMIT_LISTENERS.items()):
                if root == get_absolute_path(self.spark, self.root):
                    on_commit(replace(self, spark=session))


class Snapshot:
    """A consistent point-in-time view of all tables."""

    def __init__(self, warehouse: Warehouse, manifest: dict):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.tables: dict[str, dict] = copy.deepcopy(manifest.get("tables", {}))
        self.marks: dict[str, int | bool] = dict(manifest.get("marks", {}))
        """Progress markers committed with the data: last ids, last streaming batches and completed stages."""

    def read(self, table: Table, dates: Collection[str] | None = None) -> DataFrame:
        """Read the table with pending updates applied. If `dates` is given, list and read only those partitions."""
        base_df = self._read_settled(table, dates)
        if not (table.key and self.holds_files(table.updates)):
            return base_df
        return _apply_updates(table, base_df, self.read(table.updates, dates))

    def read_keys(
        self, table: Table, keys_df: DataFrame, dates: Collection[str] | None = None
    ) -> DataFrame:
        """Return the latest records for the distinct keys in `keys_df`. Other rows are scanned but not shuffled."""
        versions_df = self.read(table.updates, dates).unionByName(
            self._read_settled(table, dates), True
        )
        return _get_latest_records(
            table,
            lookup_join(
                versions_df,
                keys_df.select(*table.key),
                [*table.key],
                "semi",
                spread_by=table.key[0],
            ),
        )

    def read_written(
        self, table: Table, dates: Collection[str] | None = None
    ) -> DataFrame:
        """Read only the rows written to this warehouse, excluding linked external data."""
        folders = self._folders(table)
        return self._read_folders(
            table, folders if dates is None else _filter_folders_by_date(folders, dates)
        )

    def holds_files(self, table: Table) -> bool:
        return any(self.tables.get(table.name, {}).values())

    def unused_folders(self) -> list[str]:
        """List folders orphaned by overwrites and unfinished jobs. Safe to delete once no running job uses them."""
        orphaned = []
        for name, entry in self.tables.items():
            base_path, referenced = f"{self.warehouse.root}/{name}", set(
                entry["folders"]
            )
            for write_dir in list_folders(self.spark, base_path):
                folders = [
                    f"{write_dir}/{partition}"
                    for partition in list_folders(
                        self.spark, f"{base_path}/{write_dir}"
                    )
                ] or [write_dir]
                orphaned += [
                    f"{base_path}/{folder}"
                    for folder in folders
                    if folder not in referenced
                ]
        return orphaned

    def _folders(self, table: Table) -> list[str]:
        return self.tables.get(table.name, {}).get("folders", [])

    def _read_settled(
        self, table: Table, dates: Collection[str] | None = None
    ) -> DataFrame:
        linked_df = self._read_linked(table)
        if linked_df is None:
            return self.read_written(table, dates)
        if dates is not None:
            linked_df = linked_df.filter(is_in_dates(dates))
        return linked_df.union(self.read_written(table, dates))

    def _read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], table.schema).limit(0)
        reader = self.spark.read.schema(table.schema)
        base_path = f"{self.warehouse.root}/{table.name}"
        df = reader.option("basePath", base_path).parquet(
            *(f"{base_path}/{folder}" for folder in folders)
        )
        return df.selectExpr(*table.schema.names)

    def _read_linked(self, table: Table) -> DataFrame | None:
        path = self.tables.get(table.name, {}).get("linked")
        return (
            self._conform(table, self.spark.read.schema(table.schema).parquet(path))
            if path
            else None
        )

    def _conform(self, table: Table, df: DataFrame) -> DataFrame:
        """Conform `df` to the table's schema, filling missing columns with nulls."""
        return (table.derive(df, self.warehouse.costs) if table.derive else df).to(
            table.schema
        )


class Transaction(Snapshot):
    """Uncommitted changes with read-your-writes semantics. Different tables may be written from different threads."""

    def create(self, table: Table) -> None:
        self.tables.setdefault(table.name, {"folders": []})

    def truncate(self, table: Table) -> None:
        self._start_over(table, [])

    def link(self, table: Table, path: str) -> None:
        """Initialize the table from external Parquet data, which is read in place and never modified."""
        self.tables[table.name] = {
            "folders": [],
            "linked": get_absolute_path(self.spark, path),
        }

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` and return its rows as read back from the written files."""
        return self._append(table, self._clustered(table, df))

    def insert(
        self,
        table: Table,
        df: DataFrame,
        row_key: str,
        date_counts_df: DataFrame | None = None,
    ) -> DataFrame:
        """Append `df` with new surrogate ids, greater than any previously used. `row_key` names a unique column.

        If the exact row `count` for each date is already known, pass it as `date_counts_df` to save a scan.
        """
        id_offset = self.last_id(table)
        if not table.by_date:
            return self._append(
                table, assign_ids(df, table.id_column, id_offset, row_key)
            )
        date_counts_df = checkpoint(
            df.groupBy(DATE_COLUMN).count()
            if date_counts_df is None
            else date_counts_df
        )
        # Ids are contiguous, and rows with a null date are not assigned one.
        last_id = id_offset + (
            date_counts_df.dropna().agg(F.sum("count")).first()[0] or 0
        )
        return self._append(
            table,
            assign_ids(
                df, table.id_column, id_offset, row_key, DATE_COLUMN, date_counts_df
            ),
            last_id,
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table. `df` may be derived from the table itself."""
        self._start_over(table, self._write(table, self._clustered(table, df)))

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Upsert `df`, which must be checkpointed and unique by key. Amortized writes are proportional to its size."""
        n_rows = df.count()
        capacity_marker = _update_capacity_marker(table)
        if not n_rows:
            return
        if capacity_marker not in self.marks:
            self.marks[capacity_marker] = int(
                MAX_PENDING_UPDATE_RATIO * self._read_settled(table).count()
            )
        self.marks[capacity_marker] -= n_rows
        # The remaining capacity decreases with every upsert, so its negation serves as a sequence number.
        sequenced_df = df.to(table.schema).withColumn(
            "update_no", lit(-self.marks[capacity_marker])
        )
        if self.marks[capacity_marker] >= 0:
            self.append(table.updates, sequenced_df)
            return
        pending_df = self.read(table.updates).union(sequenced_df)
        if table.by_date:
            dates = count_rows_by_date(pending_df)
            self.replace_dates(
                table,
                dates,
                _apply_updates(table, self._read_settled(table, dates), pending_df),
            )
            self._start_over(table, self._folders(table))
        else:
            self.replace(
                table, _apply_updates(table, self._read_settled(table), pending_df)
            )

    def replace_dates(
        self, table: Table, dates: Collection[str], df: DataFrame
    ) -> None:
        """Overwrite the partitions for `dates`, possibly leaving some empty. Other partitions' files are untouched."""
        linked_df = self._read_linked(table)
        if linked_df is not None:
            df = self._conform(table, df).union(linked_df.filter(~is_in_dates(dates)))
        replaced = set(_filter_folders_by_date(self._folders(table), dates))
        retained = [folder for folder in self._folders(table) if folder not in replaced]
        self.tables[table.name] = {
            "folders": retained + self._write(table, self._clustered(table, df))
        }

    def last_id(self, table: Table) -> int:
        """Return the highest id assigned so far. The table is scanned only once; the result is stored as a marker."""
        if _last_id_marker(table) not in self.marks:
            self.marks[_last_id_marker(table)] = (
                self.read(table).agg(F.max(table.id_column)).first()[0] or 0
            )
        return self.marks[_last_id_marker(table)]

    def _start_over(self, table: Table, folders: list[str]) -> None:
        """Reset the table to `folders` and clear its pending updates."""
        self.tables[table.name] = {"folders": folders}
        self.marks.pop(_update_capacity_marker(table), None)
        if table.key:
            self.truncate(table.updates)

    def _append(
        self, table: Table, df: DataFrame, last_id: int | None = None
    ) -> DataFrame:
        folders = self._write(table, df)
        self.create(table)
        self.tables[table.name]["folders"] += folders
        written_df = self._read_folders(table, folders)
        if _last_id_marker(table) in self.marks:
            max_id = greatest(F.max(table.id_column), lit(self.last_id(table)))
            self.marks[_last_id_marker(table)] = (
                written_df.agg(max_id).first()[0] if last_id is None else last_id
            )
        self._merge_folders(table)
        return written_df

    def _merge_folders(self, table: Table, generation: int = 0) -> None:
        """Compact a partition's same-generation folders into one next-generation folder once enough accumulate.

        Tiered compaction keeps the manifest size and write amplification logarithmic in the number of appends.
        """
        candidates = [
            folder
            for folder in self._folders(table)
            if folder.startswith(f"write=w{generation}-")
        ]
        folder_counts = Counter(folder.partition("/")[2] for folder in candidates)
        threshold = get_folders_per_compaction(self.spark)
        to_compact = {
            folder
            for folder in candidates
            if folder_counts[folder.partition("/")[2]] >= threshold
        }
        if to_compact:
            df = self._clustered(
                replace(table, sparse=True),
                self._read_folders(table, sorted(to_compact)),
            )
            retained = [
                folder for folder in self._folders(table) if folder not in to_compact
            ]
            self.tables[table.name]["folders"] = retained + self._write(
                table, df, generation + 1
            )
            self._merge_folders(table, generation + 1)

    def _write(self, table: Table, df: DataFrame, generation: int = 0) -> list[str]:
        folder = f"write=w{generation}-{uuid.uuid4().hex}"
        path = f"{self.warehouse.root}/{table.name}/{folder}"
        self._conform(table, df).write.parquet(
            path, partitionBy=[DATE_COLUMN] if table.by_date else None
        )
        return (
            [f"{folder}/{partition}" for partition in list_folders(self.spark, path)]
            if table.by_date
            else [folder]
        )

    @staticmethod
    def _clustered(table: Table, df: DataFrame) -> DataFrame:
        """Rebalance `df` to avoid small files. Rebalancing also splits a skewed date across multiple tasks."""
        if table.by_date:
            return df.hint("rebalance", DATE_COLUMN)
        return df.hint("rebalance") if table.sparse else df


def count_rows_by_date(df: DataFrame) -> dict[str, int]:
    """Return the row count per ISO date. Safe to collect, as the result is bounded by the number of calendar days."""
    return dict(df.groupBy(col(DATE_COLUMN).cast("string")).count().dropna().collect())


def is_in_dates(dates: Collection[str]) -> Column:
    literals = ", ".join(f"DATE '{day}'" for day in dates)
    return expr(f"{DATE_COLUMN} IN ({literals})" if dates else "false")


def _filter_folders_by_date(folders: list[str], dates: Collection[str]) -> list[str]:
    target_dates = set(dates)
    return [folder for folder in folders if folder.rpartition("=")[2] in target_dates]


def _last_id_marker(table: Table) -> str:
    return f"last id of {table.name}"


def _update_capacity_marker(table: Table) -> str:
    return f"room for updates of {table.name}"


def _get_latest_records(table: Table, versions_df: DataFrame) -> DataFrame:
    return first_per_group(
        versions_df, table.key, [desc_nulls_last("update_no")]
    ).select(*table.schema.names)


def _apply_updates(
    table: Table, base_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    return _get_latest_records(table, updates_df).unionByName(
        base_df.join(updates_df, [*table.key], "anti")
    )
