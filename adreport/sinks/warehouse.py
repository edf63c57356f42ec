"""A file-based warehouse with atomic multi-table commits.

Overwriting a Parquet folder exposes partial results to readers, and the job cannot read the table
it is overwriting. Instead, every write goes to a new folder, and a small versioned commit file
lists the folders that make up each table::

    <root>/quarantine/write=<id>/part-*.parquet
    <root>/ads_daily_report/write=<id>/month=2025-12-01/bucket=3/part-*.parquet
    <root>/commits/00000007.json

Nothing is overwritten or deleted, so a failed job leaves the last commit intact. Only one job at a
time may write to a warehouse.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections import Counter
from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adreport.folders import Folder, new_work_folder
from adreport.session import configure_session, enable_concurrent_writers
from adreport.sinks.layout import Layout

_PARALLEL_WRITES = 12

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableChange:
    """Rows to write to a table and the partitions they overwrite; None overwrites the whole table.

    A partition is identified by its path, such as ``month=2025-12-01/bucket=3``.
    """

    table: str
    rows: DataFrame
    replaces: Collection[str] | None
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    layout: Layout | None = None


def replace(
    table: str,
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> TableChange:
    return TableChange(table, rows, None, partition_by, file_format)


def append(table: str, rows: DataFrame) -> TableChange:
    return TableChange(table, rows, ())


def _get_partition_path(folder: str) -> str:
    return folder.partition("/")[2]


class Warehouse:
    """A snapshot of the tables under ``root`` at one commit, by default the latest.

    If ``root`` is omitted, a new warehouse is created in the shared work folder. ``progress`` holds
    the checkpoints that jobs committed together with their data.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, version: int | None = None
    ):
        self.spark = configure_session(spark)
        enable_concurrent_writers(spark)
        self.root = Folder(spark, root) if root else new_work_folder(spark, "warehouse")
        self._commits = self.root / "commits"
        if version is None:
            version = int(
                (self._commits.last_name("[0-9]*.json") or "0").removesuffix(".json")
            )
        self.version = version
        snapshot = {"tables": {}, "progress": {}}
        if self.version:
            snapshot = json.loads(self._commits.read_text(f"{self.version:08d}.json"))
        self._tables: dict[str, dict] = snapshot["tables"]
        self.progress: dict = snapshot["progress"]

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    @property
    def tables(self) -> list[str]:
        return sorted(self._tables)

    def _entry(self, table: str) -> dict:
        if table not in self:
            raise KeyError(
                f"{self.root.path} has no table {table!r}, only {self.tables}"
            )
        return self._tables[table]

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._entry(table)["schema"])

    def layout(self, table: str) -> Layout | None:
        layout = self._tables.get(table, {}).get("layout")
        return layout and Layout(**layout)

    def partitions(self, table: str) -> Counter[str]:
        """Return the number of writes that make up each partition of the table."""
        return Counter(map(_get_partition_path, self._entry(table)["folders"]))

    def folders(
        self, table: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the table's data folders, for use by external readers."""
        selected = self.partitions(table) if partitions is None else set(partitions)
        folders = self._entry(table)["folders"]
        return [
            f"{self.root.path}/{table}/{path}"
            for path in folders
            if _get_partition_path(path) in selected
        ]

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table's current rows. Only partitions with uncompacted merges need a shuffle."""
        write_counts = self.partitions(table)
        layout = self.layout(table)
        selected = set(write_counts if partitions is None else partitions)
        uncompacted = {
            partition for partition in selected if write_counts[partition] > 1
        }
        if not (uncompacted and layout and layout.keys):
            return self.versions(table, selected)
        latest_df = layout.resolve_stored(self.versions(table, uncompacted))
        return latest_df.union(self.versions(table, selected - uncompacted))

    def versions(
        self, table: str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read all stored rows, including those superseded by a later merge."""
        folders = self.folders(table, partitions)
        metadata = self._entry(table)
        schema = self.schema(table)
        if not folders:
            return (
                self.spark.range(0)
                .select(F.lit(None).cast(schema).alias("row"))
                .select("row.*")
            )
        reader = self.spark.read.format(metadata["format"]).schema(schema)
        if not metadata["partition_by"]:
            return reader.load(folders)
        df = reader.option("basePath", f"{self.root.path}/{table}").load(folders)
        return df.select(*schema.fieldNames())

    def write(self, *changes: TableChange) -> None:
        """Write the changes in parallel. They are visible only to this instance until ``publish``."""
        tables = [change.table for change in changes]
        if len(set(tables)) < len(tables) or not all(
            table.isidentifier() for table in tables
        ):
            raise ValueError(f"table names must be distinct identifiers, got {tables}")
        # Each wrapper gives its thread its own copy of the caller's job group and other local properties.
        writers = [inheritable_thread_target(self.spark)(self._write) for _ in changes]
        with ThreadPoolExecutor(max_workers=_PARALLEL_WRITES) as pool:
            futures = list(map(pool.submit, writers, changes))
        self._tables.update(
            {table: future.result() for table, future in zip(tables, futures)}
        )

    def _write(self, change: TableChange) -> dict:
        write_dir = f"write=w{uuid.uuid4().hex}"
        path = f"{self.root.path}/{change.table}/{write_dir}"
        change.rows.write.save(
            path, change.file_format, partitionBy=list(change.partition_by)
        )
        logger.info("wrote %s", path)
        new_folders = [write_dir]
        if change.partition_by:
            partitions = Folder(self.spark, path).names(depth=len(change.partition_by))
            new_folders = [f"{write_dir}/{partition}" for partition in partitions]
        retained = []
        if change.table in self and change.replaces is not None:
            existing = self._entry(change.table)["folders"]
            retained = [
                folder
                for folder in existing
                if _get_partition_path(folder) not in change.replaces
            ]
        return {
            "format": change.file_format,
            "schema": change.rows.schema.toNullable().jsonValue(),
            "partition_by": change.partition_by,
            "layout": change.layout and asdict(change.layout),
            "folders": retained + new_folders,
        }

    def publish(self, **progress) -> None:
        """Atomically commit all pending writes together with ``progress``."""
        self.progress.update(progress)
        temp_file = f"_commit-{uuid.uuid4().hex}.json"
        self.root.write_text(
            temp_file, json.dumps({"tables": self._tables, "progress": self.progress})
        )
        self.root.move(temp_file, self._commits, f"{self.version + 1:08d}.json")
        self.version += 1
        logger.info("published commit %d of %s", self.version, self.root.path)

    def commit(self, *changes: TableChange) -> Warehouse:
        self.write(*changes)
        self.publish()
        return self

    def compaction(self, table: str) -> TableChange:
        """Return a change that compacts a table's many small appends into evenly sized files."""
        metadata = self._entry(table)
        df = self.read(table).hint("rebalance", *metadata["partition_by"])
        return replace(table, df, metadata["partition_by"], metadata["format"])

    def unused_folders(self) -> list[str]:
        """List orphaned folders from failed or superseded writes, which may be deleted between jobs."""
        orphaned = []
        for table, metadata in self._tables.items():
            folder, referenced = self.root / table, set(metadata["folders"])
            write_dirs = {path.split("/")[0] for path in referenced}
            names = [name for name in folder.names() if name not in write_dirs]
            leaf_dirs = folder.names(depth=1 + len(metadata["partition_by"]))
            names += [
                name
                for name in leaf_dirs
                if name not in referenced and name.split("/")[0] in write_dirs
            ]
            orphaned += [f"{folder.path}/{name}" for name in names]
        return orphaned


def save_table(rows: DataFrame, output_dir: str | None, table: str) -> DataFrame:
    """Overwrite one table of the warehouse in ``output_dir`` and read it back."""
    return (
        Warehouse(rows.sparkSession, output_dir)
        .commit(replace(table, rows))
        .read(table)
    )
