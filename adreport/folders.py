"""Directory utilities for Hadoop-compatible file systems, and shared storage for intermediate data."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """Hadoop FileSystem wrapper for operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def create(self) -> Folder:
        self._files.mkdirs(self._handle)
        return self

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._handle.suffix(f"/{name}"))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or None if nothing matches."""
        statuses = self._files.globStatus(self._handle.suffix(f"/{pattern}"))
        return statuses[-1].getPath().getName() if statuses else None

    def names(self, depth: int = 1) -> list[str]:
        """Return the sorted relative paths at ``depth``, excluding those Spark treats as hidden."""
        statuses = self._files.globStatus(self._handle.suffix("/*" * depth)) or []
        paths = (status.getPath().toString().split("/")[-depth:] for status in statuses)
        return sorted(
            "/".join(path)
            for path in paths
            if not any(name[0] in "_." for name in path)
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._handle.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write text to a new file, failing if the file already exists."""
        stream = self._files.create(self._handle.suffix(f"/{name}"), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def move(self, name: str, target: Folder, new_name: str) -> None:
        """Atomically move a file or directory into ``target``. The destination must not exist."""
        destination = target.create()._handle.suffix(f"/{new_name}")
        source = self._handle.suffix(f"/{name}")
        if self._files.exists(destination) or not self._files.rename(
            source, destination
        ):
            raise FileExistsError(f"cannot create {target.path}/{new_name}")


_scratch_scope: ContextVar[list[Folder]] = ContextVar("scratch_scope")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="adreport-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> Folder:
    """An unused folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    return Folder(
        spark, f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    )


def new_scratch_folder(spark: SparkSession) -> Folder:
    """Create a work folder that is deleted when the active ``scratch_scope`` ends, or else at shutdown."""
    folder = new_work_folder(spark, "scratch").create()
    scope = _scratch_scope.get(None)
    if scope is None:
        folder._files.deleteOnExit(folder._handle)
    else:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in a ``with`` block or decorated function on exit.

    Use it only when all results are written within the scope, so nothing reads the scratch tables later.
    """
    scratch_folders: list[Folder] = []
    token = _scratch_scope.set(scratch_folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in scratch_folders:
            folder._files.delete(folder._handle, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table on shared storage and read it back.

    Unlike caching, this survives executor loss and truncates the lineage. It also gives the optimizer
    accurate size statistics, so the result is only broadcast if it is actually small.
    """
    spark = df.sparkSession
    path = f"{new_scratch_folder(spark).path}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
