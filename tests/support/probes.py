"""Probe DataFrames for observing Spark's write behavior."""

from __future__ import annotations

import time
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def make_file_write_probe(spark: SparkSession, output_dir: Path) -> DataFrame:
    """Build a single-partition DataFrame whose last row sets ``saw_files`` if file writes had already begun."""

    def generate_batches(_):
        existing_files = set(output_dir.rglob("part-*"))
        for _ in range(3):
            yield pa.record_batch(
                {"bucket": [0, 1, 2] * 10_000, "saw_files": [False] * 30_000}
            )
        deadline = time.monotonic() + 20
        while (
            not (new_files := set(output_dir.rglob("part-*")) - existing_files)
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        yield pa.record_batch({"bucket": [0], "saw_files": [bool(new_files)]})

    return spark.range(1, numPartitions=1).mapInArrow(
        generate_batches, "bucket long, saw_files boolean"
    )
