"""Read and write files of landed API responses."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreport.functions.json_records import LOSSLESS_JSON
from adreport.session import configure_session
from adreport.streams import PAGE_SCHEMA

# Maximum number of tasks per input partition. A higher value would only produce small files.
_MAX_REPARTITION_FACTOR = 16


def spread(pages: DataFrame) -> DataFrame:
    """Repartition to parallelize parsing when a few highly compressed files would leave most cores idle."""
    cores = pages.sparkSession.sparkContext.defaultParallelism
    num_partitions = pages.rdd.getNumPartitions()
    if 0 < num_partitions <= cores // 2:
        return pages.repartition(
            min(cores, num_partitions * _MAX_REPARTITION_FACTOR), "page_id"
        )
    return pages


def filter_by_fetch_time(
    pages: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Return pages fetched in ``[start, end)``, repartitioned evenly across all cores.

    Pages land in time order, so a date range spans few files and would otherwise be parsed by few tasks.
    """
    cores = pages.sparkSession.sparkContext.defaultParallelism
    num_partitions = pages.rdd.getNumPartitions()
    if start:
        pages = pages.filter(F.col("fetched_at") >= start)
    if end:
        pages = pages.filter(F.col("fetched_at") < end)
    return pages.repartition(
        cores * max(1, math.ceil(num_partitions / cores)), "page_id"
    )


def read_pages(spark: SparkSession, path: str, file_format: str = "json") -> DataFrame:
    """Read JSON Lines or Parquet page files. Folders may be partitioned by envelope columns.

    A response body may contain anything, but the envelope is written by the fetcher. A malformed
    envelope indicates a corrupt file, so it fails the job.
    """
    reader = (
        configure_session(spark)
        .read.format(file_format)
        .schema(PAGE_SCHEMA)
        .option("mode", "FAILFAST")
    )
    return spread(reader.load(str(path)).select(*PAGE_SCHEMA.fieldNames()))


def write_page_files(pages: DataFrame, path: str) -> None:
    """Write pages to a new folder as JSON Lines, with one envelope and its body per line."""
    pages.select(*PAGE_SCHEMA.fieldNames()).write.options(**LOSSLESS_JSON).json(
        str(path)
    )
