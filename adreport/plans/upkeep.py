"""Warehouse compaction to maintain read performance after many merges and appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adreport.sinks.growing_tables import PartitionedTable
from adreport.sinks.warehouse import Warehouse


def compact_warehouse(
    spark: SparkSession,
    output_dir: str,
    rows_per_bucket: int = 2_000_000,
    max_appends: int = 200,
) -> DataFrame:
    """Compact a warehouse between jobs and return the folders no longer referenced by any table.

    Partitions with merged data are rewritten to drop superseded versions, and tables with oversized
    buckets are rebucketed. An unpartitioned log is compacted once it exceeds ``max_appends`` writes.
    Unreferenced folders are not deleted, as readers of earlier commits may still use them.
    """
    warehouse = Warehouse(spark, output_dir)
    changes = []
    for table in warehouse.tables:
        if layout := warehouse.layout(table):
            changes += PartitionedTable(warehouse, table, layout).upkeep(
                rows_per_bucket
            )
        elif len(warehouse.folders(table)) > max_appends:
            changes.append(warehouse.compaction(table))
    if changes:
        warehouse.commit(*changes)
    return spark.createDataFrame(
        [(folder,) for folder in warehouse.unused_folders()], "unused_folder string"
    )
