"""Read file streams and apply each micro-batch to a warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from adreport.folders import scratch_scope
from adreport.operators.keys import join_on, latest_by_key
from adreport.session import configure_session
from adreport.sinks.growing_tables import PartitionedTable
from adreport.sinks.layout import RUN_LAYOUT
from adreport.sinks.warehouse import TableChange, Warehouse

# Partitions with more writes than this are compacted to keep file listing and scans fast.
MAX_APPENDS = 32
_PARTITIONS_PER_COMPACTION = 16

# Writes a micro-batch's changes to the warehouse, but does not publish them.
BatchWriter = Callable[[DataFrame, Warehouse], None]


def read_file_stream(
    spark: SparkSession,
    inbox_dir: str,
    schema: StructType,
    file_format: str = "json",
    max_files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream files recursively from ``inbox_dir``, regardless of file age.

    Partition discovery is disabled, so the files must contain all columns.
    """
    return (
        configure_session(spark)
        .readStream.format(file_format)
        .schema(schema)
        .option("mode", "FAILFAST")
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", max_files_per_batch)
        .option("maxFileAge", "36500d")
        .load(str(inbox_dir))
    )


def _compact_fragmented_partitions(warehouse: Warehouse) -> None:
    """Compact a limited number of fragmented partitions per table after a batch is committed."""
    changes = []
    for name in filter(warehouse.layout, warehouse.tables):
        table = PartitionedTable(warehouse, name, warehouse.layout(name))
        if most_fragmented := table.fragmented(MAX_APPENDS)[
            :_PARTITIONS_PER_COMPACTION
        ]:
            changes.append(table.compaction(most_fragmented))
    if changes:
        warehouse.commit(*changes)


def start(
    rows: DataFrame,
    name: str,
    output_dir: str,
    write_batch: BatchWriter,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` or, if unset, processes available files and stops.

    The batch ID is committed atomically with its rows. If Spark replays a batch after a failure, it
    either was never committed or is detected and skipped. The checkpoint is stored in the warehouse
    because the two must stay in sync.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse = Warehouse(batch_df.sparkSession, output_dir)
        if batch_id <= warehouse.progress.get(name, -1):
            # Stateful operators must still process the batch to update their state.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            write_batch(batch_df, warehouse)
        warehouse.publish(**{name: batch_id})
        _compact_fragmented_partitions(warehouse)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output_dir}/_checkpoints/{name}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def with_commit_no(rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the next commit number as ``commit_no``, so these rows sort after all stored rows."""
    return rows.withColumn("commit_no", F.lit(warehouse.version + 1))


def get_current_states(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest state for each key in a changelog written by ``append_changes``."""
    return latest_by_key(changes_df, keys, ["commit_no"]).drop(
        "commit_no", *RUN_LAYOUT.ranges
    )


def append_changes(
    warehouse: Warehouse, table: str, states_df: DataFrame, keys: Sequence[str]
) -> TableChange:
    """Append states that differ from their key's latest stored state. Each row must have a ``run_id``."""
    log = PartitionedTable(warehouse, table, RUN_LAYOUT)
    if table in warehouse:
        states_df = join_on(
            states_df,
            get_current_states(log.related(states_df, keys), keys),
            states_df.columns,
            "anti",
        )
    return log.merge(with_commit_no(states_df, warehouse))
