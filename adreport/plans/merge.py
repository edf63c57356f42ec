"""Deduplication by key: upserting landed records into stored tables, and compacting logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adreport.folders import scratch_scope
from adreport.functions.metrics import metric
from adreport.operators.keys import (
    LOG_ORDER,
    PAGE_ORDER,
    current_rows,
    has_key,
    union_streams,
)
from adreport.operators.loading import LINEAGE_COLUMNS, Load
from adreport.operators.picking import with_row_address, filter_by_row_address
from adreport.operators.reports import report_month
from adreport.sinks.stream_tables import (
    append_quarantine,
    compute_merge_actions,
    get_stream_table,
)
from adreport.sinks.warehouse import Warehouse, replace
from adreport.sources.tables import Tables
from adreport.streams import ENTITY_STREAMS, REPORT_KEY, REPORT_STREAMS, Stream

_VERSIONS_PER_TASK = 200_000


def _seed_from_logs(
    warehouse: Warehouse, tables: Tables, streams: Sequence[Stream]
) -> None:
    """Initialize each missing warehouse table from the current rows of its log."""
    null_page_cols = {
        "page_id": F.lit(None).cast("long"),
        "position": F.lit(None).cast("int"),
    }
    changes = []
    for stream in streams:
        if stream.name not in warehouse:
            log = with_row_address(tables.log(stream))
            rows = (
                filter_by_row_address(log, current_rows(log, stream))
                .withColumns(null_page_cols)
                .select(*LINEAGE_COLUMNS, *stream.fields)
            )
            changes.append(get_stream_table(warehouse, stream).replace(rows))
    if changes:
        warehouse.commit(*changes)


def _with_merge_actions(
    warehouse: Warehouse, stream: Stream, shown: Sequence[Column | str]
) -> DataFrame:
    """Return merged rows with their ``action``, projecting to ``shown`` before resolving versions."""
    keys = list(stream.keys)
    versions = warehouse.versions(stream.name).select(
        *keys, *PAGE_ORDER, F.struct(*shown).alias("shown")
    )
    actions = warehouse.read("last_merge_actions").filter(
        F.col("stream_name") == stream.name
    )
    with_actions = (
        warehouse.layout(stream.name).resolve(versions).join(actions, keys, "left")
    )
    return with_actions.select(*keys, "shown.*", "action").fillna(
        {"action": "untouched"}
    )


@scratch_scope()
def _merge_landed(
    tables: Tables,
    output_dir: str | None,
    streams: Sequence[Stream],
    *shown: Column | str,
) -> DataFrame:
    """Upsert landed records for streams that share key columns, and return each row with its ``action``.

    Actions are stored in a separate table, so the merge is idempotent for the stream tables.
    """
    warehouse = Warehouse(tables.spark, output_dir)
    _seed_from_logs(warehouse, tables, streams)
    load = Load(tables.pages(), streams)
    actions = union_streams(
        streams,
        lambda stream: compute_merge_actions(
            warehouse.versions(stream.name), load.records(stream), stream
        ),
    )
    warehouse.commit(
        *(
            get_stream_table(warehouse, stream).merge(load.records(stream))
            for stream in streams
        ),
        replace("last_merge_actions", actions),
        append_quarantine(warehouse, load.quarantine()),
    )
    return union_streams(
        streams, lambda stream: _with_merge_actions(warehouse, stream, shown)
    )


def upsert_landed_entities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert landed accounts, campaigns, ad sets and ads into the stored tables by ID.

    A landed record replaces the whole stored row unless it was fetched earlier. Nothing is deleted.
    """
    output_cols = ("account_id", "name", "status", "updated_at", "fetched_at")
    return _merge_landed(
        Tables(spark, data_dir), output_dir, ENTITY_STREAMS, *output_cols
    )


def upsert_landed_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert landed daily report rows into the stored reports, so restated metrics replace old values.

    Only the landed rows are written; no stored row is rewritten.
    """
    output_cols = ("account_id", "fetched_at", metric("IMPRESSIONS"), metric("SPEND"))
    return _merge_landed(
        Tables(spark, data_dir), output_dir, REPORT_STREAMS, *output_cols
    )


def compact_log(log: DataFrame, stream: Stream) -> DataFrame:
    """Return the latest log row for each key, with its ``version_count`` and ``first_fetched_at``.

    Uses one shuffle, sized by row count. Rows are co-located by entity and month so IDs and names
    compress well. These groups stay small, since each fetch adds only one version per day.
    """
    columns = stream.log_schema.names
    month = report_month() if "start_time" in stream.keys else F.lit(0)
    num_partitions = max(
        log.sparkSession.sparkContext.defaultParallelism,
        log.count() // _VERSIONS_PER_TASK + 1,
    )
    versions = log.select(*columns, month.alias("_month")).filter(has_key(stream))
    compacted = (
        versions.repartition(num_partitions, stream.keys[0], "_month")
        .groupBy("_month", *stream.keys)
        .agg(
            F.max_by(F.struct(*columns), F.struct(*LOG_ORDER)).alias("newest"),
            F.count_distinct("record_id").alias("version_count"),
            F.min("fetched_at").alias("first_fetched_at"),
        )
    )
    return compacted.select("newest.*", "version_count", "first_fetched_at")


def compact_report_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact both report logs to the most recently fetched row for each key."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    missing_key_rows = union_streams(
        REPORT_STREAMS, lambda stream: tables.log(stream).filter(~has_key(stream))
    )
    compacted_tables = {
        stream: get_stream_table(
            warehouse, stream, f"compacted_{stream.log_table}", LOG_ORDER
        )
        for stream in REPORT_STREAMS
    }
    warehouse.commit(
        *(
            table.replace(compact_log(tables.log(stream), stream))
            for stream, table in compacted_tables.items()
        ),
        replace(
            "unkeyed_report_rows",
            missing_key_rows.dropDuplicates(["stream_name", "record_id"]),
        ),
    )
    output_cols = (
        "record_id",
        "fetched_at",
        "account_id",
        "stats",
        "version_count",
        "first_fetched_at",
    )
    compacted_rows = union_streams(
        compacted_tables, lambda stream: warehouse.read(compacted_tables[stream].name)
    )
    return compacted_rows.select("stream_name", *REPORT_KEY, *output_cols)
