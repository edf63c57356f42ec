"""Full refreshes, which, unlike upserts, also remove records deleted from the source."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreport.folders import materialize, scratch_scope
from adreport.functions.metrics import metric
from adreport.operators.keys import LOG_ORDER, join_on, latest_by_key, union_streams
from adreport.operators.picking import with_row_address, filter_by_row_address
from adreport.operators.reports import drop_null_keys
from adreport.operators.runs import IN_RUN_WINDOW, get_finished_runs, get_run_windows
from adreport.operators.snapshots import (
    ACCOUNT_RUN_KEY,
    get_latest_snapshots,
    get_snapshot_rows,
    drop_superseded_rows,
)
from adreport.sinks.growing_tables import PartitionedTable
from adreport.sinks.layout import Layout
from adreport.sinks.stream_tables import MONTH_PARTITIONING
from adreport.sinks.warehouse import Warehouse, append, replace
from adreport.sources.tables import Tables
from adreport.streams import AD_REPORT, ENTITY_STREAMS, REPORT_KEY, Stream


@scratch_scope()
def refresh_entities(
    warehouse: Warehouse, logs: Mapping[Stream, DataFrame], runs: DataFrame
) -> DataFrame:
    """Overwrite the ``refreshed_<stream>`` tables with each account's latest finished run, in one commit."""
    snapshots = materialize(get_latest_snapshots(logs.values(), runs, 1))
    table_names = {stream: f"refreshed_{stream.name}" for stream in logs}
    warehouse.commit(
        *(
            replace(table_names[stream], get_snapshot_rows(log, snapshots))
            for stream, log in logs.items()
        )
    )
    output_cols = ("account_id", "id", "run_id", "record_id", "name", "status")
    return union_streams(
        logs, lambda stream: warehouse.read(table_names[stream]).select(*output_cols)
    )


def full_refresh_entities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace each account's entities with those from its latest finished run, dropping deleted ones.

    Unfinished runs are ignored because they may contain only a partial snapshot.
    """
    tables = Tables(spark, data_dir)
    logs = {stream: tables.log(stream) for stream in ENTITY_STREAMS}
    return refresh_entities(Warehouse(spark, output_dir), logs, tables.runs())


def _find_affected_partitions(
    table: PartitionedTable, refreshes: DataFrame
) -> list[str]:
    """Return each refreshed bucket's stored partitions, from earliest window start to latest window end."""
    bounds = F.expr("string(trunc(min(window_start), 'month'))"), F.expr(
        "string(max(window_end))"
    )
    by_bucket = table.layout.placed(
        refreshes.withColumn("start_time", F.col("window_start"))
    ).groupBy("bucket")
    month_ranges = {
        f"bucket={n}": (f"month={start}", f"month={end}")
        for n, start, end in by_bucket.agg(*bounds).collect()
    }

    def is_affected(partition: str) -> bool:
        month, _, bucket = partition.partition("/")
        return (
            bucket in month_ranges
            and month_ranges[bucket][0] <= month < month_ranges[bucket][1]
        )

    return list(filter(is_affected, table.warehouse.partitions(table.name)))


def _get_refresh_windows(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each finished run's date window, once per account it has log rows for in that window."""
    windows = get_run_windows(runs).join(get_finished_runs(runs), "run_id")
    report_days = drop_null_keys(log).select(
        *ACCOUNT_RUN_KEY, F.date_trunc("day", "start_time").alias("start_time")
    )
    return (
        join_on(report_days.distinct(), windows, ["run_id"])
        .filter(IN_RUN_WINDOW)
        .drop("start_time")
        .distinct()
    )


@scratch_scope()
def refresh_windows(
    warehouse: Warehouse, report: Stream, log: DataFrame, runs: DataFrame
) -> DataFrame:
    """Refresh ``refreshed_<stream>`` from the finished ``runs`` that have not been applied yet.

    A run overwrites its whole window for each account that it has rows for. Applied refreshes are
    tracked in a table, so a late-arriving run cannot overwrite a newer one. Only the buckets of the
    refreshed accounts are rewritten, and only for months that overlap their new windows. Rows to retain
    are selected by key, so full rows are shuffled just once, to their output partition.
    """
    table = PartitionedTable(
        warehouse,
        f"refreshed_{report.name}",
        Layout(MONTH_PARTITIONING, ["account_id"], buckets=8),
    )
    history_table = f"{report.name}_refreshes"
    rows = candidates = drop_null_keys(with_row_address(log))
    partitions = None
    if history_table in warehouse:
        new_refreshes = materialize(
            join_on(
                _get_refresh_windows(log, runs),
                warehouse.read(history_table),
                ACCOUNT_RUN_KEY,
                "anti",
            )
        )
        partitions = (
            _find_affected_partitions(table, new_refreshes)
            if warehouse.layout(table.name)
            else None
        )
        existing = with_row_address(warehouse.read(table.name, partitions)).select(
            *rows.columns
        )
        rows, candidates = rows.union(existing), join_on(
            rows, new_refreshes, ACCOUNT_RUN_KEY, "semi"
        ).union(existing)
        refreshes = new_refreshes.unionByName(warehouse.read(history_table))
    else:
        refreshes = new_refreshes = materialize(_get_refresh_windows(log, runs))

    latest = latest_by_key(
        drop_superseded_rows(candidates, refreshes),
        ["account_id", *REPORT_KEY],
        LOG_ORDER,
    )
    warehouse.commit(
        table.replace(filter_by_row_address(rows, latest), partitions),
        append(history_table, new_refreshes),
    )
    output_cols = ("account_id", *REPORT_KEY, "run_id", "record_id", metric("SPEND"))
    return warehouse.read(table.name).select(*output_cols)


def replace_report_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the ad report by whole date windows, removing daily rows the source no longer returns."""
    tables = Tables(spark, data_dir)
    return refresh_windows(
        Warehouse(spark, output_dir), AD_REPORT, tables.log(AD_REPORT), tables.runs()
    )
