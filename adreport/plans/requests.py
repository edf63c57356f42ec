"""Build API request manifests from sync run settings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adreport.operators.keys import RUN_ORDER, join_on, union_all
from adreport.operators.requests import (
    DEFAULT_BASE_URL,
    Parameters,
    batch_ids,
    build_list_requests,
    get_distinct_parents,
    build_report_requests,
)
from adreport.operators.runs import validate_runs, explode_run_accounts, get_run_windows
from adreport.sinks.warehouse import Warehouse, replace, save_table
from adreport.sources.tables import Tables
from adreport.streams import AD_SETS, REPORT_STREAMS

_PARENT_GROUP_KEY = ("run_id", "account_id", "entity_type")


def sync_config_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run's accounts and dates to catch invalid settings before any request is sent."""
    return validate_runs(Tables(spark, data_dir).runs())


def list_request_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """Build the first request for each of the four entity streams, per run and account."""
    runs = Tables(spark, data_dir).runs()
    accounts = explode_run_accounts(runs).select("run_id", "account_id")
    errors = validate_runs(runs).filter("account_count = 0").select("run_id", "problem")
    warehouse = Warehouse(spark, output_dir).commit(
        replace("list_requests", build_list_requests(accounts, base_url)),
        replace("list_request_errors", errors),
    )
    return warehouse.read("list_requests")


def _get_parent_ids(tables: Tables) -> DataFrame:
    return union_all(
        tables.log(report.parent).select(
            "run_id", "account_id", F.lit(report.entity_type).alias("entity_type"), "id"
        )
        for report in REPORT_STREAMS
    ).filter("id != ''")


def report_request_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a daily report request for every ad and campaign listed by a run.

    Parents whose run is unknown or has invalid dates are written to ``unplanned_parents``.
    """
    tables = Tables(spark, data_dir)
    windows = get_run_windows(tables.runs())
    manifest = union_all(
        build_report_requests(
            get_distinct_parents(tables.log(report.parent)), windows, report.entity_type
        )
        .withColumn("entity_type", F.lit(report.entity_type))
        .select(*_PARENT_GROUP_KEY, "entity_id", "query_string")
        for report in REPORT_STREAMS
    )
    unplanned = join_on(_get_parent_ids(tables), windows, ["run_id"], "anti").distinct()
    warehouse = Warehouse(spark, output_dir).commit(
        replace("report_requests", manifest), replace("unplanned_parents", unplanned)
    )
    return warehouse.read("report_requests")


def batched_report_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int = 20,
) -> DataFrame:
    """Batch ad and campaign IDs by run and account to reduce the number of report requests."""
    batches = batch_ids(
        _get_parent_ids(Tables(spark, data_dir)), _PARENT_GROUP_KEY, batch_size
    )
    return save_table(batches, output_dir, "report_request_batches")


def _build_flight_context(ad_sets: DataFrame) -> Mapping[str, Column]:
    return {
        "entity_id": ad_sets["id"],
        "campaign_id": ad_sets["campaign_id"],
        "first_day": F.to_date(ad_sets["start_time"]),
        "day_after": F.to_date(ad_sets["end_time"] - F.expr("INTERVAL 1 MICROSECOND"))
        + 1,
    }


def _clip_window_to_flight(parameters: Parameters) -> Parameters:
    return {
        **parameters,
        "report_start": F.greatest(parameters["report_start"], "first_day"),
        "report_end": F.least(parameters["report_end"], "day_after"),
    }


def custom_child_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily report request for each ad set, limited to its flight dates.

    Ad sets have no built-in report stream, so this adds one using the context and parameter hooks.
    """
    tables = Tables(spark, data_dir)
    requests = build_report_requests(
        get_distinct_parents(tables.log(AD_SETS)),
        get_run_windows(tables.runs()),
        "AD_SET",
        context_hook=_build_flight_context,
        parameter_hook=_clip_window_to_flight,
    )
    return requests.filter("report_start < report_end").select(
        "run_id", "account_id", "entity_id", "campaign_id", "report_start", "report_end"
    )


def account_sync_freshness(
    spark: SparkSession, data_dir: str, stale_hours: int = 168
) -> DataFrame:
    """Return each configured account's last finished run and the number of unfinished runs since.

    Staleness is measured as of the latest run's start time, so results are reproducible.
    """
    runs = Tables(spark, data_dir).runs()
    as_of = runs.agg(F.max("started_at")).scalar()
    history = explode_run_accounts(runs).select(
        "account_id", F.struct(*RUN_ORDER, "finished_at").alias("run")
    )
    finished_runs = history.filter("run.finished_at IS NOT NULL")
    last_finished = finished_runs.groupBy("account_id").agg(F.max("run").alias("last"))
    fresh_until = F.expr(f"last.finished_at + INTERVAL {stale_hours:d} HOURS")
    return (
        join_on(history, last_finished, ["account_id"], "left")
        .groupBy("account_id", "last")
        .agg(
            F.count("*").alias("run_count"),
            F.count_if(F.expr("last IS NULL OR run > last")).alias("unfinished_since"),
        )
        .select(
            "account_id",
            "run_count",
            F.col("last.run_id").alias("last_run_id"),
            F.col("last.finished_at").alias("last_finished_at"),
            "unfinished_since",
            F.coalesce(fresh_until < as_of, F.lit(True)).alias("is_stale"),
        )
    )
