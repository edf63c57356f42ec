"""Load landed API pages into typed tables, deduplicated by key."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreport.folders import materialize, scratch_scope
from adreport.functions.metrics import filter_metrics
from adreport.operators.catalog import Catalog
from adreport.operators.keys import PAGE_ORDER, latest_by_key, union_streams, union_all
from adreport.operators.loading import Load, find_out_of_scope_records
from adreport.operators.reports import is_one_day, report_day
from adreport.operators.runs import validate_runs, get_run_windows
from adreport.plans.settings import SyncSettings
from adreport.sinks.stream_tables import replace_streams, get_stream_table
from adreport.sinks.warehouse import Warehouse, replace
from adreport.sources.pages import read_pages
from adreport.sources.tables import Tables
from adreport.streams import (
    AD_ACCOUNTS,
    AD_REPORT,
    AD_SETS,
    ADS,
    CAMPAIGN_REPORT,
    CAMPAIGNS,
    STREAMS,
    Stream,
)

BUDGET_CATALOG_PATH = Path(__file__).parent / "config" / "budget_catalog.json"


def _get_latest_records(
    load: Load, stream: Stream, settings: SyncSettings
) -> DataFrame:
    records = (
        load.records(stream, "parent_id") if stream.is_report else load.records(stream)
    )
    if stream.is_report and settings.checks_requests:
        records = records.withColumn("stats", filter_metrics(settings.metrics))
    return latest_by_key(records, stream.keys, PAGE_ORDER)


def _find_out_of_scope_records(load: Load, settings: SyncSettings) -> DataFrame:
    """Return the report records to reject. The result is usually small enough to broadcast."""
    windows = (
        get_run_windows(settings.runs, settings.default_window)
        if settings.checks_requests
        else None
    )

    def find_for_report(report: Stream) -> DataFrame:
        parents = load.records(report.parent)
        if report.parent.name in settings.hooks:
            parents = settings.hooked(
                report.parent, _get_latest_records(load, report.parent, settings)
            )
        return find_out_of_scope_records(
            load, report, parents.select("id").distinct(), windows
        )

    return materialize(union_all(map(find_for_report, load.reports)))


def _find_period_warnings(load: Load, report: Stream) -> DataFrame:
    non_daily_records = load.records(report, "stream_name").filter(~is_one_day())
    period_expr = "to_json(struct(start_time, end_time)) AS sent"
    return non_daily_records.selectExpr(
        "*", "'$' AS path", "'not_one_day' AS rule", period_expr
    )


@scratch_scope()
def run_sync(
    spark: SparkSession, pages_dir: str, output_dir: str | None, settings: SyncSettings
) -> Warehouse:
    """Load a folder of page files into one table per selected stream, overwriting existing tables.

    The most recently fetched record is kept for each key, regardless of page order or duplicates.
    Invalid input never fails the sync: rejected pages and elements go to ``quarantine``, invalid values
    to ``warnings``, and misconfigured runs to ``run_problems``. All tables are committed atomically.
    """
    pages = read_pages(spark, pages_dir, settings.page_format)
    load = Load(
        pages, settings.catalog.streams_to_read, need_stats=settings.checks_requests
    )
    if load.reports:
        load.reject_reports(_find_out_of_scope_records(load, settings))

    warehouse = Warehouse(spark, output_dir)
    warnings = load.warnings(
        *(_find_period_warnings(load, report) for report in load.reports)
    )
    changes = [
        replace_streams(
            warehouse, "quarantine", settings.redacted(load.quarantine()), load.streams
        ),
        replace_streams(
            warehouse, "warnings", settings.redacted(warnings), load.streams
        ),
    ]
    if settings.checks_requests:
        validated_runs = validate_runs(settings.runs, settings.default_window)
        changes.append(
            replace("run_problems", validated_runs.filter("problem IS NOT NULL"))
        )
    for stream in settings.catalog.streams:
        for name, df in settings.outputs(
            stream, _get_latest_records(load, stream, settings)
        ).items():
            changes.append(get_stream_table(warehouse, stream, name).replace(df))
    return warehouse.commit(*changes)


def sync_summary(
    warehouse: Warehouse, streams: Sequence[Stream] = STREAMS
) -> DataFrame:
    """Return the row count, latest fetch time and date range (reports only) per stream and account."""

    def read_with_day(stream: Stream) -> DataFrame:
        day = (
            report_day() if stream.is_report else F.lit(None).cast("date").alias("day")
        )
        return warehouse.read(stream.name).select("account_id", "fetched_at", day)

    return (
        union_streams(
            [stream for stream in streams if stream.name in warehouse], read_with_day
        )
        .groupBy("stream_name", "account_id")
        .agg(
            F.count("*").alias("row_count"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def _sync_folder(tables: Tables, output_dir: str | None, **settings) -> Warehouse:
    pages_dir, page_format = tables.page_files()
    return run_sync(
        tables.spark,
        pages_dir,
        output_dir,
        SyncSettings(page_format=page_format, **settings),
    )


def full_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all six streams from the landed pages and return a summary per stream and account."""
    tables = Tables(spark, data_dir)
    return sync_summary(_sync_folder(tables, output_dir, runs=tables.runs()))


def sync_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None, stream: Stream
) -> DataFrame:
    """Load one stream as ``full_sync`` would, and return its table."""
    tables = Tables(spark, data_dir)
    runs = tables.runs() if stream.is_report else None
    warehouse = _sync_folder(tables, output_dir, runs=runs, catalog=Catalog.of(stream))
    attribute_cols = [name for name in stream.fields if name not in stream.keys]
    return warehouse.read(stream.name).select(
        *stream.keys, "account_id", "fetched_at", *attribute_cols
    )


def sync_ad_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the accounts, with their billing addresses, from the landed pages."""
    return sync_stream(spark, data_dir, output_dir, AD_ACCOUNTS)


def sync_campaigns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the campaigns from the landed pages."""
    return sync_stream(spark, data_dir, output_dir, CAMPAIGNS)


def sync_ad_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the ad sets, with budgets, frequency caps and targeting, from the landed pages."""
    return sync_stream(spark, data_dir, output_dir, AD_SETS)


def sync_ads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the ads, with call to action, assets and tracking links, from the landed pages."""
    return sync_stream(spark, data_dir, output_dir, ADS)


def sync_ads_daily_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the daily report for each listed ad, within its run's date window, with exact decimals."""
    return sync_stream(spark, data_dir, output_dir, AD_REPORT)


def sync_campaign_daily_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the daily report for each listed campaign, within its run's date window, with exact decimals."""
    return sync_stream(spark, data_dir, output_dir, CAMPAIGN_REPORT)


def sync_selected_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    catalog_file: str | Path = BUDGET_CATALOG_PATH,
) -> DataFrame:
    """Sync the streams and fields selected in a catalog file, and count non-null values per field."""
    catalog = Catalog.from_file(catalog_file)
    warehouse = _sync_folder(Tables(spark, data_dir), output_dir, catalog=catalog)

    def count_non_nulls(stream: Stream) -> DataFrame:
        count_exprs = (
            f"struct('{path}' AS field_path, count(*) AS row_count, count({path}) AS filled_count)"
            for path in catalog.paths(stream)
        )
        return warehouse.read(stream.name).selectExpr(
            f"inline(array({', '.join(count_exprs)}))"
        )

    return union_streams(catalog.streams, count_non_nulls)
