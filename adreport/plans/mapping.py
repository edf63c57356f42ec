"""User-defined transformations of loaded records: file-based stream maps and record hook functions."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreport.folders import materialize, scratch_scope
from adreport.functions.text import null_if_empty, normalize_whitespace
from adreport.operators.hierarchy import look_up
from adreport.operators.keys import LOG_ORDER, union_all
from adreport.operators.stream_maps import read_stream_maps
from adreport.plans.settings import RecordHook
from adreport.sinks.stream_tables import get_stream_table
from adreport.sinks.warehouse import Warehouse, replace
from adreport.sources.tables import Tables
from adreport.streams import CAMPAIGN_REPORT, Stream

_CONFIG_DIR = Path(__file__).parent / "config"


@scratch_scope()
def write_mapped_streams(
    tables: Tables, output_dir: str | None, maps_file: str | Path
) -> dict[str, DataFrame]:
    """Apply the stream maps in ``maps_file`` to deduplicated log records and return the written tables."""
    mappings = read_stream_maps(maps_file)
    changes = []
    for stream in dict.fromkeys(mapping.stream for mapping in mappings):
        stream_mappings = [mapping for mapping in mappings if mapping.stream == stream]
        records = tables.log(stream).dropDuplicates(["record_id"])
        if len(stream_mappings) > 1:
            records = materialize(records)
        changes += [
            replace(mapping.table, mapping.apply(records))
            for mapping in stream_mappings
        ]
    warehouse = Warehouse(tables.spark, output_dir).commit(*changes)
    return {mapping.table: warehouse.read(mapping.table) for mapping in mappings}


def stream_map_mask_accounts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    maps_file: str | Path = _CONFIG_DIR / "mask_accounts.json",
) -> DataFrame:
    """Write accounts with tax IDs hashed and street addresses removed, for wider sharing."""
    mapped_tables = write_mapped_streams(Tables(spark, data_dir), output_dir, maps_file)
    return union_all(mapped_tables.values()).drop("run_id", "account_id", "fetched_at")


def stream_map_split_ads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    maps_file: str | Path = _CONFIG_DIR / "split_ads.json",
) -> DataFrame:
    """Write ads under several aliases, each with its own filter, and return the rows tagged by alias."""
    mapped_tables = write_mapped_streams(Tables(spark, data_dir), output_dir, maps_file)
    output_cols = ("record_id", "id", "ad_set_id", "status", "fetched_at")
    return union_all(
        df.select(F.lit(alias).alias("alias"), *output_cols)
        for alias, df in mapped_tables.items()
    )


def keep_records(records: DataFrame) -> DataFrame:
    """No-op record hook that returns the records unchanged."""
    return records


def tidy_unarchived(records: DataFrame) -> DataFrame:
    """Record hook that filters out archived entities and normalizes whitespace in names."""
    unarchived = records.filter("NOT status <=> 'ARCHIVED'")
    return unarchived.withColumn("name", null_if_empty(normalize_whitespace("name")))


def write_with_parent_hook(
    tables: Tables,
    output_dir: str | None,
    report: Stream,
    hook: RecordHook = keep_records,
) -> Warehouse:
    """Apply the hook to the report's current parent entities, then write them and their report rows.

    The output tables are named ``kept_<stream>``.
    """
    warehouse = Warehouse(tables.spark, output_dir)
    streams = (report.parent, report)
    parent_table, report_table = (
        get_stream_table(warehouse, s, f"kept_{s.name}", LOG_ORDER) for s in streams
    )
    warehouse.write(parent_table.replace(hook(tables.current(report.parent))))
    parents = warehouse.read(parent_table.name)
    return warehouse.commit(
        report_table.replace(
            look_up(tables.current(report), "entity_id", parents, how="semi")
        )
    )


def record_hook_campaigns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write unarchived campaigns with normalized names, and count the report rows for each campaign."""
    warehouse = write_with_parent_hook(
        Tables(spark, data_dir), output_dir, CAMPAIGN_REPORT, tidy_unarchived
    )
    counts = (
        warehouse.read("kept_campaign_daily_report")
        .groupBy(F.col("entity_id").alias("id"))
        .count()
    )
    return (
        warehouse.read("kept_campaigns")
        .join(counts, "id", "left")
        .selectExpr(
            "id", "account_id", "name", "status", "coalesce(count, 0) AS report_rows"
        )
    )
