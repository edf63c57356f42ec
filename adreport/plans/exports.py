"""Jobs that export landed records without merging, as raw elements, JSON Lines or packed rows."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreport.folders import materialize, scratch_scope
from adreport.functions import json_sql
from adreport.functions.json_records import deserialize_record, serialize_record
from adreport.operators.catalog import Catalog
from adreport.operators.keys import union_streams, union_all
from adreport.operators.loading import CONTEXT_COLUMNS, QUARANTINE_COLUMNS, Load
from adreport.operators.pages import (
    case_by_stream,
    deduplicate_pages,
    in_streams,
    parse_pages,
    explode_elements,
)
from adreport.operators.shaping import normalize_names
from adreport.operators.stream_maps import StreamMap
from adreport.plans.settings import SyncSettings
from adreport.sinks.packed import pack_records
from adreport.sinks.page_ledger import PageLedger
from adreport.sinks.warehouse import Warehouse, append, replace
from adreport.sources.tables import Tables
from adreport.streams import AD_ACCOUNTS, CAMPAIGN_REPORT, CAMPAIGNS, STREAMS, Stream


@scratch_scope()
def extract_page_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode pages into a table of raw JSON elements, preserving all fields and numeric precision.

    When the source adds or changes a field, it can be read from this table without refetching.
    """
    key_sql = case_by_stream(
        STREAMS, lambda stream: json_sql.member("element", stream.keys[0])
    )
    pages = deduplicate_pages(Tables(spark, data_dir).pages())
    elements = materialize(
        explode_elements(parse_pages(pages))
        .selectExpr(
            "* EXCEPT (element)",
            f"{json_sql.kind('element')} AS json_kind",
            f"{json_sql.as_string(key_sql)} AS record_key",
            f"array_size({json_sql.member_names('element')}) AS member_count",
            f"{json_sql.json_text('element')} AS element_json",
        )
        .withColumnsRenamed({"problem": "reason", "unusable_body": "sent"})
    )
    warehouse = Warehouse(spark, output_dir).commit(
        replace(
            "page_elements", elements.filter("reason IS NULL").drop("reason", "sent")
        ),
        replace(
            "quarantine",
            elements.filter("reason IS NOT NULL").select(*QUARANTINE_COLUMNS),
        ),
    )
    lineage_cols = ("page_id", "position", "stream_name", "account_id", "parent_id")
    return warehouse.read("page_elements").select(
        *lineage_cols, "json_kind", "record_key", "member_count", "element_json"
    )


def _describe_lines(lines: DataFrame, stream: Stream) -> DataFrame:
    name_col, time_col = (
        ("entity_name", "start_time") if stream.is_report else ("name", "created_at")
    )
    null_count_sql = " + ".join(
        f"CAST(record.{field} IS NULL AS INT)" for field in stream.fields
    )
    return lines.withColumn("record", deserialize_record("line", stream)).selectExpr(
        f"record.{stream.keys[0]} AS record_key",
        f"record.{name_col} AS record_name",
        f"record.{time_col} AS record_time",
        f"{null_count_sql} AS null_fields",
        "line",
    )


def _iter_outputs(
    load: Load, settings: SyncSettings
) -> Iterator[tuple[str, Stream, DataFrame]]:
    for stream in settings.catalog.streams:
        records = load.records(stream, "stream_name", "parent_id")
        yield from (
            (name, stream, df) for name, df in settings.outputs(stream, records).items()
        )


def _filter_selected_streams(pages: DataFrame, catalog: Catalog) -> DataFrame:
    return (
        pages
        if set(STREAMS) <= set(catalog.streams)
        else pages.filter(in_streams(catalog.streams))
    )


@scratch_scope()
def export_json_lines(
    pages: DataFrame,
    warehouse: Warehouse,
    settings: SyncSettings = SyncSettings(),
    need_key: bool = False,
) -> None:
    """Apply ``settings`` to the pages' records and overwrite the ``<output>_jsonl`` directories."""
    pages = deduplicate_pages(_filter_selected_streams(pages, settings.catalog))
    load = Load(pages, settings.catalog.streams, need_key=need_key, need_stats=False)
    changes = [replace("quarantine", settings.redacted(load.quarantine()))]
    for name, stream, df in _iter_outputs(load, settings):
        lines = df.select(
            serialize_record(stream, df.drop(*CONTEXT_COLUMNS).schema).alias("line")
        )
        changes.append(replace(f"{name}_jsonl", lines, file_format="text"))
    warehouse.commit(*changes)


@scratch_scope()
def export_packed(
    pages: DataFrame, warehouse: Warehouse, settings: SyncSettings = SyncSettings()
) -> None:
    """Apply ``settings`` to the records of new pages and append them to the ``packed_<output>`` tables.

    Pages are added to the ledger in the same commit as their records, so reloading is idempotent.
    """
    ledger = PageLedger("packed_pages")
    pages = ledger.new_pages(
        _filter_selected_streams(pages, settings.catalog), warehouse
    )
    load = Load(pages, settings.catalog.streams, need_stats=False)
    packed_outputs = {
        name: pack_records(df, stream)
        for name, stream, df in _iter_outputs(load, settings)
    }
    warehouse.commit(
        *(
            append(f"packed_{name}", normalize_names(df))
            for name, df in packed_outputs.items()
        ),
        append("packed_quarantine", settings.redacted(load.quarantine())),
        ledger.entries(pages),
    )


def sync_to_json_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all landed records as typed JSON Lines, one directory per stream, and read them back.

    Records are not merged or filtered, so duplicate and null keys must be handled downstream.
    """
    warehouse = Warehouse(spark, output_dir)
    export_json_lines(Tables(spark, data_dir).pages(), warehouse)
    return union_streams(
        STREAMS,
        lambda stream: _describe_lines(warehouse.read(f"{stream.name}_jsonl"), stream),
    )


def sync_to_packed_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the records of new pages to tables that store each record in a single JSON column."""
    warehouse = Warehouse(spark, output_dir)
    export_packed(Tables(spark, data_dir).pages(), warehouse)
    lineage_cols = (
        "page_id",
        "position",
        "stream_name",
        "run_id",
        "account_id",
        "fetched_at",
    )
    return union_all(
        warehouse.read(f"packed_{stream.name}") for stream in STREAMS
    ).select(*lineage_cols, "record_key", "start_time", "end_time", "data")


def name_campaign(records: DataFrame) -> DataFrame:
    """Record hook that drops report records without stats and adds the requested campaign's ID."""
    return records.filter("stats IS NOT NULL").withColumn(
        "campaign_id", F.col("parent_id")
    )


# Settings for sharing data externally: include campaign metrics, exclude addresses and raw tax IDs.
SHAREABLE_SETTINGS = SyncSettings(
    hooks={CAMPAIGN_REPORT.name: name_campaign},
    catalog=Catalog(
        {
            AD_ACCOUNTS.name: [
                name for name in AD_ACCOUNTS.fields if name != "billing_address"
            ],
            CAMPAIGNS.name: CAMPAIGNS.fields,
            CAMPAIGN_REPORT.name: [
                name for name in CAMPAIGN_REPORT.fields if name != "entity_name"
            ],
        }
    ),
    stream_maps=[
        StreamMap(
            AD_ACCOUNTS.name,
            columns={"tax_id_hash": "sha2(tax_id, 256)"},
            drop=["tax_id"],
        ),
        StreamMap(CAMPAIGNS.name, alias="active_campaigns", where="status = 'ACTIVE'"),
    ],
)


def sync_configured_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export masked accounts, active campaigns and campaign reports to both sinks, and read them back."""
    pages = Tables(spark, data_dir).pages()
    warehouse = Warehouse(spark, output_dir)
    export_json_lines(pages, warehouse, SHAREABLE_SETTINGS, need_key=True)
    export_packed(pages, warehouse, SHAREABLE_SETTINGS)

    def read_output(stream: Stream, name: str) -> DataFrame:
        lines = warehouse.read(f"{name}_jsonl").selectExpr(
            "'json_lines' AS sink", "line AS data"
        )
        exported_records = lines.union(
            warehouse.read(f"packed_{name}").selectExpr("'packed'", "data")
        )
        key_col = stream.keys[0]
        time_col = "start_time" if stream.is_report else "created_at"
        schema = f"{key_col} STRING, {time_col} TIMESTAMP, tax_id_hash STRING, campaign_id STRING"
        return exported_records.withColumn(
            "record", F.from_json("data", schema)
        ).selectExpr(
            "sink",
            f"'{name}' AS output_name",
            f"record.{key_col} AS record_key",
            f"record.{time_col} AS record_time",
            "record.tax_id_hash",
            "record.campaign_id",
            "array_join(sort_array(json_object_keys(data)), ',') AS field_names",
            "data",
        )

    streams = SHAREABLE_SETTINGS.catalog.streams
    return union_all(
        read_output(stream, name)
        for stream in streams
        for name in SHAREABLE_SETTINGS.output_names(stream)
    )
