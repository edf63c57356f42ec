"""Data quality checks of source responses against the declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreport.folders import materialize, scratch_scope
from adreport.functions import json_sql, plain_pages, records
from adreport.functions.names import normalize_column_name_expr
from adreport.functions.sql_text import with_pushdown_barrier
from adreport.operators.keys import join_on
from adreport.operators.loading import LINEAGE_COLUMNS, Load
from adreport.operators.pages import (
    PAGE_LINEAGE_COLUMNS,
    NEXT_PAGE_FIELD,
    case_by_stream,
    deduplicate_pages,
    in_streams,
    parse_pages,
    record_column,
    explode_elements,
)
from adreport.sinks.warehouse import Warehouse, replace
from adreport.sources.tables import Tables
from adreport.streams import REPORT_STREAMS, STREAMS, Stream


def exact_metric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every landed metric value as a decimal and classify the conversion result.

    ``value_state`` is exact or rounded for a successfully parsed value, and otherwise absent, json_null,
    not_number or overflow. Values are never converted to binary floating point.
    """
    pages = deduplicate_pages(
        Tables(spark, data_dir).pages().filter(in_streams(REPORT_STREAMS))
    )
    stats_type = records.variant_schema(REPORT_STREAMS[0].declared["stats"].dataType)
    stats_sql = json_sql.member("element", "stats", stats_type)
    value_state_sql = f"""CASE
        WHEN field_value IS NOT NULL THEN IF({json_sql.loses_precision("sent")}, 'rounded', 'exact')
        WHEN sent IS NULL THEN 'absent'
        WHEN is_variant_null(sent) THEN 'json_null'
        ELSE IF({json_sql.kind("sent")} = 'number', 'overflow', 'not_number')
    END"""
    return (
        explode_elements(parse_pages(pages, REPORT_STREAMS))
        .selectExpr(
            "page_id", "position", f"posexplode({stats_sql}) AS (entry_no, entry)"
        )
        .filter(records.is_source_object("entry"))
        .selectExpr(
            "* EXCEPT (entry)",
            f"{json_sql.as_string('entry.field_type')} AS field_type",
            f"{json_sql.as_decimal('entry.field_value')} AS field_value",
            "entry.field_value AS sent",
        )
        .selectExpr("* EXCEPT (sent)", f"{value_state_sql} AS value_state")
    )


@scratch_scope()
def record_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every landed element against its schema, including nested fields, and return violations.

    Valid elements are written to ``clean_<stream>``. Invalid ones are written to ``offending_elements``
    with their source JSON, so they can be repaired and replayed.
    """
    load = Load(deduplicate_pages(Tables(spark, data_dir).pages()))

    def get_valid_records(stream: Stream) -> DataFrame:
        valid_rows = load.rows.filter(in_streams([stream])).filter(
            "problem IS NULL AND sent IS NULL"
        )
        return valid_rows.select(*LINEAGE_COLUMNS, f"{record_column(stream)}.*")

    invalid_rows = load.rows.filter("faults IS NOT NULL").select(
        *PAGE_LINEAGE_COLUMNS, "position", "faults", "sent"
    )
    warehouse = Warehouse(spark, output_dir).commit(
        *(
            replace(f"clean_{stream.name}", get_valid_records(stream))
            for stream in STREAMS
        ),
        replace("offending_elements", invalid_rows),
        replace("quarantine", load.quarantine().filter("position IS NULL")),
    )
    return (
        warehouse.read("offending_elements")
        .select("page_id", "position", "stream_name", F.inline("faults"))
        .select("page_id", "position", "path", "stream_name", "rule")
    )


def schema_drift(
    spark: SparkSession, data_dir: str, token_member: str = NEXT_PAGE_FIELD
) -> DataFrame:
    """Find source fields that no schema declares, with their first and last seen times.

    Undeclared record fields are dropped on load. An undeclared page-level field may be a renamed
    next-page token, which would silently stop all pagination after the first page.
    """

    def build_record_drift_sql(stream: Stream) -> str:
        return f"flatten(transform(elements, each -> {records.undeclared_members('each', stream.declared)}))"

    def build_page_drift_sql(stream: Stream) -> str:
        return records.members_except(
            json_sql.get_value("document"), [stream.container, token_member]
        )

    enveloped_streams = [stream for stream in STREAMS if stream.container]
    drift_sql = f"""stack(2, 'record', {case_by_stream(STREAMS, build_record_drift_sql)},
        'page', {case_by_stream(enveloped_streams, build_page_drift_sql)}) AS (level, members)"""
    page_cols = ("page_id", "stream_name", "fetched_at")
    # A pattern match rules out drift for most pages, and is much cheaper than parsing every object.
    no_drift_sql = case_by_stream(
        STREAMS, lambda stream: plain_pages.is_plain_and_declared(stream, token_member)
    )
    pages = (
        Tables(spark, data_dir)
        .pages()
        .selectExpr("*", with_pushdown_barrier(no_drift_sql, "without_drift"))
    )
    return (
        parse_pages(pages.filter("NOT without_drift"))
        .filter("problem IS NULL")
        .selectExpr(*page_cols, drift_sql)
        .filter("size(members) > 0")
        .dropDuplicates(["page_id", "level"])
        .select(*page_cols, "level", F.inline("members"))
        .groupBy("stream_name", "level", "path")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("page_id").alias("page_count"),
            F.expr(
                f"array_join(sort_array(collect_set({json_sql.kind('sent')})), ',') AS json_kinds"
            ),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every source field name to its warehouse column name, and flag collisions.

    ``operators.shaping.normalize_names`` applies the same rule to a table's columns.
    """
    field_names_sql = (
        f"array_compact(transform(elements, each -> {json_sql.member_names('each')}))"
    )
    per_page = parse_pages(Tables(spark, data_dir).pages()).selectExpr(
        "page_id", "stream_name", f"flatten({field_names_sql}) AS names"
    )
    name_mapping = (
        per_page.dropDuplicates(["page_id"])
        .select("stream_name", F.explode("names").alias("source_name"))
        .groupBy("stream_name", "source_name")
        .agg(
            normalize_column_name_expr("source_name").alias("column_name"),
            F.count("*").alias("record_count"),
        )
    )
    name_mapping = materialize(name_mapping)
    join_keys = ["stream_name", "column_name"]
    return join_on(
        name_mapping,
        name_mapping.groupBy(*join_keys).agg((F.count("*") > 1).alias("collides")),
        join_keys,
    )
