"""Extract elements and typed records from raw response pages, parsing each body once.

A page's *container* is the response field that holds the stream's records. The page is *usable*
if the container is an array or an object. Its *elements* are the array's items or the single object,
and its *records* are the elements that are objects.

There are three parsing levels, cheapest first: ``add_page_metadata`` for pagination and counts,
``parse_pages`` for untyped elements, and ``parse_typed_records`` for typed and validated records.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adreport.folders import materialize
from adreport.functions import json_sql, plain_pages, records
from adreport.functions.sql_text import with_pushdown_barrier, let, sql_literals
from adreport.streams import AD_REPORT, STREAMS, STRING, Stream

NEXT_PAGE_FIELD = "next_page"
MAX_REPEATED_PAGES = 2_000_000
PAGE_LINEAGE_COLUMNS = (
    "page_id",
    "run_id",
    "stream_name",
    "account_id",
    "parent_id",
    "fetched_at",
)

_UNUSABLE_BODY_SQL = "IF(problem IS NULL, NULL, body) AS unusable_body"
_IS_ELEMENT_OR_UNUSABLE = "position IS NOT NULL OR problem IS NOT NULL"


def _stream_filter_sql(streams: Sequence[Stream]) -> str:
    return f"stream_name IN ({sql_literals(stream.name for stream in streams)})"


def in_streams(streams: Sequence[Stream]) -> Column:
    return F.expr(_stream_filter_sql(streams))


def case_by_stream(
    streams: Sequence[Stream], build_sql: Callable[[Stream], str]
) -> str:
    """Build a SQL CASE on ``stream_name`` using ``build_sql`` for each stream; other streams yield null."""
    streams_by_sql: dict[str, list[Stream]] = {}
    for stream in streams:
        streams_by_sql.setdefault(build_sql(stream), []).append(stream)
    branches = (
        f"WHEN {_stream_filter_sql(group)} THEN {sql}"
        for sql, group in streams_by_sql.items()
    )
    return f"CASE {' '.join(branches)} END"


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by ``page_id``.

    Duplicates are rare, so they are detected by id and only their bodies are shuffled. If there are too many
    ids to broadcast, all pages are shuffled. In both cases, duplicates are combined map-side first.
    """
    duplicate_ids = materialize(
        pages.groupBy("page_id").count().filter("count > 1").select("page_id")
    )
    duplicate_count = duplicate_ids.count()
    if duplicate_count > MAX_REPEATED_PAGES:
        return pages.dropDuplicates(["page_id"])
    if not duplicate_count:
        return pages
    deduplicated_pages = pages.join(
        F.broadcast(duplicate_ids), "page_id", "semi"
    ).dropDuplicates(["page_id"])
    return pages.join(F.broadcast(duplicate_ids), "page_id", "anti").union(
        deduplicated_pages
    )


def _elements_sql(streams: Sequence[Stream], element_type: str) -> str:
    def build_stream_sql(stream: Stream) -> str:
        single_object_sql = let(
            "lone",
            json_sql.get_value("document", stream.container),
            f"IF({json_sql.is_object('lone')}, array(CAST(lone AS {element_type})), NULL)",
        )
        array_sql = json_sql.get_value(
            "document", stream.container, f"array<{element_type}>"
        )
        return f"coalesce({array_sql}, {single_object_sql})"

    return case_by_stream(streams, build_stream_sql)


def _page_error_sql(
    streams: Sequence[Stream], is_usable: str = "elements IS NOT NULL"
) -> str:
    return f"""CASE
        WHEN {is_usable} THEN NULL
        WHEN NOT {_stream_filter_sql(streams)} THEN 'unknown_stream'
        WHEN document IS NULL THEN 'invalid_json'
        ELSE 'no_container'
    END AS problem"""


def _next_token(token_member: str) -> str:
    # The metadata parse loses precision on large numbers, so the rare page with such a token is reparsed.
    exact_token = json_sql.get_value(json_sql.parse("body"), token_member)
    digits = json_sql.to_plain_string(
        f"IF(schema_of_variant(token) = 'DOUBLE', {exact_token}, token)"
    )
    token_text = f"coalesce({json_sql.as_string('token')}, regexp_extract({digits}, '^-?[1-9][0-9]*$', 0))"
    return let(
        "token",
        json_sql.get_value("document", token_member),
        f"nullif({token_text}, '')",
    )


def add_page_metadata(
    pages: DataFrame,
    token_member: str = NEXT_PAGE_FIELD,
    streams: Sequence[Stream] = STREAMS,
) -> DataFrame:
    """Add pagination and monitoring columns to each page.

    ``problem`` is null for a usable page; otherwise it is unknown_stream, invalid_json or no_container.
    ``next_token`` is the ``token_member`` field if it is a non-empty string or a non-zero integer.
    Also adds the page's ``element_count``, ``record_count`` and distinct non-empty ids (``listed_ids``).
    """
    ids_sql = f"transform(elements, element -> {json_sql.as_string('element.id')})"
    element_type = records.variant_schema(StructType().add("id", STRING))
    return (
        pages.selectExpr(
            "*",
            with_pushdown_barrier(
                json_sql.parse("body", exact_numbers=False), "document"
            ),
        )
        .selectExpr(
            "*", with_pushdown_barrier(_elements_sql(streams, element_type), "elements")
        )
        .selectExpr(
            "* EXCEPT (document, elements)",
            _page_error_sql(streams),
            f"IF(elements IS NULL, NULL, {_next_token(token_member)}) AS next_token",
            "array_size(elements) AS element_count",
            f"array_size(filter(elements, each -> {records.is_source_object('each')})) AS record_count",
            f"filter(array_distinct({ids_sql}), id -> id != '') AS listed_ids",
        )
    )


def extract_request_events(
    pages: DataFrame, streams: Sequence[Stream] = STREAMS
) -> DataFrame:
    """Return status events for first-page requests: the pagination chain key, ``event`` and source page.

    A first page marks its own request as ``answered``, or ``failed`` if the page is unusable. A page of
    ads or campaigns also marks the report request for each of its non-empty ids as ``due``.
    """
    parents = list(
        dict.fromkeys(stream.parent for stream in streams if stream.is_report)
    )

    def build_due_events(parent: Stream) -> str:
        report_names = (stream.name for stream in streams if stream.parent == parent)
        structs = ", ".join(
            f"('{name}' AS stream_name, id AS parent_id, 'due' AS event)"
            for name in report_names
        )
        return f"flatten(transform(listed_ids, id -> array({structs})))"

    response_event_sql = "array((stream_name, parent_id, IF(problem IS NULL, 'answered', 'failed') AS event))"
    events_sql = f"""inline(concat(
        IF(request_token IS NULL, {response_event_sql}, array()),
        IF(problem IS NULL AND {_stream_filter_sql(parents)}, {case_by_stream(parents, build_due_events)}, array())))"""
    relevant_pages = pages.filter(
        f"request_token IS NULL OR {_stream_filter_sql(parents)}"
    )
    pages_with_metadata = add_page_metadata(relevant_pages, streams=streams)
    return pages_with_metadata.selectExpr(
        "page_id", "fetched_at", "run_id", "account_id", events_sql
    )


def parse_pages(pages: DataFrame, streams: Sequence[Stream] = STREAMS) -> DataFrame:
    """Add each page's parsed ``document``, its ``elements`` as VARIANT with exact numbers, and ``problem``."""
    return (
        pages.selectExpr("*", with_pushdown_barrier(json_sql.parse("body"), "document"))
        .selectExpr(
            "*", with_pushdown_barrier(_elements_sql(streams, "variant"), "elements")
        )
        .selectExpr("*", _page_error_sql(streams))
    )


def explode_elements(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per ``element`` with its ``position``, plus a null-element row per unusable page.

    The body of an unusable page is retained in ``unusable_body``. All other bodies are dropped.
    """
    page_cols = (*PAGE_LINEAGE_COLUMNS, "problem")
    return (
        parsed_pages.selectExpr(*page_cols, _UNUSABLE_BODY_SQL, "elements")
        .selectExpr(
            *page_cols,
            "unusable_body",
            "posexplode_outer(elements) AS (position, element)",
        )
        .filter(_IS_ELEMENT_OR_UNUSABLE)
    )


def record_column(stream: Stream) -> str:
    """Return the stream's record column name in ``parse_typed_records`` output. Reports share one column."""
    return (
        "report_record"
        if stream.declared == AD_REPORT.declared
        else f"{stream.name}_record"
    )


def _plain_records_sql(stream: Stream) -> str:
    array_type = f"array<{stream.declared.simpleString()}>"
    if stream.container:
        return f"from_json(body, '{stream.container} {array_type}').{stream.container}"
    return f"from_json(body, '{array_type}')"


def _typed_rows_sql(stream: Stream, columns: Sequence[str]) -> str:
    """Build SQL for a page's rows: record columns, violation ``marks``, and the ``element`` if it has violations."""

    def build_row_sql(record: str, markers: str, element: str) -> str:
        fields = (
            f"{record if column == record_column(stream) else 'NULL'} AS {column}"
            for column in columns
        )
        return f"struct(at AS position, {', '.join(fields)}, {markers} AS marks, {element} AS element)"

    bindings = {
        "outline": records.cast_to_variant_schema("element", stream.declared),
        "record": records.cast_to_declared_type("outline", stream.declared),
        "marks": records.violation_markers(
            "element", "outline", "record", stream.declared
        ),
    }
    validated_row_sql = build_row_sql(
        "record", "marks", "IF(marks = '', NULL, element)"
    )
    for name, value in reversed(bindings.items()):
        validated_row_sql = let(name, value, validated_row_sql)
    fast_path_row_sql = build_row_sql(
        records.stored("record", stream.declared), "''", "NULL"
    )
    return f"""IF(is_plain,
        transform({_plain_records_sql(stream)}, (record, at) -> {fast_path_row_sql}),
        transform(elements, (element, at) -> {validated_row_sql}))"""


def parse_typed_records(
    pages: DataFrame, streams: Sequence[Stream] = STREAMS
) -> DataFrame:
    """Cast and validate the elements of all ``streams`` in one pass, without a shuffle.

    Returns one row per element or unusable page. Each record is stored in its stream's
    ``record_column``. ``faults`` lists an element's schema violations. ``sent`` holds the JSON
    of an element with violations, or the body of an unusable page.
    """
    columns = list(dict.fromkeys(map(record_column, streams)))
    return (
        pages.selectExpr(
            "*",
            with_pushdown_barrier(
                case_by_stream(streams, plain_pages.is_plain), "is_plain"
            ),
        )
        .selectExpr(
            "*",
            with_pushdown_barrier(
                f"IF(is_plain, NULL, {json_sql.parse('body')})", "document"
            ),
        )
        .selectExpr(
            "*", with_pushdown_barrier(_elements_sql(streams, "variant"), "elements")
        )
        .selectExpr("*", _page_error_sql(streams, "is_plain OR elements IS NOT NULL"))
        .selectExpr("*", _UNUSABLE_BODY_SQL)
        .selectExpr(
            "*",
            f"inline_outer({case_by_stream(streams, lambda stream: _typed_rows_sql(stream, columns))})",
        )
        .filter(_IS_ELEMENT_OR_UNUSABLE)
        .selectExpr(
            *PAGE_LINEAGE_COLUMNS,
            "position",
            "problem",
            *columns,
            f"{records.schema_violations('element', 'marks')} AS faults",
            f"coalesce(unusable_body, {json_sql.json_text('element')}) AS sent",
        )
    )
