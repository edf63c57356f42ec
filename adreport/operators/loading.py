"""Load raw pages into valid records, quarantined rows and schema warnings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from adreport.folders import materialize
from adreport.functions.json_records import serialize_record
from adreport.functions.sql_text import first_matching_name
from adreport.operators.hierarchy import look_up
from adreport.operators.keys import join_on, union_all
from adreport.operators.pages import (
    PAGE_LINEAGE_COLUMNS,
    case_by_stream,
    in_streams,
    record_column,
    parse_typed_records,
)
from adreport.operators.runs import build_request_mismatch_rules
from adreport.streams import STREAMS, Stream

ELEMENT_KEY = ("page_id", "position")
# Columns that trace a loaded record back to its source.
LINEAGE_COLUMNS = ("run_id", "account_id", "fetched_at", *ELEMENT_KEY)
# All metadata columns that can accompany a record's own fields.
CONTEXT_COLUMNS = (*LINEAGE_COLUMNS, "stream_name", "parent_id")
QUARANTINE_COLUMNS = (*PAGE_LINEAGE_COLUMNS, "position", "reason", "sent")
WARNING_COLUMNS = (*ELEMENT_KEY, "path", "stream_name", "rule", "sent")


def _rejection_reason(stream: Stream, need_key: bool, need_stats: bool) -> str:
    record_col = record_column(stream)
    conditions = {"not_an_object": f"{record_col} IS NULL"}
    if need_key:
        conditions["null_key"] = " OR ".join(
            f"{record_col}.{key} IS NULL" for key in stream.keys
        )
    if need_stats and stream.is_report:
        conditions["no_stats"] = f"{record_col}.stats IS NULL"
    return first_matching_name(conditions)


class Load:
    """Parse the given streams' pages once and materialize them in a scratch table shared by all outputs.

    Unusable pages and non-object elements are always rejected. Records with a null key column and
    report records without stats are also rejected, unless ``need_key`` or ``need_stats`` is disabled.
    Pages from other streams are skipped; when loading all streams, pages from unknown streams are rejected.

    Duplicate pages produce duplicate records. This avoids shuffling all response bodies and is safe if
    records are later deduplicated by key; otherwise, apply ``deduplicate_pages`` to the input first.
    """

    def __init__(
        self,
        pages: DataFrame,
        streams: Sequence[Stream] = STREAMS,
        *,
        need_key: bool = True,
        need_stats: bool = True,
    ):
        self.streams = streams
        self.reports = [stream for stream in streams if stream.is_report]
        self._verdicts: DataFrame | None = None
        if not set(STREAMS) <= set(streams):
            pages = pages.filter(in_streams(streams))
        rejection_sql = case_by_stream(
            streams, lambda stream: _rejection_reason(stream, need_key, need_stats)
        )
        typed_records = parse_typed_records(pages, streams)
        self.rows = materialize(
            typed_records.selectExpr(
                "*", f"coalesce(problem, {rejection_sql}) AS reason"
            )
        )

    def reject_reports(self, rejections: DataFrame) -> None:
        """Set additional report records to reject, given as ``ELEMENT_KEY`` columns and a ``reason``."""
        self._verdicts = rejections

    def _well_formed(self, stream: Stream, *extra_cols: str) -> DataFrame:
        valid_df = self.rows.filter(f"stream_name = '{stream.name}' AND reason IS NULL")
        return valid_df.selectExpr(
            *LINEAGE_COLUMNS, *extra_cols, f"{record_column(stream)}.*"
        )

    def records(self, stream: Stream, *extra_cols: str) -> DataFrame:
        """Return the stream's valid records with lineage columns, ``extra_cols`` and declared fields."""
        records = self._well_formed(stream, *extra_cols)
        if stream.is_report and self._verdicts is not None:
            return join_on(records, self._verdicts, ELEMENT_KEY, "anti")
        return records

    def quarantine(self, *extra_rejections: DataFrame) -> DataFrame:
        """Return one row per rejected page or element, with its ``reason`` and payload (``sent``)."""
        rejected_dfs = [self.rows.filter("reason IS NOT NULL"), *extra_rejections]
        if self._verdicts is not None:
            for report in self.reports:
                records = self._well_formed(report, "stream_name", "parent_id")
                rejected_df = join_on(records, self._verdicts, ELEMENT_KEY)
                rejected_dfs.append(
                    rejected_df.withColumn("sent", serialize_record(report))
                )
        return union_all(
            df.selectExpr(*QUARANTINE_COLUMNS) for df in rejected_dfs
        ).dropDuplicates(ELEMENT_KEY)

    def warnings(self, *extra_warnings: DataFrame) -> DataFrame:
        """Return distinct violations with their element key, ``path``, ``rule`` and source value (``sent``)."""
        violations = self.rows.selectExpr(*ELEMENT_KEY, "stream_name", "inline(faults)")
        return union_all(
            df.selectExpr(*WARNING_COLUMNS) for df in (violations, *extra_warnings)
        ).distinct()


def find_out_of_scope_records(
    load: Load, report: Stream, parents: DataFrame, windows: DataFrame | None
) -> DataFrame:
    """Return the ``ELEMENT_KEY`` and first rejection ``reason`` of each out-of-scope report record.

    A record's entity must exist in ``parents``. If run ``windows`` are given, the record is also
    validated against its originating request. The joins shuffle only ids and timestamps, never the stats.
    """
    records = load.records(report, "parent_id")
    rules = {}
    if windows is not None:
        records = join_on(records, windows, ["run_id"], "left")
        rules = build_request_mismatch_rules(report)
    records = look_up(records, "entity_id", parents, "true AS is_listed")
    reason_sql = first_matching_name(rules | {"unlisted_parent": "is_listed IS NULL"})
    return (
        records.selectExpr(*ELEMENT_KEY, f"{reason_sql} AS reason")
        .filter("reason IS NOT NULL")
        .distinct()
    )
