"""Parse and validate sync run settings: account lists and date windows."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adreport.streams import Stream

# Whether a report row, joined with ``get_run_windows``, starts within its run's date window.
IN_RUN_WINDOW = "start_time >= window_start AND start_time < window_end"

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
# The distinct, trimmed, non-empty ids in a run's comma-separated account list.
_ACCOUNT_IDS_SQL = "array_except(transform(split(coalesce(ad_account_ids, ''), ','), id -> trim(id)), array(''))"


@dataclass(frozen=True)
class DateWindow:
    """A UTC date range from ``start`` (inclusive) to ``end`` (exclusive), both in yyyy-MM-dd format."""

    start: str = "2025-01-01"
    end: str = "2025-12-31"

    def __post_init__(self):
        for text in (self.start, self.end):
            parse_date(text)

    def contains(self, timestamp_col: str) -> Column:
        return F.expr(
            f"{timestamp_col} >= TIMESTAMP '{self.start}' AND {timestamp_col} < TIMESTAMP '{self.end}'"
        )


def parse_date(text: str) -> date:
    if not re.fullmatch(_DATE_PATTERN, text):
        raise ValueError(f"{text!r} is not a date written yyyy-MM-dd")
    return date.fromisoformat(text)


# Used when a run does not specify its dates.
DEFAULT_WINDOW = DateWindow()


def explode_run_accounts(runs: DataFrame) -> DataFrame:
    """Return one row per run and configured ``account_id``."""
    return runs.selectExpr("*", f"explode({_ACCOUNT_IDS_SQL}) AS account_id")


def _parse_date_sql(column: str, default: str) -> str:
    parsed_date = (
        rf"IF({column} RLIKE r'^{_DATE_PATTERN}\z', try_cast({column} AS DATE), NULL)"
    )
    return f"IF({column} IS NULL, DATE '{default}', {parsed_date})"


def validate_runs(
    runs: DataFrame, default_window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Resolve each run's accounts and date window, reporting the first validation error in ``problem``."""
    return runs.selectExpr(
        "run_id",
        f"size({_ACCOUNT_IDS_SQL}) AS account_count",
        f"{_parse_date_sql('start_date', default_window.start)} AS window_start",
        f"{_parse_date_sql('end_date', default_window.end)} AS window_end",
    ).selectExpr(
        "*",
        "IF(window_end < window_start, 0, datediff(window_end, window_start)) AS window_days",
        """CASE
            WHEN account_count = 0 THEN 'no_accounts'
            WHEN window_start IS NULL THEN 'bad_start_date'
            WHEN window_end IS NULL THEN 'bad_end_date'
            WHEN window_end <= window_start THEN 'empty_window'
        END AS problem""",
    )


def get_run_windows(
    runs: DataFrame, default_window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return ``run_id``, ``window_start`` and ``window_end`` for runs with valid dates."""
    windows = validate_runs(runs, default_window).select(
        "run_id", "window_start", "window_end"
    )
    return windows.filter("window_start IS NOT NULL AND window_end IS NOT NULL")


def build_request_mismatch_rules(report: Stream) -> dict[str, str]:
    """Build SQL predicates that detect request mismatches in report rows left-joined with ``get_run_windows``."""
    return {
        "wrong_entity_type": f"NOT entity_type <=> '{report.entity_type}'",
        "not_requested": "entity_id IS NOT NULL AND NOT entity_id <=> parent_id",
        "no_window": "window_start IS NULL",
        "outside_window": f"NOT ({IN_RUN_WINDOW})",
    }


def get_finished_runs(runs: DataFrame) -> DataFrame:
    """Return ``run_id`` and ``started_at`` for finished runs."""
    return runs.filter("finished_at IS NOT NULL").select("run_id", "started_at")
