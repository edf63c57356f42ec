"""Helpers for building small input tables and comparing results."""

from __future__ import annotations

import json
import math
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from adreport.definitions import load_definition_sql, with_shared_views
from adreport.streams import PAGE_SCHEMA, RESPONSE_SCHEMA, RUN_SCHEMA, STREAMS

SCHEMAS = {
    "sync_runs": RUN_SCHEMA,
    "landed_pages": PAGE_SCHEMA,
    "api_responses": RESPONSE_SCHEMA,
    **{stream.log_table: stream.log_schema for stream in STREAMS},
}
_ids = count(1)


def utc_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def run(run_id: int = 1, started: str = "2025-06-01", **columns) -> dict:
    timestamps = {
        "started_at": utc_datetime(started),
        "finished_at": utc_datetime(started) + timedelta(hours=1),
    }
    return {"run_id": run_id, "ad_account_ids": "acct", **timestamps, **columns}


def page(stream_name: str, body, fetched: str = "2025-06-01", **columns) -> dict:
    """Build a landed page row with a unique page_id. The body is serialized to JSON unless it is a string or None."""
    return {
        "page_id": next(_ids),
        "run_id": 1,
        "stream_name": stream_name,
        "account_id": "acct",
        "parent_id": None,
        "request_token": None,
        "page_no": 0,
        "fetched_at": utc_datetime(fetched),
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **columns,
    }


def make_log_row(fetched: str = "2025-06-01", **columns) -> dict:
    """Build a record log row with a unique record_id."""
    return {
        "record_id": next(_ids),
        "run_id": 1,
        "account_id": "acct",
        "fetched_at": utc_datetime(fetched),
        **columns,
    }


def make_report_log_row(entity_id: str, day: str, metrics: dict, **columns) -> dict:
    stats = [
        {"field_type": name, "field_value": Decimal(str(value))}
        for name, value in metrics.items()
    ]
    period = {
        "start_time": utc_datetime(day),
        "end_time": utc_datetime(day) + timedelta(1),
    }
    return make_log_row(
        entity_id=entity_id, parent_id=entity_id, stats=stats, **period, **columns
    )


def make_api_report_record(
    entity_id: str, day: str, metrics: dict, entity_type: str = "AD"
) -> dict:
    """Build a report record in the API response format."""
    return {
        "entity_type": entity_type,
        "entity_id": entity_id,
        "start_time": utc_datetime(day).isoformat(),
        "end_time": (utc_datetime(day) + timedelta(1)).isoformat(),
        "stats": [
            {"field_type": name, "field_value": value}
            for name, value in metrics.items()
        ],
    }


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir``. Omitted tables are empty and omitted columns are null."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables
    return str(data_dir)


def read_table(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given column expressions as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in collect_rows(df.selectExpr(*columns))),
        key=_order,
    )


def run_sql(data_dir: str, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table().to_pylist()


def query(data_dir: str, select_sql: str) -> list[dict]:
    return run_sql(data_dir, with_shared_views(select_sql))


def run_sql_definition(data_dir: str, name: str) -> list[dict]:
    return run_sql(data_dir, load_definition_sql(name))


def _order(value):
    if isinstance(value, dict):
        value = [value[name] for name in sorted(value)]
    if isinstance(value, (list, tuple)):
        return 1, [_order(item) for item in value]
    return (
        (0, 0)
        if value is None
        else (1, float(f"{value:.6g}") if isinstance(value, float) else value)
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance and all other values exactly."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row: dict):
        return _order({name: row[name] for name in row.keys() - float_columns}), _order(
            row
        )

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row.keys() == expected_row.keys(), (
            list(actual_row),
            list(expected_row),
        )
        diff = {
            c: (actual_row[c], expected_row[c])
            for c in actual_row
            if not _values_match(actual_row[c], expected_row[c])
        }
        assert not diff, f"got and wanted: {diff} in {actual_row}"
    assert len(actual) == len(expected), (len(actual), len(expected))
