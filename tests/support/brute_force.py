"""Pure-Python reference implementation of page parsing, written independently of the Spark expressions."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cache, cached_property

from pyspark.sql.types import ArrayType, DataType, StructType

from adreport.streams import (
    AMOUNT,
    CHAIN_KEY,
    VARIANT,
    METRICS,
    STREAMS,
    TIMESTAMP,
    LONG,
    Stream,
)
from tests.support.tables import read_table

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    Decimal: "number",
    bool: "boolean",
}
_NON_NULLABLE_FIELDS = {"id", "entity_id", "stats", "field_type"}


def _reject_json_constant(constant: str):
    raise ValueError(constant)


def parse(text: str | None):
    """Parse JSON with numbers as exact Decimals, returning None for invalid input."""
    try:
        return json.loads(
            text,
            parse_int=Decimal,
            parse_float=Decimal,
            parse_constant=_reject_json_constant,
        )
    except (TypeError, ValueError):
        return None


def kind(value) -> str:
    return _JSON_TYPES.get(type(value), "null")


def declared_json_type(data_type: DataType) -> str:
    if isinstance(data_type, (StructType, ArrayType)):
        return "object" if isinstance(data_type, StructType) else "array"
    return {LONG: "number", AMOUNT: "number", VARIANT: "object"}.get(
        data_type, "string"
    )


def _parse_timestamp(text: str) -> datetime | None:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?", text
    ):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def cast_value(value, data_type: DataType):
    """Cast a value to its declared type, returning None on failure. Variant objects are returned as parsed."""
    if kind(value) != declared_json_type(data_type):
        return None
    if isinstance(data_type, StructType):
        return {
            field.name: cast_value(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType):
        return [cast_value(item, data_type.elementType) for item in value]
    if data_type == LONG:
        return int(value) if -(2**63) <= value < 2**63 and value == int(value) else None
    if data_type == AMOUNT:
        rounded = value.quantize(
            Decimal("1e-18"), ROUND_HALF_UP, Context(prec=38, traps=[])
        )
        return None if rounded.is_nan() else rounded
    if data_type == TIMESTAMP:
        timestamp = _parse_timestamp(value)
        return timestamp and timestamp.replace(
            tzinfo=timestamp.tzinfo or UTC
        ).astimezone(UTC)
    return value


def find_schema_violations(
    value, data_type: DataType, path: str = "$", nullable: bool = False
) -> Iterator[tuple]:
    if value is None:
        if not nullable:
            yield path, "null_value"
    elif kind(value) != declared_json_type(data_type):
        yield path, "wrong_type"
    elif isinstance(data_type, StructType):
        non_nullable = _NON_NULLABLE_FIELDS | (
            {"start_time", "end_time"} if "stats" in data_type.names else set()
        )
        for field in data_type:
            name = field.name
            if name in value:
                yield from find_schema_violations(
                    value[name],
                    field.dataType,
                    f"{path}.{name}",
                    name not in non_nullable,
                )
            elif name in non_nullable or name == "field_value":
                yield f"{path}.{name}", "missing"
    elif isinstance(data_type, ArrayType):
        for index, item in enumerate(value):
            yield from find_schema_violations(
                item, data_type.elementType, f"{path}[{index}]"
            )
    elif cast_value(value, data_type) is None:
        yield path, "bad_value"
    elif data_type == TIMESTAMP and _parse_timestamp(value).tzinfo is None:
        yield path, "no_zone"
    elif path.endswith(".field_type") and value not in METRICS:
        yield path, "unknown_metric"


@dataclass
class Page:
    page_id: int
    run_id: int
    stream_name: str
    account_id: str
    parent_id: str | None
    request_token: str | None
    page_no: int
    fetched_at: datetime
    body: str | None

    @cached_property
    def stream(self) -> Stream | None:
        return next(
            (stream for stream in STREAMS if stream.name == self.stream_name), None
        )

    @cached_property
    def root(self):
        return parse(self.body)

    def member(self, name: str):
        return self.root.get(name) if isinstance(self.root, dict) else None

    @cached_property
    def container(self):
        return self.stream and (
            self.member(self.stream.container) if self.stream.container else self.root
        )

    @property
    def is_usable(self) -> bool:
        return isinstance(self.container, (dict, list))

    @property
    def elements(self) -> list:
        return {"array": self.container, "object": [self.container]}.get(
            kind(self.container), []
        )

    @cached_property
    def records(self) -> list[Record]:
        return [
            Record(
                self, position, raw_record, cast_value(raw_record, self.stream.declared)
            )
            for position, raw_record in enumerate(self.elements)
            if isinstance(raw_record, dict)
        ]

    @property
    def next_token(self) -> str | None:
        token = self.member("next_page")
        if kind(token) == "number" and token == int(token) != 0:
            return str(int(token))
        return token if kind(token) == "string" and token else None

    @property
    def chain(self) -> tuple:
        return tuple(self.columns(*CHAIN_KEY).values())

    @property
    def order(self) -> tuple:
        return self.fetched_at, self.page_id

    def columns(self, *names: str) -> dict:
        return {name: getattr(self, name) for name in names}


@dataclass
class Record:
    page: Page
    position: int
    sent: dict
    fields: dict

    @property
    def key(self) -> tuple:
        return tuple(self.fields[name] for name in self.page.stream.keys)

    @property
    def order(self) -> tuple:
        return *self.page.order, self.position

    def columns(self, *names: str) -> dict:
        """Select values by name from the declared fields, lowercase metrics, page columns and position."""
        values = (
            vars(self.page)
            | {"position": self.position}
            | self.fields
            | extract_metrics(self.fields)
        )
        return {name: values[name] for name in names}


def extract_metrics(row: dict) -> dict:
    """Return the first value of each metric in a row's stats, keyed by lowercase metric name."""
    first_values = {
        entry["field_type"]: entry["field_value"]
        for entry in reversed(row.get("stats") or [])
        if entry
    }
    return {name.lower(): first_values.get(name) for name in METRICS}


@cache
def pages(data_dir: str) -> list[Page]:
    """Load the landed pages, deduplicated by page_id."""
    return list(
        {
            row["page_id"]: Page(**row) for row in read_table(data_dir, "landed_pages")
        }.values()
    )


def records(data_dir: str, *streams: Stream) -> list[Record]:
    selected_pages = (
        page for page in pages(data_dir) if page.stream in (streams or STREAMS)
    )
    return [record for page in selected_pages for record in page.records]


def group_by(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def get_latest_records(candidates: Iterable[Record]) -> list[Record]:
    """Return the latest record for each stream and key, excluding records with a null key column."""
    keyed_records = (record for record in candidates if None not in record.key)
    groups = group_by(
        keyed_records, lambda record: (record.page.stream_name, record.key)
    )
    return [max(group, key=lambda record: record.order) for group in groups.values()]


def with_parsed_geo(row: dict) -> dict:
    """Parse a stored row's geo_targets JSON so the row matches the output of ``cast_value``."""
    if not row.get("targets"):
        return row
    return row | {
        "targets": row["targets"]
        | {"geo_targets": parse(row["targets"]["geo_targets"])}
    }
