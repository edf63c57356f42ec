"""Define custom streams declaratively, as a list of objects in a JSON file::

    [{"name": "ad_set_days", "like": "ads_daily_report", "parent": "ad_sets", "entity_type": "AD_SET"},
     {"name": "assets", "path": "/assets", "container": "items", "schema": "id STRING, size BIGINT"}]

``like`` inherits unspecified settings from another stream. ``schema`` is Spark DDL limited to STRING,
BIGINT, TIMESTAMP, DECIMAL(38,18), STRUCT and ARRAY. ``keys`` lists the primary key fields, and
``parameters`` adds or overrides request parameters. A stream with a ``parent`` is a daily report.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql.types import ArrayType, DataType, StructType

from adreport.operators.loading import CONTEXT_COLUMNS
from adreport.streams import (
    AD_REPORT,
    AMOUNT,
    STREAMS,
    STRING,
    TIMESTAMP,
    LONG,
    Stream,
    to_storage_type,
    get_stream_by_name,
)

_NAME = r"[A-Za-z][A-Za-z0-9_]*"
_REPORT_FIELDS = ("entity_type", "entity_id", "start_time", "end_time", "stats")


def _is_supported_type(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(
            re.fullmatch(_NAME, field.name) and _is_supported_type(field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return _is_supported_type(data_type.elementType)
    return data_type in (STRING, LONG, TIMESTAMP, AMOUNT)


def _validation_errors(stream: Stream, known: Sequence[Stream]) -> list[str]:
    identifiers = filter(None, (stream.name, stream.container, stream.entity_type))
    report_fields = [
        to_storage_type(AD_REPORT.declared)[name] for name in _REPORT_FIELDS
    ]
    checks = {
        "its name is taken": any(
            existing.name.lower() == stream.name.lower() for existing in known
        ),
        "names must be plain identifiers": not all(
            re.fullmatch(_NAME, name) for name in identifiers
        ),
        "its path must look like /audiences": not re.fullmatch(
            r"(/[\w.-]+)*", stream.path
        ),
        "its key is not in its schema": not set()
        < set(stream.keys)
        <= set(stream.fields),
        f"its fields must not be named like {CONTEXT_COLUMNS}": set(stream.fields)
        & set(CONTEXT_COLUMNS),
    }
    if stream.is_report:
        checks |= {
            "its parent must be an entity stream with the key id": stream.parent.keys
            != ("id",),
            "a report needs an entity_type": not stream.entity_type,
            f"a report needs the usual {_REPORT_FIELDS}": {*report_fields}
            - {*to_storage_type(stream.declared)},
        }
    return [message for message, failed in checks.items() if failed]


def parse_declaration(
    declaration: Mapping, known: Sequence[Stream] = STREAMS
) -> Stream:
    """Build a stream from a declaration and validate it against the known streams."""
    config = dict(declaration)
    name = config.pop("name", "")
    stream = Stream(name, f"/{name}", name, StructType(), "")
    if "like" in config:
        stream = get_stream_by_name(config.pop("like"), known)
    overrides = {
        key: config.pop(key)
        for key in ("path", "container", "entity_type") & config.keys()
    }
    if "parent" in config:
        overrides |= {
            "parent": get_stream_by_name(config.pop("parent"), known),
            "keys": AD_REPORT.keys,
        }
    if "keys" in config:
        overrides["keys"] = tuple(config.pop("keys"))
    if "parameters" in config:
        overrides["parameters"] = tuple(config.pop("parameters").items())
    if "schema" in config:
        overrides["declared"] = StructType.fromDDL(config.pop("schema"))
        if not _is_supported_type(overrides["declared"]):
            raise ValueError(
                f"cannot declare stream {name!r}: its schema has an unsupported name or type"
            )

    stream = replace(stream, name=name, log_table=f"{name}_records", **overrides)
    if errors := [f"{key} is no setting" for key in config] + _validation_errors(
        stream, known
    ):
        raise ValueError(f"cannot declare stream {name!r}: {'; '.join(errors)}")
    return stream


def read_declarations(path: str | Path) -> tuple[Stream, ...]:
    """Return the built-in streams followed by the streams declared in a JSON file."""
    streams = STREAMS
    for declaration in json.loads(Path(path).read_text(encoding="utf-8")):
        streams += (parse_declaration(declaration, streams),)
    return streams
