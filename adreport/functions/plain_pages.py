"""Regexes that detect *plain* pages: valid JSON with no schema violations or parsing edge cases.

Spark's ``from_json`` is several times faster than validated parsing through VARIANT, but it coerces
mismatched types and hides violations. Plain pages have neither, so both parsers return the same records.
The patterns must never give false positives, but false negatives are safe: a page that fails to match,
for example because of an unusual field order, falls back to validated parsing.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from adreport.functions.json_sql import MARKER
from adreport.streams import AMOUNT, VARIANT, METRICS, STRING, TIMESTAMP, LONG, Stream

_SPACE = r"[\x20\t\r\n]*+"
_CHARACTERS = r'[^"\\\x00-\x1f]*+'
_STRING = rf'"{_CHARACTERS}(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_CHARACTERS})*+"'
_INTEGER = r"-?+(?:0|[1-9][0-9]{0,17}+)"
_DECIMAL = _INTEGER + r"(?:\.[0-9]{1,18}+)?+"
# Matches every valid month and day except February 29.
_MONTH_DAY = (
    r"(?!02-29|02-3|0[469]-31|11-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])"
)
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6}+)?+"
_TIMESTAMP = (
    rf'"20[0-9][0-9]-{_MONTH_DAY}T{_TIME}(?:Z|[-+](?:0[0-9]|1[0-4]):[0-5][0-9])"'
)

_AFTER_MEMBER = rf'(?:,{_SPACE}(?=")|{_SPACE}(?=\}}))'
_AFTER_ITEM = rf"(?:,{_SPACE}(?!\])|{_SPACE}(?=\]))"
_FREE_FORM_DEPTH = 4


def _object_pattern(members: str) -> str:
    return rf"\{{{_SPACE}{members}\}}"


def _array_pattern(item: str) -> str:
    return rf"\[{_SPACE}(?:{item}{_AFTER_ITEM})*+\]"


def _member_pattern(name: str, value: str) -> str:
    return f'"{name}":{_SPACE}(?:{value}){_AFTER_MEMBER}'


def _unknown_members_pattern(known_names: Iterable[str], max_depth: int) -> str:
    """Build a regex for zero or more members not in ``known_names``, nested up to ``max_depth`` levels."""
    value = f"{_STRING}|{_DECIMAL}|null|true|false"
    for _ in range(max_depth):
        nested_object = _object_pattern(f"(?:{_member_pattern(_CHARACTERS, value)})*+")
        value = f"{_STRING}|{_DECIMAL}|null|true|false|{nested_object}|{_array_pattern(f'(?:{value})')}"
    unknown_name = (
        "".join(f'(?!{name}")' for name in known_names) + f"(?!{MARKER}){_CHARACTERS}"
    )
    return f"(?:{_member_pattern(unknown_name, value)})*+"


def _field_pattern(field: StructField, allow_undeclared: bool) -> str:
    value = _value_pattern(field.dataType, allow_undeclared)
    if field.name == "field_type":
        value = f'"(?:{"|".join(METRICS)})"'
    return _member_pattern(field.name, f"{value}|null" if field.nullable else value)


def _value_pattern(data_type: DataType, allow_undeclared: bool) -> str:
    if isinstance(data_type, ArrayType):
        return _array_pattern(_value_pattern(data_type.elementType, allow_undeclared))
    if data_type == VARIANT:
        return _object_pattern(_unknown_members_pattern((), _FREE_FORM_DEPTH - 1))
    if not isinstance(data_type, StructType):
        return {
            STRING: _STRING,
            LONG: _INTEGER,
            AMOUNT: _DECIMAL,
            TIMESTAMP: _TIMESTAMP,
        }[data_type]
    members = {
        _field_pattern(field, allow_undeclared): field.metadata.get("required")
        for field in data_type
    }
    if not any(members.values()):
        return _object_pattern(f"(?:{'|'.join(members)})*+")
    # The regex can only enforce required members if they appear in a fixed order.
    ordered = "".join(
        member if required else f"(?:{member})?+"
        for member, required in members.items()
    )
    return _object_pattern(
        ordered
        + (_unknown_members_pattern(data_type.names, 1) if allow_undeclared else "")
    )


def _page_predicate(stream: Stream, record: str, other_members: str) -> str:
    page = f"(?:{record}|{_array_pattern(record)})"
    if stream.container:
        page = _object_pattern(
            other_members
            + _member_pattern(stream.container, _array_pattern(record))
            + other_members
        )
    return rf"body RLIKE r'\A{_SPACE}{page}{_SPACE}\z'"


def is_plain(stream: Stream) -> str:
    """Return a linear-time SQL predicate that is true only if ``body`` is a plain page of the stream."""
    return _page_predicate(
        stream,
        _value_pattern(stream.declared, True),
        _unknown_members_pattern([stream.container], 1),
    )


def is_plain_and_declared(stream: Stream, token_field: str) -> str:
    """Like ``is_plain``, but also reject pages with undeclared fields."""
    token_pattern = _member_pattern(
        re.escape(token_field), f"{_STRING}|{_INTEGER}|null"
    )
    return _page_predicate(
        stream, _value_pattern(stream.declared, False), f"(?:{token_pattern})?+"
    )
