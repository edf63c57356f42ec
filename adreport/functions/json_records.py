"""Serialize typed records to and from JSON, preserving nulls, numeric precision and microseconds."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from adreport.functions import json_sql, records
from adreport.functions.sql_text import let, sql_literals
from adreport.streams import VARIANT, STRING, Stream, to_storage_type

# By default, Spark's JSON writer drops null fields and truncates timestamps to milliseconds.
LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# JSON allows these unescaped, but some line-based readers treat them as line terminators.
_UNICODE_LINE_BREAKS = (0x0085, 0x2028, 0x2029)


def _parse_object(text: str) -> str:
    return json_sql.get_value(json_sql.parse(text))


def _restore_free_form_types(
    storage_type: DataType, declared_type: DataType | None
) -> DataType:
    """Restore VARIANT for the free-form fields of a storage type, which may have added or dropped fields."""
    if isinstance(storage_type, StructType) and isinstance(declared_type, StructType):
        field_types = {field.name: field.dataType for field in declared_type}
        return StructType(
            [
                StructField(
                    f.name,
                    _restore_free_form_types(f.dataType, field_types.get(f.name)),
                )
                for f in storage_type
            ]
        )
    return (
        VARIANT if (storage_type, declared_type) == (STRING, VARIANT) else storage_type
    )


def serialize_record(stream: Stream, columns: StructType | None = None) -> Column:
    """Serialize ``columns`` (by default, the stream's declared fields) as a single-line JSON object."""
    schema = (
        stream.declared
        if columns is None
        else _restore_free_form_types(columns, stream.declared)
    )
    options = sql_literals(chain.from_iterable(LOSSLESS_JSON.items()))
    fields = (
        f"{records.map_free_form(f'`{field.name}`', field.dataType, _parse_object)} AS `{field.name}`"
        for field in schema
    )
    json_expr = f"to_json(struct({', '.join(fields)}), map({options}))"
    if records.has_free_form(schema):
        json_expr = json_sql.unbox_numbers(json_expr)
    for code_point in _UNICODE_LINE_BREAKS:
        escape = rf"\u{code_point:04x}"
        json_expr = f"replace({json_expr}, '{escape}', r'{escape}')"
    return F.expr(json_expr)


def deserialize_record(text: str, stream: Stream) -> Column:
    """Parse the JSON column ``text``, as written by ``serialize_record``, into a typed struct."""
    if not records.has_free_form(stream.declared):
        return F.from_json(text, to_storage_type(stream.declared))
    # from_json is faster, but it parses numbers in free-form objects as floats and loses precision.
    variant_struct = records.cast_to_variant_schema(
        _parse_object(text), stream.declared
    )
    return F.expr(
        let(
            "outline",
            variant_struct,
            records.cast_to_declared_type("outline", stream.declared),
        )
    )
