"""Expressions that cast JSON records to a declared schema and detect schema violations.

A record is first cast, in a single pass, to its *variant schema*: the declared structs and arrays with
an untyped VARIANT at every leaf. The typed value and the violations are both derived from this untyped
form. As in ``json_sql``, arguments and results are SQL expression strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from adreport.functions import json_sql
from adreport.functions.sql_text import let, sql_literals
from adreport.streams import AMOUNT, VARIANT, METRICS, STRING, TIMESTAMP, LONG


def _as_object_text(value: str) -> str:
    return f"IF({json_sql.is_object(value)}, {json_sql.json_text(value)}, NULL)"


# Maps each leaf type to its expected JSON type and converter function.
_LEAF_CONVERTERS = {
    STRING: ("string", json_sql.as_string),
    LONG: ("number", json_sql.as_long),
    AMOUNT: ("number", json_sql.as_decimal),
    TIMESTAMP: ("string", json_sql.as_timestamp),
    VARIANT: ("object", _as_object_text),
}


def variant_schema(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        fields = ", ".join(
            f"`{field.name}`: {variant_schema(field.dataType)}" for field in data_type
        )
        return f"STRUCT<{fields}, `{json_sql.BOXED_NUMBER}`: STRING>"
    if isinstance(data_type, ArrayType):
        return f"ARRAY<{variant_schema(data_type.elementType)}>"
    return "VARIANT"


def cast_to_variant_schema(record: str, schema: StructType) -> str:
    return f"try_cast({record} AS {variant_schema(schema)})"


def is_source_object(untyped: str) -> str:
    """Check whether the source value of a declared struct is a JSON object."""
    return f"{untyped} IS NOT NULL AND {untyped}.`{json_sql.BOXED_NUMBER}` IS NULL"


def cast_to_declared_type(untyped: str, data_type: DataType, depth: int = 0) -> str:
    """Cast VARIANT leaves to their declared types, nulling only the missing or invalid values."""
    if isinstance(data_type, StructType):
        fields = ", ".join(
            f"'{field.name}', "
            + cast_to_declared_type(f"{untyped}.`{field.name}`", field.dataType, depth)
            for field in data_type
        )
        return f"IF({is_source_object(untyped)}, named_struct({fields}), NULL)"
    if isinstance(data_type, ArrayType):
        item = f"item{depth}"
        return f"transform({untyped}, {item} -> {cast_to_declared_type(item, data_type.elementType, depth + 1)})"
    _, convert = _LEAF_CONVERTERS[data_type]
    return convert(untyped)


def has_free_form(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return any(has_free_form(field.dataType) for field in data_type)
    return data_type == VARIANT


def map_free_form(
    value: str, data_type: DataType, convert: Callable[[str], str]
) -> str:
    """Apply ``convert`` to each free-form field of a typed value, recursing into structs."""
    if data_type == VARIANT:
        return convert(value)
    if not has_free_form(data_type):
        return value
    fields = ", ".join(
        f"'{field.name}', "
        + map_free_form(f"{value}.`{field.name}`", field.dataType, convert)
        for field in data_type
    )
    return f"IF({value} IS NULL, NULL, named_struct({fields}))"


def stored(value: str, data_type: DataType) -> str:
    """Convert a value from its declared type to its storage type, serializing free-form objects to JSON."""
    return map_free_form(value, data_type, json_sql.json_text)


@dataclass(frozen=True)
class _FieldContext:
    """SQL expressions for one field of a record: its untyped value, typed value and JSON path segments."""

    record: str
    outlined: str
    value: str
    steps: tuple[str, ...] = ()
    names: str = "$"

    @property
    def path(self) -> str:
        return " || ".join([*self.steps, f"'{self.names}'"])

    def field(self, name: str) -> _FieldContext:
        untyped = f"{self.outlined}.`{name}`"
        value = f"{self.value}.`{name}`"
        return _FieldContext(
            self.record, untyped, value, self.steps, f"{self.names}.{name}"
        )

    def item(self, untyped: str, index: str) -> _FieldContext:
        segments = (*self.steps, f"'{self.names}['", index)
        return _FieldContext(
            self.record, untyped, f"{self.value}[{index}]", segments, "]"
        )


def _field_violation_markers(ctx: _FieldContext, field: StructField) -> str:
    """Emit an ``expected_type:path`` marker for each violation in a field or its descendants.

    Most records are valid, so this step stays cheap and leaves classification to ``schema_violations``.
    """
    data_type = field.dataType
    raw_value = ctx.outlined
    if isinstance(data_type, (StructType, ArrayType)):
        expected_type = "object" if isinstance(data_type, StructType) else "array"
        raw_value = f"try_variant_get({ctx.record}, {ctx.path}, 'variant')"
    else:
        expected_type, _ = _LEAF_CONVERTERS[data_type]
    marker = f"'{expected_type}:' || {ctx.path} || ' '"

    when_null = marker
    if field.nullable:
        optional_clause = (
            "" if field.metadata.get("required") else f"{raw_value} IS NULL OR "
        )
        when_null = f"IF({optional_clause}is_variant_null({raw_value}), '', {marker})"

    if isinstance(data_type, StructType):
        child_markers = ", ".join(
            _field_violation_markers(ctx.field(child.name), child)
            for child in data_type
        )
        when_not_null = f"concat({child_markers})"
    elif isinstance(data_type, ArrayType):
        item = f"item{len(ctx.steps)}"
        index = f"index{len(ctx.steps)}"
        child_markers = _field_violation_markers(
            ctx.item(item, index), StructField("", data_type.elementType, False)
        )
        when_not_null = f"array_join(transform({ctx.outlined}, ({item}, {index}) -> {child_markers}), '')"
    elif data_type == TIMESTAMP:
        when_not_null = f"IF({json_sql.has_timezone(raw_value)}, '', {marker})"
    elif field.name == "field_type":
        when_not_null = f"IF({ctx.value} IN ({sql_literals(METRICS)}), '', {marker})"
    else:
        when_not_null = "''"
    return f"IF({ctx.value} IS NULL, {when_null}, {when_not_null})"


def violation_markers(record: str, untyped: str, value: str, schema: StructType) -> str:
    """Return markers for the paths where a record violates its schema, as input to ``schema_violations``.

    Validation does not descend into invalid values, undeclared fields or free-form objects.
    """
    return _field_violation_markers(
        _FieldContext(record, untyped, value), StructField("", schema, False)
    )


def schema_violations(record: str, markers: str) -> str:
    """Return an array of (path, rule, sent), with the offending JSON in ``sent``, or null if valid."""
    path = "substring_index(mark, ':', -1)"
    expected_type = "substring_index(mark, ':', 1)"
    rule = f"""CASE
        WHEN sent IS NULL THEN 'missing'
        WHEN is_variant_null(sent) THEN 'null_value'
        WHEN {json_sql.kind("sent")} != {expected_type} THEN 'wrong_type'
        WHEN endswith(mark, '.field_type') THEN 'unknown_metric'
        WHEN {json_sql.as_timestamp("sent")} IS NOT NULL THEN 'no_zone'
        ELSE 'bad_value'
    END"""
    violation = let(
        "sent",
        f"try_variant_get({record}, {path}, 'variant')",
        f"named_struct('path', {path}, 'rule', {rule}, 'sent', {json_sql.json_text('sent')})",
    )
    return f"IF({markers} != '', transform(split(rtrim({markers}), ' '), mark -> {violation}), NULL)"


def members_except(value: str, known_names: Iterable[str], prefix: str = "") -> str:
    """Return an array of (path, sent) for the object's fields that are not in ``known_names``."""
    unknown_names = f"array_except({json_sql.member_names(value)}, array({sql_literals(known_names)}))"
    entries = f"transform(unknown, name -> named_struct('path', '{prefix}' || name, 'sent', sent[name]))"
    unknown_fields = let("sent", json_sql.members(value), entries)
    return let(
        "unknown", unknown_names, f"IF(size(unknown) > 0, {unknown_fields}, array())"
    )


def undeclared_members(value: str, schema: StructType, prefix: str = "") -> str:
    """Collect an object's undeclared fields with ``members_except``, recursing into declared objects."""
    array_exprs = [members_except(value, schema.fieldNames(), prefix)]
    lambda_var = f"inner{prefix.count('.')}"
    for field in schema:
        data_type = field.dataType
        path = prefix + field.name
        objects = f"array({json_sql.member(value, field.name)})"
        if isinstance(data_type, ArrayType):
            data_type = data_type.elementType
            path = path + "[]"
            objects = f"coalesce({json_sql.member(value, field.name, 'array<variant>')}, array())"
        if isinstance(data_type, StructType):
            nested_fields = undeclared_members(lambda_var, data_type, path + ".")
            array_exprs.append(
                f"flatten(transform({objects}, {lambda_var} -> {nested_fields}))"
            )
    return f"concat({', '.join(array_exprs)})"
