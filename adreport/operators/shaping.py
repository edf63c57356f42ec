"""Schema transformations: flatten structs, build child tables and normalize column names."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from adreport.functions.metrics import from_micros
from adreport.functions.names import column_name, quoted_col


def _check_name_collisions(names: Iterable[str]) -> None:
    """Raise on duplicate column names, ignoring case as Spark and most warehouses do."""
    counts = Counter(name.lower() for name in names)
    duplicates = sorted(name for name, count in counts.items() if count > 1)
    if duplicates:
        raise ValueError(f"several fields would get the same name: {duplicates}")


def _iter_leaf_columns(
    name: str, column: Column, data_type: DataType
) -> Iterator[tuple[str, Column]]:
    if not isinstance(data_type, StructType):
        yield name, column
        return
    for field in data_type:
        yield from _iter_leaf_columns(
            f"{name}__{field.name}", column.getField(field.name), field.dataType
        )


def flatten(rows: DataFrame) -> DataFrame:
    """Flatten structs into columns named by their ``__``-separated field paths. Arrays are left unchanged."""
    leaves = [
        leaf
        for field in rows.schema
        for leaf in _iter_leaf_columns(
            field.name, quoted_col(field.name), field.dataType
        )
    ]
    _check_name_collisions(name for name, _ in leaves)
    return rows.select(*(column.alias(name) for name, column in leaves))


def build_child_table(rows: DataFrame, array_col: str, *parent_cols: str) -> DataFrame:
    """Explode an array of structs into rows with the parent columns, ``position`` and struct fields."""
    exploded_df = rows.select(
        *parent_cols, F.posexplode(array_col).alias("position", "item")
    )
    return exploded_df.select(*parent_cols, "position", "item.*")


def with_currency_amounts(rows: DataFrame) -> DataFrame:
    """For each ``*micro_amount`` column, add an ``*amount`` column converted from micros to currency units."""
    amounts = {
        column.removesuffix("micro_amount") + "amount": from_micros(column)
        for column in rows.columns
        if column.endswith("micro_amount")
    }
    _check_name_collisions([*rows.columns, *amounts])
    return rows.withColumns(amounts)


def _rename_fields(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_rename_fields(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(data_type.keyType, _rename_fields(data_type.valueType))
    if isinstance(data_type, StructType):
        fields = [
            StructField(column_name(field.name), _rename_fields(field.dataType))
            for field in data_type
        ]
        _check_name_collisions(field.name for field in fields)
        return StructType(fields)
    return data_type


def normalize_names(rows: DataFrame) -> DataFrame:
    """Normalize column and nested field names for the warehouse, raising ``ValueError`` on a collision."""
    field_pairs = zip(rows.schema, _rename_fields(rows.schema))
    return rows.select(
        *(
            quoted_col(old.name).cast(new.dataType).alias(new.name)
            for old, new in field_pairs
        )
    )
