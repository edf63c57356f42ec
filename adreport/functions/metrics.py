"""Expressions to extract metrics from a report row's ``stats`` array and compute derived values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from adreport.functions.sql_text import sql_literals
from adreport.streams import METRICS

MICROS_PER_UNIT = 1_000_000


def validate_metrics(names: Iterable[str]) -> tuple[str, ...]:
    names = tuple(names)
    unknown = [name for name in names if name not in METRICS]
    if unknown:
        raise ValueError(f"unknown metrics {unknown}; choose from {list(METRICS)}")
    return names


def _first_value(name: str) -> str:
    validate_metrics([name])
    return f"get(stats, CAST(array_position(stats.field_type, '{name}') AS INT) - 1).field_value"


def metric(name: str) -> Column:
    """Return the metric's first value in ``stats``, aliased to the lowercase metric name."""
    return F.expr(f"{_first_value(name)} AS {name.lower()}")


def metric_or_zero(name: str) -> Column:
    """Like ``metric``, but coalesce missing or null values to 0 for use in sums."""
    return F.expr(f"coalesce({_first_value(name)}, 0) AS {name.lower()}")


def filter_metrics(names: Iterable[str] = METRICS) -> Column:
    """Filter ``stats`` to the given metrics, preserving order and duplicates."""
    return F.expr(
        f"filter(stats, entry -> entry.field_type IN ({sql_literals(validate_metrics(names))}))"
    )


def as_doubles(*columns: str) -> list[Column]:
    return [F.expr(f"CAST({column} AS DOUBLE) AS {column}") for column in columns]


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a double, or null if the denominator is 0."""
    operands = (
        F.col(col) if isinstance(col, str) else col for col in (numerator, denominator)
    )
    return F.try_divide(*(col.cast("double") for col in operands))


def from_micros(micros_col: str) -> Column:
    """Convert an amount in micros to currency units as an exact decimal."""
    return (F.col(micros_col).cast("decimal(19,0)") / MICROS_PER_UNIT).cast(
        "decimal(19,6)"
    )
