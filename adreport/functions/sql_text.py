"""Helpers for building SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def sql_literals(values: Iterable[str]) -> str:
    """Format values as comma-separated string literals. Empty input gives NULL, so ``IN`` matches nothing."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return ", ".join(f"'{value}'" for value in escaped) or "NULL"


def first_matching_name(conditions: Mapping[str, str]) -> str:
    """Build a CASE expression that returns the name of the first true condition, or null."""
    branches = (
        f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
    )
    return f"CASE {' '.join(branches)} END"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def with_pushdown_barrier(expr: str, alias: str) -> str:
    """Alias an expensive expression and prevent the optimizer from inlining it into downstream filters.

    Predicate pushdown duplicates a projection's expressions, but cannot push through a generator.
    """
    return f"explode(array({expr})) AS {alias}"
