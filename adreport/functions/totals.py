"""Exact, overflow-safe sums of decimal amounts.

An amount uses all 38 digits of Spark's widest decimal, so adding two can overflow. A *total* is
therefore a struct of two decimals: ``whole`` (the floor) and ``fraction`` (in [0, 1)). Totals compare
and sort in numeric order. The functions build SQL expression strings or lists of aliased Columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "DECIMAL(38, 0)"
_FRACTION = "DECIMAL(19, 18)"


def _normalize_carry(whole: str, fraction: str) -> str:
    return f"""named_struct(
        'whole', CAST({whole} + floor({fraction}) AS {_WHOLE}),
        'fraction', CAST({fraction} - floor({fraction}) AS {_FRACTION}))"""


def of(amount: str) -> str:
    return _normalize_carry("0", f"CAST({amount} AS DECIMAL(38, 18))")


ZERO = of("0")


def _sum_parts(amount: str) -> tuple[str, str]:
    return f"sum(CAST(floor({amount}) AS {_WHOLE}))", f"sum({amount} - floor({amount}))"


def sum_amounts(amount: str) -> str:
    """Return SQL that sums amounts into a total. Both fields are null for empty input."""
    return _normalize_carry(*_sum_parts(amount))


def sum_totals(total: str, over: str = "") -> str:
    """Return SQL that sums totals, as a window function if an ``OVER`` clause is given."""
    return _normalize_carry(
        f"sum({total}.whole) {over}", f"sum({total}.fraction) {over}"
    )


def add(left: str, right: str) -> str:
    return _normalize_carry(
        f"{left}.whole + {right}.whole", f"({left}.fraction + {right}.fraction)"
    )


def subtract(left: str, right: str) -> str:
    return _normalize_carry(
        f"{left}.whole - {right}.whole", f"({left}.fraction - {right}.fraction)"
    )


def multiply(factor: int, total: str) -> str:
    return _normalize_carry(
        f"{factor:d} * {total}.whole", f"({factor:d} * {total}.fraction)"
    )


def abs_diff(left: str, right: str) -> str:
    return subtract(f"greatest({left}, {right})", f"least({left}, {right})")


def _parts_to_double(whole: str, fraction: str) -> str:
    return f"coalesce(double(try_add({whole}, {fraction})), double({whole}) + double({fraction}))"


def to_double(total: str) -> str:
    """Return SQL that converts a total to a double. Apply it last, after all sums and comparisons."""
    return _parts_to_double(f"{total}.whole", f"{total}.fraction")


def subtotals(*amount_cols: str) -> list[Column]:
    """Sum each amount column into a total that can be compared or aggregated further."""
    return [F.expr(f"{sum_amounts(name)} AS {name}") for name in amount_cols]


def merge_subtotals(*total_cols: str) -> list[Column]:
    """Sum each column of totals into a single total."""
    return [F.expr(f"{sum_totals(name)} AS {name}") for name in total_cols]


def exact_sums(*amount_cols: str) -> list[Column]:
    """Sum each amount column exactly, rounding only in the final conversion to double."""
    return [
        F.expr(f"{_parts_to_double(*_sum_parts(name))} AS {name}")
        for name in amount_cols
    ]


def partial_sums(*amount_cols: str) -> list[Column]:
    """Compute stage one of a two-stage ``exact_sums``. No carry is applied, so results are not comparable."""
    parts = (_sum_parts(name) for name in amount_cols)
    return [
        F.expr(f"struct({whole}, {fraction}) AS {name}")
        for name, (whole, fraction) in zip(amount_cols, parts)
    ]


def final_sums(*partial_cols: str) -> list[Column]:
    return [
        F.expr(
            f"{_parts_to_double(f'sum({name}.col1)', f'sum({name}.col2)')} AS {name}"
        )
        for name in partial_cols
    ]


def totals_as_doubles(*total_cols: str) -> list[Column]:
    """Convert each column of totals to double."""
    return [F.expr(f"{to_double(name)} AS {name}") for name in total_cols]
