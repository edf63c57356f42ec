"""Mergeable, bounded-size sketches for approximate aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_LOG2_REGISTERS = 14


def distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of a string column. Values are prefixed, as Spark skips empty strings."""
    return F.hll_sketch_agg(F.concat(F.lit("."), column), _LOG2_REGISTERS)
