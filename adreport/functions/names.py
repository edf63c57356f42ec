"""Normalize warehouse column names to snake_case, using only ASCII letters, digits and underscores."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns to replace with an underscore, in order: a camelCase word boundary, an invalid
# character, and the start of a name that does not begin with a letter.
_UNDERSCORE_AT = (r"(?<=[a-z0-9])(?=[A-Z])", r"[^A-Za-z0-9_]", r"^(?![A-Za-z])")


def column_name(name: str) -> str:
    """Convert a field name to a warehouse column name, e.g. ``3rdPartyRef`` to ``_3rd_party_ref``."""
    for pattern in _UNDERSCORE_AT:
        name = re.sub(pattern, "_", name)
    return name.lower()


def normalize_column_name_expr(name: Column | str) -> Column:
    """Apply the ``column_name`` rules to the values of a column."""
    for pattern in _UNDERSCORE_AT:
        name = F.regexp_replace(name, pattern, "_")
    return F.lower(name)


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
