"""Flatten JSON with an unknown schema into one row per leaf."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adreport.folders import materialize
from adreport.functions import json_sql
from adreport.functions.sql_text import with_pushdown_barrier
from adreport.operators.keys import union_all

_LEVELS_PER_PASS = 4

# Explodes an object into its members or an array into its elements. Leaves pass through unchanged.
_CHILDREN = f"""inline(coalesce(
    transform(map_entries({json_sql.members("value")}),
        member -> named_struct('path', path || '.' || member.key, 'value', member.value)),
    transform({json_sql.items("value")},
        (item, index) -> named_struct('path', path || '[' || index || ']', 'value', item)),
    array(named_struct('path', path, 'value', value))))"""


def json_leaves(df: DataFrame, json_col: str) -> DataFrame:
    """Flatten a column of JSON objects into the ``path``, ``json_kind`` and ``leaf_value`` of each leaf.

    Values that are not JSON objects produce no rows. Each pass expands a few levels without a shuffle,
    and only values that are still nested go into the next pass, so there is no depth limit.
    """
    passthrough_cols = [column for column in df.columns if column != json_col]
    nested_df = (
        df.selectExpr(
            *passthrough_cols,
            with_pushdown_barrier(
                json_sql.get_value(json_sql.parse(json_col)), "value"
            ),
        )
        .filter(json_sql.is_object("value"))
        .selectExpr(*passthrough_cols, "'$' AS path", "value")
    )
    is_leaf = "json_kind NOT IN ('object', 'array')"
    leaf_dfs = []
    while not leaf_dfs or not nested_df.isEmpty():
        for _ in range(_LEVELS_PER_PASS):
            nested_df = nested_df.selectExpr(*passthrough_cols, _CHILDREN)
        expanded_df = materialize(
            nested_df.selectExpr("*", f"{json_sql.kind('value')} AS json_kind")
        )
        leaf_dfs.append(expanded_df.filter(is_leaf))
        nested_df = expanded_df.filter(f"NOT {is_leaf}")
    value_expr = f"coalesce({json_sql.as_string('value')}, nullif({json_sql.to_plain_string('value')}, 'null'))"
    return union_all(leaf_dfs).selectExpr(
        *passthrough_cols, "path", "json_kind", f"{value_expr} AS leaf_value"
    )
