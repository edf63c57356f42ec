"""Deduplication by key, and joins on nullable or skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adreport.streams import Stream

# Sort columns for record versions. Greater values indicate a newer version.
LOG_ORDER = ("fetched_at", "record_id")
PAGE_ORDER = ("fetched_at", "page_id", "position")
RUN_ORDER = ("started_at", "run_id")
# Spark estimates table size from compressed files, so it would otherwise broadcast even a million keys.
MAX_BROADCAST_KEYS = 100_000


def has_key(stream: Stream) -> Column:
    return F.expr(" AND ".join(f"{key} IS NOT NULL" for key in stream.keys))


def latest_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order`` values.

    Spark also applies the rank limit before the shuffle, so each task emits at most one row per key
    and keys with many versions do not cause skew.
    """
    order_by = ", ".join(f"{column} DESC" for column in order)
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS _rank"
    return rows.selectExpr("*", rank_expr).filter("_rank = 1").drop("_rank")


def current_rows(log: DataFrame, stream: Stream) -> DataFrame:
    """Return the latest record per key in a stream's log, excluding rows with a null key column."""
    return latest_by_key(log.filter(has_key(stream)), stream.keys, LOG_ORDER)


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    Also use this for skewed join keys. Adaptive query execution splits a skewed partition only if
    both sides come directly from a shuffle. A plain join would reuse the partitioning of a side just
    grouped by the key, whereas a null-safe join hashes its keys differently and reshuffles.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def hint_lookup_join(rows: DataFrame, key_count: int) -> DataFrame:
    """Choose a join strategy hint for a lookup table with one row per key.

    If the table is too large to broadcast, a shuffle hash join avoids sorting the other side. Hash
    tables cannot spill, so a sort-merge join is used once the keys per shuffle partition also exceed the limit.
    """
    if key_count <= MAX_BROADCAST_KEYS:
        return rows
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.hint(
        "shuffle_hash" if key_count <= MAX_BROADCAST_KEYS * num_partitions else "merge"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_streams(
    streams: Iterable[Stream], get_stream_df: Callable[[Stream], DataFrame]
) -> DataFrame:
    """Union the rows of several streams, adding ``stream_name`` as the first column."""
    return union_all(
        get_stream_df(stream).selectExpr(f"'{stream.name}' AS stream_name", "*")
        for stream in streams
    )
