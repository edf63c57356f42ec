"""Time interval operations that use a single sorted pass instead of a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adreport.folders import materialize
from adreport.operators.keys import latest_by_key, union_all
from adreport.operators.ordering import build_ordered_groups

_UNBOUNDED_END = 2**63 - 1


def count_overlaps(
    intervals: DataFrame, group_cols: Sequence[str], id_col: str
) -> DataFrame:
    """For each non-empty interval, identified by ``id_col``, count the others it overlaps in its group.

    Intervals are half-open, [``start_time``, ``end_time``), and null means unbounded. The count is the
    number that start before the interval ends, minus those ended by its start, minus one for itself.
    """
    events = intervals.selectExpr(
        *group_cols,
        id_col,
        f"""stack(2,
            coalesce(unix_micros(start_time), -{_UNBOUNDED_END}), 1,
            coalesce(unix_micros(end_time), {_UNBOUNDED_END}), 0) AS (instant, is_start)""",
    )
    counts = build_ordered_groups(
        materialize(events), group_cols, ["instant", "is_start", id_col]
    ).with_running_sums(started=F.col("is_start"), ended=1 - F.col("is_start"))
    overlap_count = F.expr("sum(IF(is_start = 1, -ended, started)) - 1 AS overlaps")
    return counts.rows.groupBy(*group_cols, id_col).agg(overlap_count)


def with_effective_version(
    daily_df: DataFrame, versions: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """As-of join each (``key``, ``day``) to the ``version`` in effect at the end of that day, or null.

    ``versions`` has ``key``, a ``version`` struct and the ``order`` columns, the first of which is the
    effective timestamp. Only each day's last version is kept, so the number of days bounds the window size.
    """
    dated_versions = versions.withColumn("day", F.to_date(order[0])).filter(
        "day IS NOT NULL"
    )
    daily_versions = latest_by_key(dated_versions, [key, "day"], order).select(
        key, "day", "version"
    )
    timeline = union_all([daily_versions, daily_df]).withColumn(
        "_is_day", F.col("version").isNull()
    )
    window = Window.partitionBy(key).orderBy("day", "_is_day")
    effective_version = F.last("version", ignorenulls=True).over(window)
    return (
        timeline.withColumn("version", effective_version)
        .filter("_is_day")
        .drop("_is_day")
    )
