"""Skew-tolerant window operations: running sums, row numbers and previous non-null values."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from adreport.folders import materialize
from adreport.operators.keys import join_on

MAX_GROUP_ROWS = "spark.adreport.maxGroupRows"


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows a group can have to be processed in a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "200000"))


def large_groups(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the keys of groups that are too large for a single task."""
    group_sizes = df.groupBy(*group_cols).count()
    return group_sizes.filter(F.col("count") > max_group_rows(df.sparkSession)).drop(
        "count"
    )


@dataclass(frozen=True)
class _Scan:
    """A prefix scan: how to aggregate a window frame, aggregate a partition and merge partial results."""

    over_frame: Callable[[str], Column]
    over_slice: Callable[[str, Column], Column]
    combine: Callable[[str, str], Column]
    frame_end: int


_SUM = _Scan(
    over_frame=F.sum,
    over_slice=lambda value_col, sort_key: F.sum(value_col),
    combine=lambda previous, current: F.coalesce(
        F.col(previous) + F.col(current), previous, current
    ),
    frame_end=Window.currentRow,
)
_PREVIOUS = _Scan(
    over_frame=lambda value_col: F.last(value_col, ignorenulls=True),
    over_slice=lambda value_col, sort_key: F.max_by(
        value_col, F.when(F.col(value_col).isNotNull(), sort_key)
    ),
    combine=lambda previous, current: F.coalesce(current, previous),
    frame_end=-1,
)


def _window_frame(
    partition_cols: Sequence[str], order_cols: Sequence[str], end: int
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, end)
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Window operations over groups sorted in ascending order. Create with ``build_ordered_groups``."""

    _rows: DataFrame
    _group: Sequence[str]
    _order: Sequence[str]
    _is_sliced: bool

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_slice")

    def with_running_sums(self, **exprs: Column) -> OrderedGroups:
        """Add each expression's running sum within the group, including the current row."""
        return self._scan(exprs, _SUM)

    def with_row_number(self, name: str) -> OrderedGroups:
        """Add a 1-based row number within each group."""
        return self._scan({name: F.lit(1).cast("long")}, _SUM)

    def with_previous(self, **exprs: Column) -> OrderedGroups:
        """Add each expression's last non-null value among the group's preceding rows."""
        return self._scan(exprs, _PREVIOUS)

    def reordered(self, order_cols: Sequence[str]) -> OrderedGroups:
        """Switch to sort columns that preserve the current order but break ties, such as a row number."""
        return replace(self, _order=order_cols)

    def condensed(
        self, aggregated_df: DataFrame, order_cols: Sequence[str]
    ) -> OrderedGroups:
        """Return ordered groups for an aggregate of these rows. No group may be larger than before."""
        if self._is_sliced:
            return build_ordered_groups(
                materialize(aggregated_df), self._group, order_cols
            )
        return replace(self, _rows=aggregated_df, _order=order_cols)

    def _scan(self, exprs: Mapping[str, Column], scan: _Scan) -> OrderedGroups:
        df = self._rows.withColumns(dict(exprs))
        partition_cols = [*self._group, "_slice"] if self._is_sliced else self._group
        frame = _window_frame(partition_cols, self._order, scan.frame_end)
        windowed_df = df.withColumns(
            {name: scan.over_frame(name).over(frame) for name in exprs}
        )
        if not self._is_sliced:
            return replace(self, _rows=windowed_df)

        preceding_frame = _window_frame(self._group, ["_slice"], -1)
        carry_cols = {name: f"_carried_{name}" for name in exprs}
        carry_df = (
            df.groupBy(*partition_cols)
            .agg(
                *(
                    scan.over_slice(name, F.struct(*self._order)).alias(name)
                    for name in exprs
                )
            )
            .withColumns(
                {
                    carry_cols[name]: scan.over_frame(name).over(preceding_frame)
                    for name in exprs
                }
            )
            .withColumn("_continues", F.count("*").over(preceding_frame) > 0)
            .filter("_continues")
            .select(*partition_cols, *carry_cols.values())
        )
        # Only a partition's first group can start in an earlier one, so at most one row per partition is broadcast.
        joined_df = join_on(windowed_df, F.broadcast(carry_df), partition_cols, "left")
        combined_df = joined_df.withColumns(
            {name: scan.combine(carry_cols[name], name) for name in exprs}
        )
        return replace(self, _rows=combined_df.drop(*carry_cols.values()))


def build_ordered_groups(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> OrderedGroups:
    """Prepare window operations over each group, sorted by ``order_cols`` ascending with nulls first.

    A window processes each group in a single task. That is the fastest plan when all groups are small, so
    group sizes are checked first. If any is too large, the rows are evenly range-partitioned, the window
    runs within each partition, and the results are merged with aggregates from preceding partitions.
    """
    if large_groups(df, group_cols).isEmpty():
        return OrderedGroups(df, group_cols, order_cols, False)
    # Range boundaries are sampled, so materialize to give all readers the same partitions.
    partitioned_df = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "_slice", F.spark_partition_id()
    )
    return OrderedGroups(materialize(partitioned_df), group_cols, order_cols, True)
