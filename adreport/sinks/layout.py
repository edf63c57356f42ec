"""Partitioning and deduplication rules for incrementally updated tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adreport.operators.keys import latest_by_key


@dataclass(frozen=True)
class Layout:
    """Partition by ``ranges`` (column name to SQL expression), then hash ``hashed`` into ``buckets``.

    A table with ``keys`` exposes one row per key: the latest by ``order``, except that each column in
    ``earliest`` takes its minimum across all versions. A row's key must determine its partition.
    """

    ranges: Mapping[str, str] = field(default_factory=dict)
    hashed: Sequence[str] = ()
    buckets: int = 1
    keys: Sequence[str] = ()
    order: Sequence[str] = ()
    earliest: Mapping[str, str] = field(default_factory=dict)

    @property
    def partition_by(self) -> list[str]:
        return [*self.ranges, "bucket"] if self.hashed else list(self.ranges)

    def placed(self, df: DataFrame) -> DataFrame:
        """Add the partition columns."""
        exprs = {
            **self.ranges,
            "bucket": f"int(pmod(xxhash64({', '.join(self.hashed)}), {self.buckets}))",
        }
        return df.withColumns({name: F.expr(exprs[name]) for name in self.partition_by})

    def partitions_of(self, df: DataFrame, keys: Sequence[str]) -> dict[str, int]:
        """Map each target partition path to its approximate distinct count of ``keys`` in ``df``."""
        path_segments = (
            f"'{name}=' || nvl(string({name}), '__HIVE_DEFAULT_PARTITION__')"
            for name in self.partition_by
        )
        by_partition = self.placed(df).groupBy(
            F.expr(" || '/' || ".join(path_segments))
        )
        return dict(
            by_partition.agg(F.approx_count_distinct(F.xxhash64(*keys))).collect()
        )

    def _keys_in(self, versions_df: DataFrame) -> list[str]:
        # Include the partition columns in the keys so that filters on them are pushed down to the scan.
        return [
            *self.keys,
            *(name for name in self.partition_by if name in versions_df.columns),
        ]

    def resolve_stored(self, versions_df: DataFrame) -> DataFrame:
        """Deduplicate like ``resolve``, but repartition by key first to avoid a full map-side sort.

        Keys are unique within each write, so a map-side sort would barely reduce the shuffle.
        """
        return (
            self.resolve(versions_df.repartition(*self._keys_in(versions_df)))
            if self.keys
            else versions_df
        )

    def resolve(self, versions_df: DataFrame) -> DataFrame:
        if not self.keys:
            return versions_df
        keys = self._keys_in(versions_df)
        if not self.earliest:
            return latest_by_key(versions_df, keys, self.order)
        latest_row = F.max_by(F.struct("*"), F.struct(*self.order)).alias("newest")
        min_exprs = (
            F.min(F.expr(sql)).alias(name) for name, sql in self.earliest.items()
        )
        columns = (
            name if name in self.earliest else f"newest.{name}"
            for name in versions_df.columns
        )
        return versions_df.groupBy(*keys).agg(latest_row, *min_exprs).select(*columns)


# Layout for page-level logs. A late-arriving page belongs to an old run, so it touches only that partition.
RUN_LAYOUT = Layout({"run_range": "run_id DIV 1024"})
