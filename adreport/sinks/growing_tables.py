"""Incrementally updated tables whose write cost scales with batch size rather than table size.

Keyed tables are merge-on-read: a merge appends only the deduplicated batch, and readers select the latest
version of each key in partitions with multiple writes. A separate compaction rewrites those partitions.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adreport.operators.keys import join_on, hint_lookup_join, union_all
from adreport.sinks.layout import Layout
from adreport.sinks.warehouse import TableChange, Warehouse

BUCKETS_CONF = "spark.adreport.buckets"


class PartitionedTable:
    """A warehouse table with a partition layout. Its bucket count is fixed until compaction increases it."""

    def __init__(self, warehouse: Warehouse, name: str, layout: Layout):
        self.warehouse, self.name = warehouse, name
        if stored_layout := warehouse.layout(name):
            layout = replace(layout, buckets=stored_layout.buckets)
        else:
            layout = replace(
                layout,
                buckets=int(
                    warehouse.spark.conf.get(BUCKETS_CONF, str(layout.buckets))
                ),
            )
        self.layout = layout

    def replace(
        self, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> TableChange:
        """Return a change that overwrites ``partitions`` or the whole table. Rows must be unique by key."""
        rows = self.layout.placed(rows)
        partition_by = self.layout.partition_by
        if self.layout.buckets > 1 or not self.layout.hashed:
            # Without rebalancing, every task would write a small file to every partition.
            rows = rows.hint("rebalance", *partition_by)
        return TableChange(
            self.name, rows, partitions, partition_by, layout=self.layout
        )

    def merge(self, rows: DataFrame) -> TableChange:
        """Merge a batch. Versions are totally ordered, so upserts are idempotent and order-independent."""
        if self.name not in self.warehouse:
            return self.replace(self.layout.resolve(rows))
        stored_layout = self.warehouse.layout(self.name)
        columns = self.warehouse.schema(self.name).names
        if stored_layout and {*columns} == {*rows.columns, *self.layout.partition_by}:
            return self.replace(self.layout.resolve(rows), ())
        # Another job type wrote the table with a different schema or layout, so migrate it once.
        existing_df = self.warehouse.read(self.name).drop(
            *(stored_layout.partition_by if stored_layout else ())
        )
        return self.replace(self.layout.resolve(union_all([existing_df, rows])))

    def related(self, batch_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return stored rows that match the batch on ``join_keys``, scanning only the batch's partitions.

        If the table does not exist yet, return an empty DataFrame with the batch's schema.
        """
        if self.name not in self.warehouse:
            return batch_df.limit(0)
        key_counts = self.layout.partitions_of(batch_df, join_keys)
        partitions = set(key_counts) if self.warehouse.layout(self.name) else None
        candidates_df = self.warehouse.versions(self.name, partitions).drop(
            *self.layout.partition_by
        )
        keys_df = hint_lookup_join(
            batch_df.select(*join_keys).distinct(), sum(key_counts.values())
        )
        return self.layout.resolve_stored(
            join_on(candidates_df, keys_df, join_keys, "semi")
        )

    def fragmented(self, max_writes: int = 1) -> list[str]:
        """Return partitions with more than ``max_writes`` writes, most fragmented first."""
        write_counts = self.warehouse.partitions(self.name)
        return [
            partition
            for partition, count in write_counts.most_common()
            if count > max_writes
        ]

    def compaction(self, partitions: Collection[str] | None) -> TableChange:
        return self.replace(self.warehouse.read(self.name, partitions), partitions)

    def upkeep(self, rows_per_bucket: int) -> list[TableChange]:
        """Compact fragmented partitions, or double the bucket count until the largest range partition fits."""
        if self.layout.hashed:
            range_counts_df = (
                self.warehouse.read(self.name).groupBy(*self.layout.ranges).count()
            )
            max_rows = range_counts_df.agg(F.max("count")).first()[0] or 0
            if doublings := (
                max(max_rows - 1, 0) // (rows_per_bucket * self.layout.buckets)
            ).bit_length():
                self.layout = replace(
                    self.layout, buckets=self.layout.buckets << doublings
                )
                return [self.compaction(None)]
        return [self.compaction(self.fragmented())] if self.fragmented() else []
