"""Sync and export settings: record hooks, catalog selection and stream maps, applied in that order."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adreport.functions.metrics import validate_metrics
from adreport.operators.catalog import Catalog
from adreport.operators.pages import in_streams
from adreport.operators.runs import DEFAULT_WINDOW, DateWindow
from adreport.operators.stream_maps import StreamMap
from adreport.streams import METRICS, STREAMS, Stream, get_stream_by_name

# Transforms a stream's records. A hook skips a record by filtering it out.
RecordHook = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SyncSettings:
    """Output settings for syncs and exports, and validation settings for syncs.

    A sync always rejects a report record whose entity is missing from the parent stream. If ``runs``
    (the sync runs table) is set, the record must also match its request's entity and type, fall within
    its run's date window, and have stats, which are then filtered to ``metrics``.

    ``hooks`` maps stream names to record hooks. A report hook also receives the requested ``parent_id``.
    During a sync, filtering out a parent in a hook also drops its report records. A stream with
    ``stream_maps`` is written once per map.
    """

    runs: DataFrame | None = None
    catalog: Catalog = Catalog.of(*STREAMS)
    default_window: DateWindow = DEFAULT_WINDOW
    metrics: Sequence[str] = METRICS
    hooks: Mapping[str, RecordHook] = field(default_factory=dict)
    stream_maps: Sequence[StreamMap] = ()
    page_format: str = "json"

    def __post_init__(self):
        validate_metrics(self.metrics)
        for name in self.hooks:
            get_stream_by_name(name, self.catalog.known)
        names = [
            name
            for stream in self.catalog.streams
            for name in self.output_names(stream)
        ]
        if len(set(names)) < len(names):
            raise ValueError(f"outputs must have different names, got {names}")

    @property
    def checks_requests(self) -> bool:
        return self.runs is not None

    def _maps(self, stream: Stream) -> list[StreamMap]:
        return [
            mapping for mapping in self.stream_maps if mapping.source == stream.name
        ]

    def output_names(self, stream: Stream) -> list[str]:
        return [mapping.table for mapping in self._maps(stream)] or [stream.name]

    def hooked(self, stream: Stream, records: DataFrame) -> DataFrame:
        return (
            self.hooks[stream.name](records) if stream.name in self.hooks else records
        )

    def outputs(self, stream: Stream, records: DataFrame) -> dict[str, DataFrame]:
        """Return a selected stream's transformed DataFrames, keyed by output name."""
        df = self.catalog.prune(self.hooked(stream, records).drop("parent_id"), stream)
        return {mapping.table: mapping.apply(df) for mapping in self._maps(stream)} or {
            stream.name: df
        }

    def redacted(self, issues: DataFrame) -> DataFrame:
        """Null out ``sent`` in quarantine or warning rows that could leak data these settings hide.

        This covers all rows of transformed or pruned streams. If there are any such streams, unusable
        pages are redacted too, as their content is unknown. Page and position still locate the original.
        """
        modified = {*self.hooks, *(mapping.source for mapping in self.stream_maps)}
        modified |= {
            stream.name
            for stream in self.catalog.streams
            if not self.catalog.selects_all(stream)
        }
        if not modified:
            return issues
        is_unmodified = in_streams(
            [stream for stream in self.catalog.streams if stream.name not in modified]
        )
        return issues.withColumn(
            "sent", F.when(is_unmodified & F.col("position").isNotNull(), F.col("sent"))
        )
