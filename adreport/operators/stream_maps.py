"""Stream maps: configurable transformations applied to records before they are written to a sink."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adreport.streams import STREAMS, Stream, get_stream_by_name


@dataclass(frozen=True)
class StreamMap:
    """Definition of one output table derived from the ``source`` stream.

    ``where`` filters rows by a Spark SQL condition. ``columns`` adds or replaces fields with Spark SQL
    expressions. Both are evaluated against the input record. ``drop`` removes fields, and
    ``drop_others`` removes all fields not listed in ``columns``. ``alias`` sets the table name, so
    several maps can split one stream.
    """

    source: str
    alias: str | None = None
    where: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)
    drop: Sequence[str] = ()
    drop_others: bool = False
    known: Sequence[Stream] = field(default=STREAMS, repr=False)

    def __post_init__(self):
        unknown_fields = sorted(set(self.drop) - set(self.stream.fields))
        if unknown_fields:
            raise ValueError(
                f"stream map {self.table} drops unknown fields {unknown_fields}"
            )
        dropped_keys = [key for key in self.stream.keys if key in self._dropped]
        if dropped_keys:
            raise ValueError(
                f"stream map {self.table} drops the key fields {dropped_keys}"
            )

    @property
    def stream(self) -> Stream:
        return get_stream_by_name(self.source, self.known)

    @property
    def table(self) -> str:
        return self.alias or self.source

    @property
    def _dropped(self) -> set[str]:
        unmapped_fields = (
            set(self.stream.fields) - set(self.columns) if self.drop_others else set()
        )
        return unmapped_fields | set(self.drop)

    def apply(self, records: DataFrame) -> DataFrame:
        """Apply the stream map. Columns that are not declared fields, such as lineage, pass through."""
        excluded_cols = self._dropped | set(self.columns)
        passthrough_cols = [
            column for column in records.columns if column not in excluded_cols
        ]
        try:
            computed_cols = [
                F.expr(sql).alias(name)
                for name, sql in self.columns.items()
                if name not in self.drop
            ]
            return records.filter(self.where or "true").select(
                *passthrough_cols, *computed_cols
            )
        except AnalysisException as error:
            raise ValueError(
                f"stream map {self.table} is invalid: {error.getMessage()}"
            ) from error


def read_stream_maps(
    path: str | Path, known_streams: Sequence[Stream] = STREAMS
) -> list[StreamMap]:
    """Load stream maps from a JSON file that lists the arguments of each one."""
    entries = json.loads(Path(path).read_text(encoding="utf-8"))
    try:
        stream_maps = [StreamMap(**entry, known=known_streams) for entry in entries]
    except TypeError as error:
        raise ValueError(f"invalid stream map: {error}") from error
    table_names = [stream_map.table for stream_map in stream_maps]
    if len(set(table_names)) < len(table_names):
        raise ValueError(f"stream maps must write different tables, got {table_names}")
    return stream_maps
