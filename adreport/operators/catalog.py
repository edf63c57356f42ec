"""Catalogs that select the streams and fields to sync.

A catalog file maps each selected stream to its selected fields, or to ``"*"`` for all of them::

    {"ad_sets": ["name", "budget.currency"], "campaigns": "*"}
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adreport.streams import STREAMS, Stream, get_stream_by_name

ALL_FIELDS = "*"


def field_paths(schema: StructType, prefix: str = "") -> Iterator[str]:
    """Yield the dotted path of every selectable field, including nested struct fields."""
    for field in schema:
        yield prefix + field.name
        if isinstance(field.dataType, StructType):
            yield from field_paths(field.dataType, f"{prefix}{field.name}.")


def discover() -> dict[str, list[str]]:
    """Return a catalog of every stream and leaf field, for users to save and edit."""
    catalog = {}
    for stream in STREAMS:
        paths = list(field_paths(stream.declared))
        struct_paths = {path.rpartition(".")[0] for path in paths}
        catalog[stream.name] = [path for path in paths if path not in struct_paths]
    return catalog


def _prune_columns(
    schema: StructType, selected_paths: Sequence[str], prefix: str = ""
) -> list[Column]:
    columns = []
    for field in schema:
        path = prefix + field.name
        if path in selected_paths:
            columns.append(F.col(path).alias(field.name))
        elif any(
            selected_path.startswith(f"{path}.") for selected_path in selected_paths
        ):
            pruned_struct = F.struct(
                *_prune_columns(field.dataType, selected_paths, f"{path}.")
            )
            columns.append(
                F.when(F.col(path).isNotNull(), pruned_struct).alias(field.name)
            )
    return columns


class Catalog:
    """A validated selection of the ``known`` streams and their fields. Keys are always selected."""

    def __init__(
        self, selection: Mapping[str, Sequence[str]], known: Sequence[Stream] = STREAMS
    ):
        if not selection:
            raise ValueError("the catalog selects no stream")
        self.known = known
        self._paths: dict[str, list[str]] = {}
        for name, paths in selection.items():
            stream = get_stream_by_name(name, known)
            paths = stream.fields if paths == ALL_FIELDS else paths
            unknown_paths = sorted(set(paths) - set(field_paths(stream.declared)))
            if unknown_paths:
                raise ValueError(f"stream {name} has no fields {unknown_paths}")
            self._paths[name] = list(dict.fromkeys([*stream.keys, *paths]))

    @classmethod
    def from_file(cls, path: str | Path, known: Sequence[Stream] = STREAMS) -> Catalog:
        return cls(json.loads(Path(path).read_text(encoding="utf-8")), known)

    @classmethod
    def of(cls, *streams: Stream, known: Sequence[Stream] = STREAMS) -> Catalog:
        """Create a catalog that selects all fields of the given streams."""
        return cls({stream.name: ALL_FIELDS for stream in streams}, known)

    @property
    def streams(self) -> list[Stream]:
        return [stream for stream in self.known if stream.name in self._paths]

    @property
    def streams_to_read(self) -> list[Stream]:
        """The selected streams and their parents. Child streams need a parent even if it is not written."""
        parents = [stream.parent for stream in self.streams]
        return [
            stream
            for stream in self.known
            if stream in self.streams or stream in parents
        ]

    def paths(self, stream: Stream) -> list[str]:
        return self._paths[stream.name]

    def selects_all(self, stream: Stream) -> bool:
        return set(stream.fields) <= set(self.paths(stream))

    def prune(self, records: DataFrame, stream: Stream) -> DataFrame:
        """Drop unselected schema fields. Other columns, such as lineage metadata, are preserved."""
        if self.selects_all(stream):
            return records
        passthrough_cols = [
            column for column in records.columns if column not in stream.fields
        ]
        return records.select(
            *passthrough_cols, *_prune_columns(stream.declared, self.paths(stream))
        )
