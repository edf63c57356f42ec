"""Read the input tables in a data folder using their declared schemas.

A data folder contains ``sync_runs.parquet``, ``landed_pages.parquet`` and one append-only log per
stream, such as ``ad_records.parquet``. Each can be a single file or a folder of files. The pages can
also be JSON Lines, named ``landed_pages.jsonl``, and a warehouse in the same folder can store entire
logs or the rows appended to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adreport.folders import Folder
from adreport.operators.keys import current_rows, union_all
from adreport.operators.reports import get_current_metrics
from adreport.session import configure_session
from adreport.sinks.warehouse import Warehouse
from adreport.sources.pages import read_pages
from adreport.streams import PANEL_SCHEMA, RESPONSE_SCHEMA, RUN_SCHEMA, Stream


class Tables:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure_session(spark)
        self._folder = Folder(spark, data_dir)
        self._warehouse = Warehouse(spark, data_dir)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self._folder.path}/{table}.parquet"
        )

    def runs(self) -> DataFrame:
        """Return one row per sync run, with its raw settings."""
        return self._read("sync_runs", RUN_SCHEMA)

    def responses(self) -> DataFrame:
        """Return one row per recorded API response."""
        return self._read("api_responses", RESPONSE_SCHEMA)

    def panel(self) -> DataFrame:
        """Return one row per session in which a panelist heard a campaign, or no rows if there is no panel."""
        if "panel_exposures.parquet" in self._folder:
            return self._read("panel_exposures", PANEL_SCHEMA)
        return self.spark.createDataFrame([], PANEL_SCHEMA).limit(0)

    def page_files(self) -> tuple[str, str]:
        """Return the path and file format of the landed pages."""
        if "landed_pages.jsonl" in self._folder:
            return f"{self._folder.path}/landed_pages.jsonl", "json"
        return f"{self._folder.path}/landed_pages.parquet", "parquet"

    def pages(self) -> DataFrame:
        """Return one row per delivery of a raw API response."""
        return read_pages(self.spark, *self.page_files())

    def log(self, stream: Stream) -> DataFrame:
        """Return all versions of the stream's records, from the Parquet input and later warehouse appends."""
        log_dfs = self.log_parts(stream)
        if not log_dfs:
            raise FileNotFoundError(
                f"{self._folder.path} has no log {stream.log_table}"
            )
        return union_all(log_dfs)

    def log_parts(self, stream: Stream) -> list[DataFrame]:
        log_dfs = []
        if f"{stream.log_table}.parquet" in self._folder:
            log_dfs.append(self._read(stream.log_table, stream.log_schema))
        if stream.log_table in self._warehouse:
            log_dfs.append(
                self._warehouse.read(stream.log_table).select(*stream.log_schema.names)
            )
        return log_dfs

    def current(self, stream: Stream) -> DataFrame:
        """Return the latest version of each record in the stream."""
        return current_rows(self.log(stream), stream)

    def metrics(self, report: Stream, *metric_names: str) -> DataFrame:
        """Return the report's current rows with the given metrics as columns, ready to be summed."""
        return get_current_metrics(self.log(report), metric_names)
