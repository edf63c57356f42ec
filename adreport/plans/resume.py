"""Append landed records to the logs, loading each page exactly once across restarts.

The logs are the input to the reports, histories and models. Set ``output_dir`` to the data
directory to make them available to those jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreport.folders import Folder, materialize, scratch_scope
from adreport.operators.keys import union_streams, union_all
from adreport.operators.loading import ELEMENT_KEY, Load
from adreport.operators.ordering import build_ordered_groups
from adreport.sinks.page_ledger import PageLedger
from adreport.sinks.warehouse import Warehouse, append
from adreport.sources.pages import read_pages
from adreport.sources.tables import Tables
from adreport.streams import STREAMS, Stream

_LEDGER = PageLedger("logged_pages")


def _next_record_id(warehouse: Warehouse) -> int:
    """Return the next ID after all those allocated by the warehouse or present in its folder's logs."""
    tables = Tables(warehouse.spark, warehouse.root.path)
    id_dfs = [
        part.select("record_id")
        for stream in STREAMS
        for part in tables.log_parts(stream)
    ]
    max_id = union_all(id_dfs).agg(F.max("record_id")).first()[0] if id_dfs else None
    return max((max_id or 0) + 1, warehouse.progress.get("next_record_id", 1))


@scratch_scope()
def write_logs(warehouse: Warehouse, pages: DataFrame) -> None:
    """Stage the records from pages the warehouse has not yet loaded, without publishing them.

    Record IDs continue from the current maximum, ordered by page and position.
    """
    pages = _LEDGER.new_pages(pages, warehouse)
    load = Load(pages, need_key=False, need_stats=False)
    first_id = _next_record_id(warehouse)
    page_sizes = materialize(
        load.rows.filter("position IS NOT NULL").groupBy("page_id").count()
    )
    end_offsets = (
        build_ordered_groups(page_sizes, [], ["page_id"])
        .with_running_sums(end=F.col("count"))
        .rows
    )
    start_ids = materialize(
        end_offsets.selectExpr("page_id", f"end - count + {first_id} AS first_id")
    )

    def build_log_rows(stream: Stream) -> DataFrame:
        records = load.records(stream, "parent_id").join(start_ids, "page_id")
        return records.selectExpr("*", "first_id + position AS record_id").select(
            *stream.log_schema.names, *ELEMENT_KEY
        )

    warehouse.write(
        *(append(stream.log_table, build_log_rows(stream)) for stream in STREAMS),
        append("log_quarantine", load.quarantine()),
        _LEDGER.entries(pages),
    )
    warehouse.progress["next_record_id"] = first_id + (
        page_sizes.agg(F.sum("count")).first()[0] or 0
    )


def summarize_logs(warehouse: Warehouse) -> DataFrame:
    """Count loaded pages, unusable pages among them, and records per run and stream."""
    sources = {
        "page_count": warehouse.read(_LEDGER.table),
        "unusable_pages": warehouse.read("log_quarantine").filter("position IS NULL"),
        "record_count": union_streams(
            STREAMS, lambda s: warehouse.read(s.log_table).select("run_id")
        ),
    }
    combined = union_all(
        df.selectExpr("run_id", "stream_name", f"'{name}' AS kind")
        for name, df in sources.items()
    )
    count_exprs = (F.count_if(F.col("kind") == name).alias(name) for name in sources)
    return combined.groupBy("run_id", "stream_name").agg(*count_exprs)


def append_landed_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the records from all newly landed pages to the logs and return a log summary."""
    warehouse = Warehouse(spark, output_dir)
    write_logs(warehouse, Tables(spark, data_dir).pages())
    warehouse.publish()
    return summarize_logs(warehouse)


class ResumableLoad:
    """Load an inbox one batch at a time, checkpointing progress after each batch.

    Each folder in ``inbox_dir`` is a batch of page files and must be complete when it appears. A
    batch's rows are published in the same commit that marks it as done, so a staged but uncommitted
    batch is invisible to readers and is reloaded on restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox_dir: str,
        output_dir: str,
        page_format: str = "json",
    ):
        self._inbox = Folder(spark, inbox_dir)
        self._page_format = page_format
        self.warehouse = Warehouse(spark, output_dir)

    @property
    def finished(self) -> list[str]:
        if "logged_batches" not in self.warehouse:
            return []
        return [row.batch for row in self.warehouse.read("logged_batches").collect()]

    def pending(self) -> list[str]:
        return sorted(set(self._inbox.names()) - set(self.finished))

    def write(self, batch: str) -> None:
        pages = read_pages(
            self.warehouse.spark, f"{self._inbox.path}/{batch}", self._page_format
        )
        write_logs(self.warehouse, pages)

    def mark_done(self, batch: str) -> None:
        self.warehouse.commit(
            append(
                "logged_batches", self.warehouse.spark.sql("SELECT ? AS batch", [batch])
            )
        )


def load_pending_batches(
    spark: SparkSession, inbox_dir: str, output_dir: str, page_format: str = "json"
) -> DataFrame:
    """Append an inbox's pending batches to the logs and return a log summary."""
    load = ResumableLoad(spark, inbox_dir, output_dir, page_format)
    for batch in load.pending():
        load.write(batch)
        load.mark_done(batch)
    if not load.finished:
        raise FileNotFoundError(f"{inbox_dir} holds no batch of pages")
    return summarize_logs(load.warehouse)
