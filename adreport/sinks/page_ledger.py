"""Track the pages ingested by append loads to prevent duplicate ingestion."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from adreport.operators.pages import deduplicate_pages
from adreport.sinks.warehouse import TableChange, Warehouse, append


@dataclass(frozen=True)
class PageLedger:
    """A table of loaded pages. Commit its entries together with the pages' records."""

    table: str

    def new_pages(self, pages: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Deduplicate pages and exclude those already loaded."""
        pages = deduplicate_pages(pages)
        if self.table in warehouse:
            return pages.join(warehouse.read(self.table), "page_id", "anti")
        return pages

    def entries(self, pages: DataFrame) -> TableChange:
        return append(self.table, pages.select("page_id", "run_id", "stream_name"))
