"""The packed table layout, for warehouses that query JSON columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adreport.functions.json_records import serialize_record
from adreport.operators.loading import CONTEXT_COLUMNS
from adreport.streams import Stream


def pack_records(df: DataFrame, stream: Stream) -> DataFrame:
    """Serialize each record to a JSON ``data`` column, keeping lineage and key as separate columns.

    All streams share the same packed schema, which is unaffected by new source fields.
    """
    lineage_cols = [column for column in df.columns if column in CONTEXT_COLUMNS]
    period_cols = [
        F.col(name) if stream.is_report else F.lit(None).cast("timestamp").alias(name)
        for name in ("start_time", "end_time")
    ]
    record_key = F.col(stream.keys[0]).alias("record_key")
    record_json = serialize_record(stream, df.drop(*CONTEXT_COLUMNS).schema)
    return df.select(*lineage_cols, record_key, *period_cols, record_json.alias("data"))
