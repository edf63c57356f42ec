"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adreport.llm.kernels.texts import CHUNK_BYTES
from adreport.session import configure_session

SPACE = r"\x20\x09-\x0D"
MAX_BROADCAST_BYTES = "spark.adreport.maxBroadcastBytes"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROWS_PER_SLICE = 100_000
_MIN_SLICE_BITS = 8


def clean_text(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, CHUNK_BYTES)


def select_doc_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``doc_id`` and the cleaned ``text``."""
    limit_arrow_batch_size(configure_session(docs.sparkSession))
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), clean_text(text_col).alias("text")
    )


def split_words(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda in the body references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def broadcast_if_small(df: DataFrame, row_bytes: int) -> DataFrame:
    """Count a materialized DataFrame and broadcast it if its estimated size is within the session's limit.

    Otherwise hint a shuffle hash join with this DataFrame as the build side.
    """
    max_bytes = int(df.sparkSession.conf.get(MAX_BROADCAST_BYTES, str(32 << 20)))
    return (
        F.broadcast(df)
        if df.count() * row_bytes <= max_bytes
        else df.hint("shuffle_hash")
    )


def deduplicate_by_id(docs: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate by non-null id, keeping the row that sorts first when cast to string.

    Only the ids are shuffled if there are no duplicates.
    """
    docs_with_id = docs.filter(F.col(id_col).isNotNull())
    if (
        docs_with_id.groupBy(id_col)
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 1")
        .isEmpty()
    ):
        return docs
    row = F.struct(docs["*"])
    deduplicated = docs_with_id.groupBy(id_col).agg(
        F.min_by(row, row.cast("string")).alias("_row")
    )
    return deduplicated.select("_row.*").union(docs.filter(F.col(id_col).isNull()))


def with_shuffled_offsets(
    df: DataFrame,
    group_col: str,
    keys: Sequence[str],
    size: Column,
    output_col: str,
    seed: int = 0,
) -> DataFrame:
    """Add each row's start offset in its group: the exclusive prefix sum of ``size`` in ``keys`` hash order.

    The hash's top bits split every group into evenly sized slices, so no task processes a whole group. The
    result does not depend on the slice count. ``df`` is scanned three times and should be materialized;
    ``group_col`` must not contain nulls.
    """
    bits = max(_MIN_SLICE_BITS, (df.count() // _ROWS_PER_SLICE).bit_length())
    hashed = df.withColumns(
        {"_hash": F.xxhash64(F.lit(seed), *keys), "_size": size.cast("long")}
    )
    hashed = hashed.withColumn("_slice", F.shiftright("_hash", 64 - bits))

    def sum_preceding(partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("_size").over(window) - F.col("_size")

    slices = hashed.groupBy(group_col, "_slice").agg(F.sum("_size").alias("_size"))
    slices = slices.select(
        group_col, "_slice", sum_preceding([group_col], ["_slice"]).alias("_base")
    )
    joined = hashed.join(slices, [group_col, "_slice"])
    offset = F.col("_base") + sum_preceding([group_col, "_slice"], ["_hash", *keys])
    return joined.select(*df.columns, offset.alias(output_col))
