"""Filter wide rows using a narrow projection, without shuffling the remaining columns.

A report row with stats takes several times its stored size in a shuffle, and far more in a sort. To avoid
this, each row gets an *address*: its file and row index. Joins and windows select addresses, and a second
scan filters the full rows to that selection (late materialization).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adreport.folders import materialize

ROW_ADDRESS_COLUMNS = ("_file", "_row")
# Each bitmask covers 4,096 rows in less than a kilobyte.
MAX_BROADCAST_MASKS = 65_536


def with_row_address(rows: DataFrame) -> DataFrame:
    """Add ``ROW_ADDRESS_COLUMNS``, unique even for duplicate rows. The input must not be joined or exploded.

    Input that is not a single Parquet scan is first materialized to a scratch table.
    """
    try:
        return _add_address_from_metadata(rows)
    except AnalysisException:
        return _add_address_from_metadata(materialize(rows))


def _add_address_from_metadata(scan_df: DataFrame) -> DataFrame:
    metadata = scan_df.metadataColumn("_metadata")
    return scan_df.withColumns(
        {"_file": F.xxhash64(metadata["file_path"]), "_row": metadata["row_index"]}
    )


def filter_by_row_address(rows: DataFrame, addresses: DataFrame) -> DataFrame:
    """Filter ``with_row_address`` output to the given ``addresses`` and drop the address columns.

    The addresses are packed into bitmasks with one bit per row, which are counted and broadcast. If there
    are too many to broadcast, a shuffle hash join is used instead.
    """
    words = addresses.groupBy("_file", F.expr("_row DIV 64").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, int(_row % 64)))").alias("bits")
    )
    blocks = words.groupBy(
        F.col("_file").alias("_mask_file"), F.expr("word DIV 64").alias("_block")
    )
    mask = F.expr("map_from_entries(collect_list(struct(tinyint(word % 64), bits)))")
    masks = materialize(blocks.agg(mask.alias("_mask")))
    masks = masks.hint(
        "broadcast" if masks.count() <= MAX_BROADCAST_MASKS else "shuffle_hash"
    )
    join_condition = """_file = _mask_file AND _row DIV 4096 = _block
        AND getbit(try_element_at(_mask, tinyint(_row DIV 64 % 64)), int(_row % 64)) = 1"""
    return rows.join(masks, F.expr(join_condition), "semi").drop(*ROW_ADDRESS_COLUMNS)
