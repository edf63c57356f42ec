"""Stable assignment of records to weighted shards using rendezvous hashing."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adreport.folders import materialize
from adreport.llm.frames import with_shuffled_offsets


def equal_shards(n_shards: int) -> dict[int, float]:
    return dict.fromkeys(range(n_shards), 1.0)


def shard_of(key: Column, weights: Mapping[int, float]) -> Column:
    """Return the shard id for a key, given a mapping of shard ids to weights.

    Each shard scores ``ln(u) / weight``, where u is a hash of the key and shard scaled to (0, 1), and the
    highest score wins. A shard's probability is therefore proportional to its weight. Scores are independent
    of the other shards, so adding, removing or reweighting a shard only moves keys to or from that shard.
    Keys are hashed as strings, so their type does not matter. Null is a valid key, and ties go to the higher
    shard id.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError("give at least one shard, and only positive weights")

    def score_shard(shard: Column, weight: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key.cast("string"), shard), 12) + 0.5
        ) / 2.0**52
        return F.struct((F.ln(uniform) / weight).alias("bid"), shard.alias("shard"))

    shard_ids = F.lit(list(weights))
    shard_weights = F.lit([float(weight) for weight in weights.values()])
    return F.array_max(F.zip_with(shard_ids, shard_weights, score_shard))["shard"]


def assign_shards(
    records: DataFrame, weights: Mapping[int, float], key_col: str = "doc_id"
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, its zero-based position in the shard in pseudorandom order.

    The shard depends only on the key, so texts may be null, empty or long. Rows with duplicate or null keys
    share a shard but get distinct slots. Existing ``shard`` and ``slot`` columns are replaced, all other
    columns are preserved, and empty input returns no rows.
    """
    records = records.drop("shard", "slot")
    key = F.col(key_col).cast("string")
    df = records.select(F.struct("*"), key, shard_of(key, weights)).toDF(
        "record", "key", "shard"
    )
    df = materialize(df).withColumn(
        "content", F.xxhash64(F.col("record").cast("string"))
    )
    with_slots = with_shuffled_offsets(
        df, "shard", ["key", "content"], F.lit(1), "slot"
    )
    return with_slots.select("record.*", "shard", "slot")


def shard_moves(
    records: DataFrame,
    old_weights: Mapping[int, float],
    new_weights: Mapping[int, float],
    key_col: str = "doc_id",
) -> DataFrame:
    """Return ``key``, ``from_shard`` and ``to_shard`` for the records that resharding would move."""
    key = F.col(key_col)
    shard_cols = shard_of(key, old_weights).alias("from_shard"), shard_of(
        key, new_weights
    ).alias("to_shard")
    return records.select(key.alias("key"), *shard_cols).filter(
        "from_shard != to_shard"
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write a new Parquet directory partitioned by shard, splitting each shard across tasks by slot range."""
    repartitioned = sharded.repartition("shard", F.floor(F.col("slot") / rows_per_file))
    repartitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
