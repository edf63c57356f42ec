"""Find near-duplicate sets with MinHash LSH, avoiding an all-pairs comparison."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adreport.folders import materialize
from adreport.operators.keys import join_on

_HASHES_PER_BAND = 7
_BLOCK_SIZE = 1000


def _block_count() -> Column:
    return F.ceil(F.count("*") / _BLOCK_SIZE).alias("blocks")


def _prefix_columns(rows: DataFrame, prefix: str) -> DataFrame:
    return rows.toDF(*(f"{prefix}_{column}" for column in rows.columns))


def _expand_group_pairs(group_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand group pairs into pairs of their members (``group``, ``blocks``, ``id``).

    The join key is salted with a block number to spread a large group's pairs across tasks.
    """
    salted_members = members.select(
        "group", F.pmod(F.xxhash64("id"), "blocks").alias("block"), "id"
    )
    for side in ("left", "right"):
        group_pairs = group_pairs.withColumn(
            f"{side}_block", F.explode(F.expr(f"sequence(0, {side}_blocks - 1)"))
        )
        group_pairs = join_on(
            group_pairs,
            _prefix_columns(salted_members, side),
            [f"{side}_group", f"{side}_block"],
        )
    return group_pairs


def _build_self_pairs(groups: DataFrame) -> DataFrame:
    exprs = (
        f"{column} AS {side}_{column}"
        for side in ("left", "right")
        for column in groups.columns
    )
    return groups.selectExpr(*exprs)


def _find_candidate_pairs(sets: DataFrame, num_bands: int) -> DataFrame:
    """Return pairs of sets whose MinHash signatures match in at least one full band."""
    min_hashes = ", ".join(
        f"min(xxhash64(hash, band, {hash_index}))"
        for hash_index in range(_HASHES_PER_BAND)
    )
    bucketed_df = materialize(
        sets.selectExpr("group AS id", "explode(members) AS member")
        .selectExpr("id", "xxhash64(member) AS hash")
        .selectExpr("*", f"explode(sequence(1, {num_bands})) AS band")
        .groupBy("id", "band")
        .agg(F.expr(f"xxhash64(band, {min_hashes}) AS group"))
        .drop("band")
    )
    buckets = bucketed_df.groupBy("group").agg(
        F.count("*").alias("size"), _block_count()
    )
    candidate_buckets = buckets.filter("size > 1").drop("size")
    pairs = _expand_group_pairs(
        _build_self_pairs(candidate_buckets),
        join_on(bucketed_df, candidate_buckets, ["group"]),
    )
    ordered_pairs = pairs.filter("left_id < right_id")
    return ordered_pairs.selectExpr(
        "left_id AS left_group", "right_id AS right_group"
    ).distinct()


def find_similar_pairs(
    sets: DataFrame, threshold: Fraction, false_negative_rate: float = 0.001
) -> DataFrame:
    """Find pairs of sets (``id``, sorted distinct ``members``) with Jaccard similarity of at least ``threshold``.

    Returns ``left_id``, ``right_id``, ``shared`` and ``similarity``. Identical sets are grouped first and
    always match. Other candidates come from MinHash banding and are verified exactly, so there are no
    false positives. A pair exactly at the threshold is missed with probability ``false_negative_rate``,
    and more similar pairs far less often.
    """
    if not 0.5 <= threshold < 1:
        raise ValueError(f"threshold must be at least 1/2 and below 1, got {threshold}")
    num_bands = math.ceil(
        math.log(false_negative_rate) / math.log(1 - threshold**_HASHES_PER_BAND)
    )
    groups = materialize(
        sets.groupBy("members").agg(
            F.min("id").alias("group"), F.count("*").alias("size"), _block_count()
        )
    )
    candidate_pairs = _find_candidate_pairs(groups, num_bands)
    for side in ("left", "right"):
        candidate_pairs = join_on(
            candidate_pairs, _prefix_columns(groups, side), [f"{side}_group"]
        )
    similar_pairs = (
        candidate_pairs.unionByName(_build_self_pairs(groups.filter("size > 1")))
        .withColumn(
            "shared", F.size(F.array_intersect("left_members", "right_members"))
        )
        .withColumn(
            "either", F.size("left_members") + F.size("right_members") - F.col("shared")
        )
        .filter(f"shared * {threshold.denominator}L >= either * {threshold.numerator}L")
    )
    return (
        _expand_group_pairs(similar_pairs, join_on(sets, groups, ["members"]))
        .filter("left_group != right_group OR left_id < right_id")
        .selectExpr(
            "least(left_id, right_id) AS left_id",
            "greatest(left_id, right_id) AS right_id",
            "shared",
            "shared / either AS similarity",
        )
    )
