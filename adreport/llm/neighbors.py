"""Cosine nearest-neighbor search using one vantage-point tree per shard."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from adreport.llm.kernels.vantage import search_tile


@dataclass(frozen=True)
class SearchSettings:
    """Pruning and partitioning settings for the nearest-neighbor search.

    A branch is pruned if ``relaxation`` times its distance lower bound exceeds the current k-th best
    distance. A value of 1 gives an exact search. Higher values prune more, and each returned neighbor is at
    most ``relaxation`` times as distant as the true neighbor of the same rank.

    ``shard_values`` and ``block_values`` are the approximate numbers of vector components per shard and per
    query block. A task handles at most ``max_tile_side`` of each, which bounds its memory usage.
    """

    relaxation: float = 4.0
    shard_values: int = 1 << 19
    block_values: int = 1 << 20
    max_tile_side: int = 16

    def __post_init__(self) -> None:
        if (
            min(
                self.relaxation,
                self.shard_values,
                self.block_values,
                self.max_tile_side,
            )
            < 1
        ):
            raise ValueError("the relaxation and all sizes must be at least 1")


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = F.col(vector_col)
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    df = df.filter(
        F.col(id_col).isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return df.select(
        F.col(id_col).cast("long").alias("id"),
        vector.alias("vector"),
        F.size(vector).alias("width"),
    )


def _n_groups(df: DataFrame, values_per_group: int) -> int:
    return (df.agg(F.sum("width")).first()[0] or 0) // values_per_group + 1


def _tile_side(n_shards: int, n_blocks: int, n_tasks: int, max_side: int) -> int:
    """Return the largest tile side that yields at least one tile per task, falling back to 1."""
    sides = range(max_side, 1, -1)
    return next(
        (
            n
            for n in sides
            if math.ceil(n_shards / n) * math.ceil(n_blocks / n) >= n_tasks
        ),
        1,
    )


def _group_by_tile(
    df: DataFrame, n_groups: int, grid: Mapping[str, int], axis: str, replica_axis: str
) -> GroupedData:
    """Hash rows into groups, partition the groups along ``axis``, and replicate along ``replica_axis``."""
    df = df.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(n_groups)).cast("int"))
    df = df.withColumn(axis, F.col("group") % grid[axis])
    df = df.withColumn(
        replica_axis, F.explode(F.sequence(F.lit(0), F.lit(grid[replica_axis] - 1)))
    )
    return df.groupBy("width", *grid)


def nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: SearchSettings = SearchSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the k nearest neighbors of each query, excluding self-matches.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Vectors are hash-partitioned by id into shards, and queries into blocks, so identical vectors do not
    cause skew. Each task builds the trees for a tile's shards, searches them with the tile's query blocks
    and emits only k rows per query. Tiles grow with the input, which divides shuffle volume by the tile side
    without affecting results. Scores are double-precision cosine similarities; ties go to the smaller id.

    Rows are dropped if their id is null, or their vector is null, empty, zero or has a null or non-finite
    component. Only vectors of the same dimension are compared. Results are deduplicated by id, keeping the
    best score if an id has several vectors. A query returns fewer than k rows if there are too few
    candidates, and none if ``vectors`` is empty.
    """
    vectors = _select_valid_vectors(vectors, id_col, vector_col)
    queries = _select_valid_vectors(queries, id_col, vector_col)
    n_shards = _n_groups(vectors, settings.shard_values)
    n_blocks = _n_groups(queries, settings.block_values)
    n_tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_side = _tile_side(n_shards, n_blocks, n_tasks, settings.max_tile_side)
    grid = {
        "row": math.ceil(n_shards / tile_side),
        "column": math.ceil(n_blocks / tile_side),
    }
    relaxation = settings.relaxation

    def search(shards: pa.Table, blocks: pa.Table) -> pa.Table:
        return search_tile(shards, blocks, k, relaxation)

    shards = _group_by_tile(vectors, n_shards, grid, "row", "column")
    blocks = _group_by_tile(queries, n_blocks, grid, "column", "row")
    candidates = shards.cogroup(blocks).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    candidates = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
