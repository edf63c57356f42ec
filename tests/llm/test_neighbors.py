import math
import re

import numpy as np
import pyarrow as pa
import pytest

from adreport.llm import queries
from adreport.llm.kernels.vantage import Points, KnnSearch, build_tree, search_tile
from adreport.llm.neighbors import SearchSettings, nearest_neighbors
from tests.llm.corpus import read_table_rows, collect_tuples, with_conflicting_columns


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def brute_force_neighbors(vectors, query_ids, k):
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1) / (norms * norms[query_id])
        neighbor_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(neighbor_ids, 1)
        )


def test_relaxation_reduces_comparisons_with_bounded_error():
    rng = np.random.default_rng(1)
    points = Points(rng.normal(size=(20_000, 6)))
    query_points = Points(rng.normal(size=(200, 6)))
    tree = build_tree(points, np.arange(20_000))
    exact, relaxed = (
        KnnSearch(points, query_points, 5, relaxation).run(tree)
        for relaxation in (1, 3)
    )
    assert (
        exact.found == np.argsort(-query_points.units @ points.units.T, axis=1)[:, :5]
    ).all()
    assert relaxed.comparisons < exact.comparisons < 0.3 * 20_000 * 200
    assert (np.sqrt(1 - relaxed.cosines) <= 3 * np.sqrt(1 - exact.cosines)).all()


def test_relaxation_one_is_exact_across_shards_blocks_and_ties(spark):
    vectors = np.random.default_rng(2).normal(size=(3000, 4))
    vectors[::3] = vectors[0]
    vectors_df = make_vectors_df(spark, list(enumerate(vectors.tolist())))
    exact_settings = SearchSettings(relaxation=1, shard_values=3000, block_values=200)
    neighbors_df = nearest_neighbors(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 5, exact_settings
    )
    assert collect_tuples(neighbors_df) == list(
        brute_force_neighbors(vectors, range(0, 3000, 20), 5)
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [3.0, 4.0]),
        (1, [3.0, 4.0]),
        (2, [1e300, 0.0]),
        (3, [0.0, 1e-300]),
        (4, [1.0]),
        (None, [3.0, 4.0]),
    ]
    vectors_df = make_vectors_df(spark, rows + list(enumerate(invalid_vectors, 10)))
    assert collect_tuples(
        nearest_neighbors(vectors_df, vectors_df.filter("vec_id NOT IN (2, 3)"))
    ) == [
        (1, 1, 3, pytest.approx(0.8)),
        (1, 2, 2, pytest.approx(0.6)),
    ]
    assert nearest_neighbors(make_vectors_df(spark, []), vectors_df).isEmpty()


@pytest.mark.parametrize("seed", range(20))
def test_top_k_deduplicates_ids_with_multiple_vectors(seed):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(1, 8, (600, 3)).astype(float)
    ids = rng.geometric(0.3, 600)
    table = pa.table({"id": ids, "vector": vectors.tolist(), "group": ids % 2})
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    scores = (vectors * vectors[0]).sum(axis=1) / (norms * norms[0])
    expected = sorted(
        set(ids) - {ids[0]}, key=lambda vec_id: (-scores[ids == vec_id].max(), vec_id)
    )[:5]
    assert (
        search_tile(table, table.slice(0, 1), 5, relaxation=1)["vec_id"].to_pylist()
        == expected
    )


def test_recall_on_sample_data(spark, sample_root):
    rows = sorted(
        read_table_rows(sample_root / "sf0.1", "embeddings"),
        key=lambda row: row["vec_id"],
    )
    expected = set(
        brute_force_neighbors(
            np.array([row["embedding"] for row in rows]), range(0, len(rows), 50), 5
        )
    )
    actual = collect_tuples(queries.sampled_neighbors(spark, sample_root / "sf0.1"))
    assert len(actual) == len(expected)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.95 * len(expected)


def test_larger_tiles_reduce_replication_without_changing_results(spark):
    vectors = np.random.default_rng(5).integers(-3, 4, (900, 4)).astype(float).tolist()
    vectors_df = make_vectors_df(spark, list(enumerate(vectors)))
    query_df = vectors_df.filter("vec_id % 3 = 0")
    results = {
        side: nearest_neighbors(
            vectors_df, query_df, 4, SearchSettings(8, 310, 105, max_tile_side=side)
        )
        for side in (1, 4)
    }
    for side, replicas in ((1, 12), (4, 3)):
        plan = results[side]._jdf.queryExecution().analyzed().toString()
        assert [
            int(stop) + 1 for stop in re.findall(r"explode\(sequence\(0, (\d+)", plan)
        ] == [replicas] * 2
    assert collect_tuples(results[4]) == collect_tuples(results[1]) != []
