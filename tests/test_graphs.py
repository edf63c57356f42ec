from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from adreport.operators import similarity
from adreport.operators.graphs import connected_components
from adreport.plans import creatives, targeting
from tests.support import brute_force
from tests.support.tables import (
    assert_same_rows,
    make_log_row,
    query,
    collect_tuples,
    write_tables,
)


def expected_families(data_dir):
    families = []
    for ad in query(
        data_dir,
        "SELECT id, status, assets.asset_id, assets.companion_asset_id FROM ads",
    ):
        ads, assets = [ad], {ad["asset_id"], ad["companion_asset_id"]} - {None, ""}
        for family in [family for family in families if family[1] & assets]:
            families.remove(family)
            ads, assets = ads + family[0], assets | family[1]
        families.append((ads, assets))
    return [
        {
            "ad_id": ad["id"],
            "family_id": min(member["id"] for member in ads),
            "family_size": len(ads),
            "rejected_ads": sum(member["status"] == "REJECTED" for member in ads),
        }
        for ads, _ in families
        for ad in ads
    ]


def test_creative_families_group_ads_with_shared_assets(spark, data_dir):
    assert_same_rows(
        creatives.creative_families(spark, data_dir), expected_families(data_dir)
    )


@pytest.mark.usefixtures("tiny_groups")
def test_connected_components_spanning_partitions(spark):
    rng = Random(3)
    path = [f"p{n:03}" for n in rng.sample(range(300), 300)]
    edges = [
        *zip(path, path[1:]),
        *(("z-hub", f"s{n:02}") for n in range(60)),
        ("x", "y"),
        ("y", "x"),
    ]
    rng.shuffle(edges)
    components_df = connected_components(
        spark.createDataFrame(edges, "a string, b string")
    )
    roots = {"p": "p000", "s": "s00", "z": "s00", "x": "x", "y": "x"}
    nodes = {node for edge in edges for node in edge} - set(roots.values())
    assert collect_tuples(components_df, "node", "component") == [
        (node, roots[node[0]]) for node in sorted(nodes)
    ]


def expected_similar_pairs(data_dir):
    items = query(
        data_dir,
        "FROM target_items WHERE list_name LIKE '%_ids' AND target_value IS NOT NULL",
    )
    audiences = {
        ad_set_id: {(row["list_name"], row["target_value"]) for row in rows}
        for ad_set_id, rows in brute_force.group_by(
            items, lambda row: row["ad_set_id"]
        ).items()
    }
    eligible = sorted(
        (ad_set_id, members)
        for ad_set_id, members in audiences.items()
        if len(members) >= 5
    )
    return [
        {
            "left_id": left,
            "right_id": right,
            "shared_targets": shared,
            "similarity": shared / len(a | b),
        }
        for (left, a), (right, b) in combinations(eligible, 2)
        if 5 * (shared := len(a & b)) >= 4 * len(a | b)
    ]


def test_similar_audiences_match_brute_force(spark, sample_dir):
    expected = expected_similar_pairs(sample_dir)
    assert any(pair["similarity"] < 1 for pair in expected)
    assert_same_rows(targeting.similar_audience_search(spark, sample_dir), expected)


def test_audience_similarity_ignores_order_duplicates_and_nulls_but_not_list_name(
    spark, tmp_path
):
    audiences = {
        "": {"genre_ids": list("abcdefgh")},
        "equal": {"genre_ids": [*"hgfedcbaa", None]},
        "at_threshold": {"genre_ids": list("abcdefgh"), "artist_ids": list("ab")},
        "other_list": {"artist_ids": list("abcdefgh")},
        "small": {"genre_ids": list("wxyzz")},
        "small_too": {"genre_ids": list("wxyz")},
        "untargeted": None,
    }
    ad_sets = [
        make_log_row(id=ad_set_id, targets=targets)
        for ad_set_id, targets in audiences.items()
    ]
    input_dir = write_tables(tmp_path, ad_set_records=ad_sets)
    assert collect_tuples(targeting.similar_audience_search(spark, input_dir), "*") == [
        ("", "at_threshold", 8, 0.8),
        ("", "equal", 8, 1.0),
        ("at_threshold", "equal", 8, 0.8),
    ]


def test_similar_pairs_have_high_recall_at_threshold(spark):
    start = F.expr("id DIV 2 * 100 + id % 2")
    sets_df = spark.range(4000).select(
        "id", F.sequence(start, start + 8).alias("members")
    )
    assert (
        1990 <= similarity.find_similar_pairs(sets_df, Fraction(4, 5)).count() <= 2000
    )


def test_large_groups_split_into_blocks_yield_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_BLOCK_SIZE", 4)
    members = F.array_append(
        F.sequence(F.lit(1), F.lit(99)), (100 + F.greatest("id", F.lit(20))).cast("int")
    )
    pairs_df = similarity.find_similar_pairs(
        spark.range(40).select("id", members.alias("members")), Fraction(4, 5)
    )
    assert collect_tuples(pairs_df, "left_id", "right_id") == list(
        combinations(range(40), 2)
    )
