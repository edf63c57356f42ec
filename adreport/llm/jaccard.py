"""Cluster near-duplicate documents with an exact Jaccard self-join on word shingles.

PartEnum signatures guarantee that any two similar sets share a bucket. Buckets are processed without
enumerating all pairs, because only edges between different components can change the result:

1. Compare each set with the bucket leader it co-occurs with most often. This resolves near-duplicate
   clusters of any size in linear time.
2. In buckets that still span several components, bound each set's overlaps by the number of shingles it
   shares with any other component. This prunes texts that only have a passage in common.
3. Pool the remaining buckets by their largest component. Compare the sets outside that component with one
   slice of the pool; most pools have only one slice.
4. Compare only the sets that are still unmerged with the other slices, in tiles of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adreport.folders import materialize
from adreport.llm.frames import broadcast_if_small, deduplicate_by_id, select_doc_text
from adreport.llm.kernels.shingles import (
    PartEnum,
    link_groups,
    profile_rows,
    set_rows,
    signature_rows,
)
from adreport.operators.graphs import connected_components
from adreport.operators.keys import join_on

# Approximate maximum number of sets and shingles per slice.
_SLICE_SETS = 4096
_SLICE_SHINGLES = 2_000_000


def shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each ``doc_id``, its ``shingles`` (64-bit hashes in pseudorandom order) and ``fingerprint``."""
    schema = "doc_id long, fingerprint binary, shingles array<long>"
    return texts.mapInArrow(partial(set_rows, width=width), schema)


def _build_doc_profiles(texts: DataFrame, width: int, scheme: PartEnum) -> DataFrame:
    """Return one row per document with its ``node``: the smallest ``doc_id`` with an identical shingle set."""
    schema = "doc_id long, fingerprint binary, n_shingles long, min_shared long"
    profiles = texts.mapInArrow(
        partial(profile_rows, width=width, scheme=scheme), schema
    )
    largest = F.max(F.struct("n_shingles", "fingerprint", "min_shared")).alias(
        "largest"
    )
    profiles = materialize(
        profiles.groupBy("doc_id").agg(largest).select("doc_id", "largest.*")
    )
    canonical_ids = (
        profiles.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )
    return materialize(join_on(profiles, canonical_ids, ["fingerprint"], "left"))


def _build_signature_buckets(
    texts: DataFrame, nodes: DataFrame, width: int, scheme: PartEnum
) -> DataFrame:
    """Return ``bucket``, ``node`` and ``leader`` (the bucket's smallest node) for shared signatures."""
    signatures = texts.mapInArrow(
        partial(signature_rows, width=width, scheme=scheme),
        "route long, node long, known long",
    )
    shared_signatures = materialize(
        signatures.withColumn("count", F.count("*").over(Window.partitionBy("route")))
        .filter("count > 1 OR known IS NOT NULL")
        .select(F.coalesce("known", "route").alias("bucket"), "node")
        .join(nodes, "node", "left_semi")
    )
    leaders = shared_signatures.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    return materialize(
        join_on(
            shared_signatures, leaders.filter("leader < last").drop("last"), ["bucket"]
        )
    )


def _find_candidates(buckets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return nodes that share enough signatures for a possible match, each with its most frequent leader."""
    leader_counts = buckets.groupBy("node", "leader").count()
    priority = F.when(
        F.col("leader") != F.col("node"), F.struct("count", F.bitwise_not("leader"))
    )
    totals = leader_counts.groupBy("node").agg(
        F.sum("count").alias("n_shared"), F.max_by("leader", priority).alias("other")
    )
    candidates = totals.join(nodes, "node").filter("n_shared >= min_shared")
    return materialize(candidates.select("node", "fingerprint", "other"))


@dataclass(frozen=True)
class _SimilarityMatcher:
    """Finds similar pairs in ``sets``. A member row holds a set's ``node``, ``bucket`` and ``component``."""

    sets: DataFrame
    percent: int

    def suffices(self, overlap: Column, total_size: Column) -> Column:
        return (
            overlap.cast("long") * (100 + self.percent)
            >= total_size.cast("long") * self.percent
        )

    def pair_links(self, pairs: DataFrame) -> DataFrame:
        """Return the (``node``, ``other``) pairs that meet the Jaccard threshold."""
        other_sets = self.sets.toDF("other", "other_shingles")
        overlap = F.size(F.array_intersect("shingles", "other_shingles"))
        is_match = self.suffices(overlap, F.size("shingles") + F.size("other_shingles"))
        return (
            pairs.join(self.sets, "node")
            .join(other_sets, "other")
            .filter(is_match)
            .select("node", "other")
        )

    def with_bounds(self, members: DataFrame) -> DataFrame:
        """Add each member's set ``size`` and ``common``, its count of shingles shared with other components."""
        shingles = self.sets.join(
            members.select("node", "component").distinct(), "node"
        ).select(
            "node",
            "component",
            F.size("shingles").alias("size"),
            F.explode("shingles").alias("shingle"),
        )
        common = join_on(
            shingles, _filter_multi_component_keys(shingles, "shingle"), ["shingle"]
        )
        return members.join(
            common.groupBy("node", "size").agg(F.count("*").alias("common")), "node"
        )

    def hopeful(self, members: DataFrame) -> DataFrame:
        """Prune members whose overlap bounds rule out a match in their bucket.

        A match requires ``common * (100 + percent) >= (size + other size) * percent`` for both sets. Adding
        the two inequalities shows that their ``slack`` values must sum to at least zero.
        """
        slack = (
            F.col("common") * (100 + self.percent)
            - F.col("size").cast("long") * 2 * self.percent
        )
        members = members.withColumn("slack", slack)
        bucket_bounds = _filter_multi_component_keys(
            members,
            "bucket",
            F.min("size").alias("least"),
            F.max("slack").alias("most"),
        )
        can_match = self.suffices(F.col("common"), F.col("size") + F.col("least"))
        candidates = (
            join_on(members, bucket_bounds, ["bucket"])
            .filter(can_match)
            .filter("slack + most >= 0")
        )
        return materialize(candidates.drop("least", "most"))

    def tile_links(self, pools: DataFrame, all_slices: bool) -> DataFrame:
        """Find edges between components.

        Sets outside each pool's own component are compared with its first slice, or with all its slices.
        """
        sets = pools.join(self.sets, "node")
        row, column = (
            F.pmod(F.xxhash64("node"), F.col(count_col))
            for count_col in ("n_rows", "n_columns")
        )
        column = F.when(F.col("node") == F.col("best"), 0).otherwise(column)
        slice_ids = F.sequence(F.lit(0), (F.col("n_columns") - 1) * int(all_slices))
        probes = sets.filter("component != pool").withColumns(
            {"row": row, "column": F.explode(slice_ids)}
        )
        targets = sets.withColumn("column", column).filter(
            F.lit(all_slices) | (F.col("column") == 0)
        )
        targets = targets.withColumn("row", F.expr("explode(sequence(0, n_rows - 1))"))
        tile_keys = ["pool", "row", "column"]
        percent = self.percent

        def compare(left: pa.Table, right: pa.Table) -> pa.Table:
            return link_groups(left, right, percent)

        # Re-alias each side's columns, since Spark cannot disambiguate columns with shared lineage.
        columns = [
            f"{name} AS {name}" for name in (*tile_keys, "component", "shingles")
        ]
        probes, targets = (
            side.selectExpr(*columns).groupBy(*tile_keys) for side in (probes, targets)
        )
        return probes.cogroup(targets).applyInArrow(compare, "node long, other long")


def _build_candidate_pools(members: DataFrame) -> DataFrame:
    """Return one row per node and ``pool`` (a bucket's largest component), with the pool's tile layout.

    Two sets share many buckets but few pools, so pooling avoids redundant comparisons.
    """
    sizes = members.groupBy("bucket", "component").count()
    largest = F.max_by("component", F.struct("count", "component")).alias("pool")
    pooled = (
        join_on(
            members, _filter_multi_component_keys(sizes, "bucket", largest), ["bucket"]
        )
        .drop("bucket")
        .distinct()
    )
    slice_fraction = F.greatest(F.col("size") / _SLICE_SHINGLES, F.lit(1 / _SLICE_SETS))
    tile_layouts = pooled.groupBy("pool").agg(
        F.ceil(
            F.sum(F.when(F.col("component") != F.col("pool"), slice_fraction))
        ).alias("n_rows"),
        F.ceil(F.sum(slice_fraction)).alias("n_columns"),
        F.max_by("node", F.struct("slack", "node")).alias("best"),
    )
    return materialize(join_on(pooled, tile_layouts, ["pool"]))


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges``, which holds pairs of component ids."""
    edges = materialize(edges)
    if edges.isEmpty():
        return components
    merged = components.join(
        connected_components(edges).toDF("component", "united"), "component", "left"
    )
    return materialize(
        merged.select("node", F.coalesce("united", "component").alias("component"))
    )


def _filter_multi_component_keys(
    rows: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    is_multi_component = (F.min("component") < F.max("component")).alias("mixed")
    return (
        rows.groupBy(key)
        .agg(is_multi_component, *aggregates)
        .filter("mixed")
        .drop("mixed")
    )


def _cluster_candidates(
    matcher: _SimilarityMatcher, buckets: DataFrame, candidates: DataFrame
) -> DataFrame:
    components = candidates.selectExpr("node", "node AS component")
    components = _merge_components(
        components, matcher.pair_links(candidates.select("node", "other"))
    )

    members = buckets.drop("leader").join(components, "node")
    members = materialize(
        join_on(members, _filter_multi_component_keys(members, "bucket"), ["bucket"])
    )
    if members.isEmpty():
        return components
    members = materialize(matcher.with_bounds(members))
    for all_slices in (False, True):
        members = matcher.hopeful(members)
        pools = _build_candidate_pools(members)
        components = _merge_components(
            components, matcher.tile_links(pools, all_slices)
        )
        pending_nodes = pools.filter("n_columns > 1").select("node")
        if pending_nodes.isEmpty():
            break
        members = members.drop("component").join(
            components.join(pending_nodes, "node", "left_semi"), "node"
        )
    return components


def similar_groups(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the connected component.

    Shingles are a document's distinct n-grams of ``width`` words, with A-Z lowercased; a shorter text is one
    shingle. Two documents are connected if their Jaccard similarity is at least ``percent`` percent.
    There are no false negatives or false positives, barring a 64-bit hash collision within a pair.

    A null or blank text has no shingles and forms a singleton. Long texts are not truncated. The output has
    one row per id: duplicate rows count once, an id with several texts keeps its largest shingle set, and
    rows with a null id are dropped. Empty input produces no rows.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent between 1 and 100")
    scheme = PartEnum(percent)
    texts = select_doc_text(docs, id_col, text_col).filter("doc_id IS NOT NULL")
    profiles = _build_doc_profiles(texts, width, scheme)
    nodes = profiles.filter("doc_id = node").select("node", "fingerprint", "min_shared")
    buckets = _build_signature_buckets(texts, nodes, width, scheme)
    candidates = _find_candidates(buckets, nodes)

    candidate_keys = broadcast_if_small(
        candidates.selectExpr("node AS doc_id", "fingerprint"), row_bytes=48
    )
    sets = shingle_sets(texts.join(candidate_keys, "doc_id", "left_semi"), width)
    sets = sets.join(candidate_keys, ["doc_id", "fingerprint"], "left_semi").selectExpr(
        "doc_id AS node", "shingles"
    )
    components = _cluster_candidates(
        _SimilarityMatcher(materialize(sets.dropDuplicates(["node"])), percent),
        buckets,
        candidates,
    )
    return profiles.join(components, "node", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "node", "doc_id").alias("component_id"),
    )


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ``doc_id`` per component and all rows with a null id."""
    docs = deduplicate_by_id(docs, "doc_id")
    duplicates = (
        similar_groups(docs, width, percent)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    duplicates = broadcast_if_small(materialize(duplicates), row_bytes=16)
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")
