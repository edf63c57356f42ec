"""Page chains: the responses to one paginated request, linked by pagination tokens."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adreport.folders import materialize
from adreport.operators.graphs import shortest_depths
from adreport.operators.keys import join_on, union_all
from adreport.operators.ordering import large_groups
from adreport.operators.pages import NEXT_PAGE_FIELD, add_page_metadata
from adreport.streams import CHAIN_KEY, STREAMS, Stream
from adreport.workers.graphs import walk_tokens


def page_links(
    pages: DataFrame,
    *extra_cols: str,
    token_member: str = NEXT_PAGE_FIELD,
    streams: Sequence[Stream] = STREAMS,
) -> DataFrame:
    """Return deduplicated pages with their chain key, tokens and ``is_usable``, without shuffling bodies."""
    link_cols = (
        "page_id",
        "fetched_at",
        "request_token",
        "next_token",
        "problem IS NULL AS is_usable",
    )
    return (
        add_page_metadata(pages, token_member, streams)
        .selectExpr(*CHAIN_KEY, *link_cols, *extra_cols)
        .distinct()
    )


def token_usage(links: DataFrame) -> DataFrame:
    """Return one row per ``token`` sent or issued in a chain. The first request's token is null.

    ``sent_by`` counts the pages requested with the token, and ``answered_by`` the usable ones among them.
    ``issued_by`` is the latest page that returned it as its next token.
    """
    tokens = links.selectExpr(
        "*", "stack(2, request_token, true, next_token, false) AS (token, sent)"
    )
    latest_issuer = F.max(F.when(~F.col("sent"), F.struct("fetched_at", "page_id")))
    return (
        tokens.filter("sent OR token IS NOT NULL")
        .groupBy(*CHAIN_KEY, "token")
        .agg(
            F.count_if("sent").alias("sent_by"),
            F.count_if(F.col("sent") & F.col("is_usable")).alias("answered_by"),
            latest_issuer.page_id.alias("issued_by"),
        )
    )


# True if, in fetch order, each request token matches the previous page's next token and no token repeats.
_IS_LINEAR_CHAIN = """page.request_token <=> array_prepend(slice(page.next_token, 1, size(page) - 1), NULL)
    AND size(array_distinct(page.request_token)) = size(page)
    AND size(array_distinct(page.next_token)) = size(page)"""


def _walk_chains_local(links: DataFrame) -> DataFrame:
    """Assign depths by position in linear chains. Only chains with gaps, forks or cycles need a search."""
    walk_udf = F.udf(
        walk_tokens, "array<struct<depth: int, points_back: boolean>>", useArrow=True
    )
    page_struct = F.struct("fetched_at", *links.drop("fetched_at", *CHAIN_KEY).columns)
    chains = links.groupBy(*CHAIN_KEY).agg(
        F.sort_array(F.collect_list(page_struct)).alias("page")
    )
    linear_steps = F.expr(
        "transform(page, (each, depth) -> named_struct('depth', depth, 'points_back', false))"
    )
    traversal_steps = walk_udf("page.request_token", "page.next_token")
    return (
        chains.filter(_IS_LINEAR_CHAIN)
        .withColumn("step", linear_steps)
        .union(
            chains.filter(f"NOT ({_IS_LINEAR_CHAIN})").withColumn(
                "step", traversal_steps
            )
        )
        .select(*CHAIN_KEY, F.inline_outer(F.arrays_zip("page", "step")))
        .select(*CHAIN_KEY, "page.*", "step.*")
    )


def _walk_chains_distributed(links: DataFrame) -> DataFrame:
    def build_node_id(token_col: str) -> Column:
        return F.struct(*CHAIN_KEY, F.col(token_col).alias("token"))

    has_next = F.col("next_token").isNotNull()
    pages = links.withColumns(
        {
            "node": build_node_id("request_token"),
            "target": F.when(has_next, build_node_id("next_token")),
        }
    )
    fetched_targets = pages.selectExpr("node AS target").distinct()
    edges = (
        pages.select("node", "target")
        .distinct()
        .join(fetched_targets, "target", "semi")
    )
    depths = shortest_depths(
        edges, pages.filter("request_token IS NULL").select("node").distinct()
    )
    target_depths = depths.selectExpr("node AS target", "depth AS next_depth")
    return join_on(
        join_on(pages, depths, ["node"], "left"), target_depths, ["target"], "left"
    ).selectExpr(
        *links.columns,
        "CAST(depth AS INT)",
        "coalesce(next_depth <= depth, false) AS points_back",
    )


def walk_chains(links: DataFrame) -> DataFrame:
    """Traverse each chain from its first pages by following the next tokens of usable pages.

    Adds ``depth``, the shortest distance to a page or null if it is unreachable, and
    ``points_back``, whether the page links to one at the same or a lower depth.

    Most chains have a single page and need no traversal. The rest are each traversed within one
    task, except for oversized chains, which use distributed joins.
    """
    links = materialize(links)
    is_single_page = F.expr("request_token IS NULL AND next_token IS NULL")
    results = [
        links.filter(is_single_page).withColumns(
            {"depth": F.lit(0), "points_back": F.lit(False)}
        )
    ]
    linked_pages = links.filter(~is_single_page)
    long_chains = large_groups(linked_pages, CHAIN_KEY)
    if not long_chains.isEmpty():
        long_chains = materialize(long_chains)
        results.append(
            _walk_chains_distributed(
                join_on(linked_pages, long_chains, CHAIN_KEY, "semi")
            )
        )
        linked_pages = join_on(linked_pages, long_chains, CHAIN_KEY, "anti")
    return union_all([*results, _walk_chains_local(linked_pages)])
