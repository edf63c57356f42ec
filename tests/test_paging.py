from urllib.parse import urlencode

import pytest

from adreport.plans import paging
from adreport.streams import CHAIN_KEY, ENTITY_STREAMS, REPORT_STREAMS
from tests.support import brute_force
from tests.support.tables import (
    assert_same_rows,
    page,
    query,
    collect_tuples,
    write_tables,
)


def load_page_chains(data_dir):
    """Yield (key columns, all pages, usable pages) for each pagination chain."""
    for key, pages in brute_force.group_by(
        brute_force.pages(data_dir), lambda p: p.chain
    ).items():
        yield dict(zip(CHAIN_KEY, key)), pages, [p for p in pages if p.is_usable]


def test_broken_chains(spark, data_dir):
    expected = []
    for chain, pages, usable in load_page_chains(data_dir):
        requested = {p.request_token for p in usable}
        issued = {p.next_token for p in usable} | {None}
        if requested != issued:
            counts = {
                "page_count": len(pages),
                "usable_pages": len(usable),
                "has_first": None in requested,
            }
            unmatched = {
                "dangling_tokens": len(issued - requested - {None}),
                "unissued_tokens": len(requested - issued),
            }
            expected.append(chain | counts | unmatched)
    assert_same_rows(paging.broken_page_chains(spark, data_dir), expected)


def test_continuation_requests(spark, data_dir):
    expected = [
        {
            **chain,
            "token": token,
            "after_page_id": max(p.order for p in usable if p.next_token == token)[1],
            "parameter": urlencode(
                {"continuation_token" if usable[0].stream.parent else "offset": token}
            ),
            "failed_attempts": sum(p.request_token == token for p in pages),
        }
        for chain, pages, usable in load_page_chains(data_dir)
        for token in {p.next_token for p in usable}
        - {None, *(p.request_token for p in usable)}
    ]
    assert_same_rows(paging.continuation_requests(spark, data_dir), expected)


def test_missing_requests(spark, data_dir):
    pages = [p for p in brute_force.pages(data_dir) if p.request_token is None]
    required_chains = {
        (row["run_id"], stream.name, row["account_id"], None)
        for row in query(
            data_dir, "FROM run_accounts SEMI JOIN landed_pages USING (run_id)"
        )
        for stream in ENTITY_STREAMS
    } | {
        (record.page.run_id, report.name, record.page.account_id, record.fields["id"])
        for report in REPORT_STREAMS
        for record in brute_force.records(data_dir, report.parent)
        if record.fields["id"]
    }
    first_pages = brute_force.group_by(pages, lambda p: p.chain)
    expected = [
        dict(
            zip(CHAIN_KEY, chain),
            reason="unusable" if first_pages[chain] else "not_landed",
        )
        for chain in required_chains
        if not any(p.is_usable for p in first_pages[chain])
    ]
    assert_same_rows(paging.missing_requests(spark, data_dir), expected)


def expected_walk(data_dir):
    rows = []
    for _, _, usable in load_page_chains(data_dir):
        adjacency = {
            p.page_id: [
                other.page_id for other in usable if other.request_token == p.next_token
            ]
            for p in usable
            if p.next_token
        }
        depths, frontier = {}, {p.page_id for p in usable if p.request_token is None}
        for depth in range(len(usable)):
            depths |= dict.fromkeys(frontier, depth)
            frontier = {
                target for source in frontier for target in adjacency.get(source, ())
            } - depths.keys()
        for p in usable:
            depth = depths.get(p.page_id)
            successors = adjacency.get(p.page_id, ())
            points_back = depth is not None and any(
                depths[target] <= depth for target in successors
            )
            rows.append(
                dict(
                    p.columns("page_id", "run_id", "stream_name"),
                    depth=depth,
                    points_back=points_back,
                )
            )
    return rows


def test_page_chain_walk_matches_brute_force(spark, data_dir):
    assert_same_rows(paging.page_chain_walk(spark, data_dir), expected_walk(data_dir))


@pytest.mark.usefixtures("tiny_groups")
def test_page_chain_walk_is_unchanged_when_chains_span_partitions(spark, odd_dir):
    assert_same_rows(paging.page_chain_walk(spark, odd_dir), expected_walk(odd_dir))


@pytest.mark.usefixtures("tiny_groups")
def test_page_chain_walk_handles_long_chain_with_branch_and_cycle_across_partitions(
    spark, tmp_path
):
    edges = [
        (None, 1),
        *((n, n + 1) for n in range(1, 300)),
        (20, 90),
        (300, 250),
        (400, 401),
        (401, 400),
    ]
    pages = [
        page("ads", {"ads": [], "next_page": dst}, request_token=src and str(src))
        for src, dst in edges
    ]
    input_dir = write_tables(tmp_path, landed_pages=pages)
    expected = expected_walk(input_dir)
    assert max(row["depth"] or 0 for row in expected) == 231
    assert_same_rows(paging.page_chain_walk(spark, input_dir), expected)


def test_pagination_token_field_is_configurable(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, landed_pages=[page("ads", {"ads": [], "cursor": "a b"})]
    )
    assert paging.continuation_requests(spark, input_dir).isEmpty()
    requests_df = paging.continuation_requests(spark, input_dir, token_member="cursor")
    assert collect_tuples(requests_df, "parameter") == [("offset=a+b",)]
