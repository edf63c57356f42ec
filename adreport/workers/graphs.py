"""In-memory graph algorithms for subgraphs of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

Node = str | int


def walk_tokens(
    sent: list[str | None], issued: list[str | None]
) -> list[tuple[int | None, bool]]:
    """Return (BFS depth, is_back_edge) for each page in a chain, given its request token and next token."""
    adjacency: dict[str | None, list[str]] = {token: [] for token in sent}
    for token, next_token in zip(sent, issued):
        if next_token is not None and next_token in adjacency:
            adjacency[token].append(next_token)

    depths: dict[str | None, int] = {None: 0}
    queue: list[str | None] = [None]
    for token in queue:
        for next_token in adjacency.get(token, ()):
            if next_token not in depths:
                depths[next_token] = depths[token] + 1
                queue.append(next_token)

    def is_back_edge(token: str | None, next_token: str | None) -> bool:
        both_reachable = (
            token in depths and next_token is not None and next_token in depths
        )
        return both_reachable and depths[next_token] <= depths[token]

    return [
        (depths.get(token), is_back_edge(token, successor))
        for token, successor in zip(sent, issued)
    ]


def merge_nearby(
    batches: Iterable[pa.RecordBatch], node_type: pa.DataType, max_nodes: int
) -> Iterator[pa.RecordBatch]:
    """Replace the input edges with edges from each node to the smallest node in its connected component.

    Uses a union-find that is flushed and reset whenever it reaches ``max_nodes`` entries.
    """
    parents: dict[Node, Node] = {}

    def find_root(node: Node) -> Node:
        current = node
        while current in parents:
            current = parents[current]
        while node != current:
            parents[node], node = current, parents[node]
        return current

    def flush() -> pa.RecordBatch:
        nodes = list(parents)
        columns = [
            pa.array(column, node_type)
            for column in (nodes, list(map(find_root, nodes)))
        ]
        parents.clear()
        return pa.record_batch(columns, names=["node", "neighbor"])

    for batch in batches:
        for edge in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            min_root, max_root = sorted(map(find_root, edge))
            if min_root != max_root:
                parents[max_root] = min_root
            if len(parents) >= max_nodes:
                yield flush()
    yield flush()
