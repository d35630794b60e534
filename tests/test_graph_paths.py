"""Shortest paths against a plain-Python breadth-first search over the same edge list."""

from collections import defaultdict, deque

import pytest

from paths import data_dir
from oracle import duck
from sillage.plans import graph


def _adjacency(folder):
    edges = duck(data_dir(folder), graph.BUILD_PRODUCT_GRAPH_SQL)
    adj = defaultdict(list)
    for r in edges.itertuples():
        s_label, d_label = graph.EDGE_ENDS[r.edge_type]
        a, b = (s_label, int(r.src_id)), (d_label, int(r.dst_id))
        adj[a].append((b, r.edge_type, int(r.edge_id)))
        adj[b].append((a, r.edge_type, int(r.edge_id)))
    return adj


def _bfs(adj, src):
    dist, ways = {src: 0}, {src: 1}
    q = deque([src])
    while q:
        u = q.popleft()
        for v, _, _ in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                ways[v] = 0
                q.append(v)
            if dist[v] == dist[u] + 1:
                ways[v] += ways[u]
    return dist, ways


def _valid_path(adj, row, src, dst):
    nodes = list(zip(row.node_labels, row.node_ids))
    assert nodes[0] == src and nodes[-1] == dst
    assert len(row.edge_ids) == row.hops == len(nodes) - 1
    for i, (etype, eid) in enumerate(zip(row.edge_types, row.edge_ids)):
        assert (nodes[i + 1], etype, eid) in adj[nodes[i]]


@pytest.mark.parametrize("folder", ["odd"])
def test_shortest_path_is_shortest_and_valid(spark, folder):
    adj = _adjacency(folder)
    frags = sorted(i for (label, i) in adj if label == "Fragrance" and any(
        e[1] == "PURCHASED" for e in adj[(label, i)]))
    src, dst = ("Fragrance", frags[0]), ("Fragrance", frags[-1])
    dist, _ = _bfs(adj, src)
    rows = graph.shortest_path(spark, data_dir(folder), src, dst).collect()
    if dst not in dist:
        assert rows == []
        return
    assert len(rows) == 1 and rows[0].hops == dist[dst]
    _valid_path(adj, rows[0], src, dst)


@pytest.mark.parametrize("folder", ["odd"])
def test_all_shortest_paths_counts_parallel_edges(spark, folder):
    adj = _adjacency(folder)
    users = sorted(i for (label, i) in adj if label == "User" and any(e[1] == "PURCHASED" for e in adj[(label, i)]))
    src, dst = ("User", users[0]), ("User", users[-1])
    dist, ways = _bfs(adj, src)
    rows = graph.all_shortest_paths(spark, data_dir(folder), src, dst).collect()
    if dst not in dist:
        assert rows == []
        return
    assert len(rows) == ways[dst]
    assert len({tuple(r.edge_ids) + tuple(r.edge_types) for r in rows}) == len(rows)
    for r in rows:
        assert r.hops == dist[dst]
        _valid_path(adj, r, src, dst)


def test_unreachable_gives_no_row(spark):
    rows = graph.shortest_path(spark, data_dir("odd"), ("Brand", -1), ("Fragrance", -2), max_hops=3).collect()
    assert rows == []


def test_search_from_both_ends_stays_out_of_a_hub(spark):
    # made-up graph: a chain from node 1 to node 6, whose first node also belongs to a hub with 500 others
    pairs = [(i, i + 1) for i in range(1, 6)] + [(1, 100)] + [(100, i) for i in range(101, 601)]
    rows = [("N", a, "N", b, "E", k) for k, ends in enumerate(pairs) for a, b in (ends, ends[::-1])]
    adj = spark.createDataFrame(rows, "from_label string, from_id bigint, to_label string, to_id bigint, edge_type string, edge_id bigint")
    near, far = graph.search_levels(adj, ("N", 1), ("N", 6))
    assert len(near) + len(far) - 2 == 5
    assert sum(level.count() for level in near + far) < 20
    assert graph.search_levels(adj, ("N", 1), ("N", 6), max_hops=4) is None
    assert graph.search_levels(adj, ("N", 1), ("N", 7)) is None
    same, _ = graph.search_levels(adj, ("N", 3), ("N", 3))
    assert len(same) == 1
