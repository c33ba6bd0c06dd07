"""Trip-graph reports against plain-Python graph algorithms over the same edges."""

from collections import defaultdict, deque

import pytest

from fareline.operators import graph
from fareline.plans import jobs
from tests.compare import duckdb_rows

YEAR = "tpep_pickup_datetime >= TIMESTAMP '2022-01-01' AND tpep_pickup_datetime < TIMESTAMP '2023-01-01'"


def _graph(tables):
    pairs = duckdb_rows(
        tables, f"SELECT PULocationID, DOLocationID, count(*) FROM trips WHERE {YEAR} GROUP BY 1, 2"
    )
    nodes = {x for a, b, _ in pairs for x in (a, b) if x is not None}
    edges = {(a, b): w for a, b, w in pairs if a is not None and b is not None}
    return nodes, edges


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    tables = f"{data_root}/{request.param}"
    return tables, _graph(tables)


def test_connected_groups(spark, case):
    tables, (nodes, edges) = case
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in nodes:
        groups[find(v)].append(v)
    expected = {v: min(members) for members in groups.values() for v in members}
    got = {r.LocationID: r.Group_ID for r in jobs.zone_connected_groups(spark, tables).collect()}
    assert got == expected


def test_reachability_hops(spark, case):
    tables, (nodes, edges) = case
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    source = 186
    expected = {}
    if source in nodes:
        expected[source] = 0
        queue = deque([source])
        while queue:
            v = queue.popleft()
            for w in out[v]:
                if w not in expected:
                    expected[w] = expected[v] + 1
                    queue.append(w)
    got = {r.LocationID: r.Hops for r in jobs.zone_reachability_hops(spark, tables).collect()}
    assert got == expected


def test_pagerank_fixed_point(spark, case):
    tables, (nodes, edges) = case
    nodes = sorted(nodes)
    n = len(nodes)
    out_w = defaultdict(float)
    for (a, _), w in edges.items():
        out_w[a] += w
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(1000):
        dangling = sum(rank[v] for v in nodes if out_w[v] == 0)
        new = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for (a, b), w in edges.items():
            new[b] += 0.85 * rank[a] * w / out_w[a]
        rank = new
    got = {r.LocationID: r.Rank for r in jobs.zone_flow_pagerank(spark, tables).collect()}
    assert set(got) == set(rank)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - rank[v]) <= 1e-6 * rank[v], v


def _merged(nodes, edges):
    """Communities by merging, round by round, all pairs of groups that are each other's best partner."""
    links = defaultdict(int)
    for (a, b), w in edges.items():
        links[a, b] += w
        links[b, a] += w
    total, group = sum(links.values()), {v: v for v in nodes}
    while True:
        size = defaultdict(int)
        for (a, _), w in links.items():
            size[a] += w
        best = {}
        for (a, b), w in links.items():
            gain = w - size[a] * size[b] / total
            if a != b and gain > 0:
                best[a] = min(best.get(a, (0,)), (-gain, min(a, b), max(a, b), b))
        into = {a: b[3] for a, b in best.items() if b[3] < a and best[b[3]][3] == a}
        if not into:
            return group
        group = {v: into.get(g, g) for v, g in group.items()}
        old, links = links, defaultdict(int)
        for (a, b), w in old.items():
            links[into.get(a, a), into.get(b, b)] += w


def test_communities(spark, case):
    tables, (nodes, edges) = case
    got = {r.LocationID: r.Community for r in jobs.zone_communities(spark, tables).collect()}
    assert got == _merged(nodes, edges)
    assert 1 < len(set(got.values())) < len(nodes)


def test_two_groups_joined_by_few_trips_are_told_apart(spark):
    inside = [(a, b, 10) for g in (range(1, 7), range(11, 17)) for a in g for b in g if a < b]
    edges = spark.createDataFrame([*inside, (3, 14, 1), (15, 2, 2)], "src long, dst long, weight long")
    vertices = spark.createDataFrame([(i,) for i in [*range(1, 7), *range(11, 17), 99]], "id long")
    got = {r.id: r.community for r in graph.communities(vertices, edges).collect()}
    assert got == {i: 1 for i in range(1, 7)} | {i: 11 for i in range(11, 17)} | {99: 99}
    assert graph.communities(vertices.limit(0), edges.limit(0)).collect() == []


def test_ranks_that_do_not_settle_are_an_error(spark):
    vertices = spark.createDataFrame([(1,), (2,)], "id long")
    edges = spark.createDataFrame([(1, 2, 1.0)], "src long, dst long, weight double")
    with pytest.raises(RuntimeError, match="still change"):
        graph.pagerank(vertices, edges, tolerance=0.0, max_iterations=20)
