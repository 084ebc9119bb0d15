"""Graph operators on a five-node graph, plus brute-force checks of the iterative and grid joins."""

import math
import random

import pytest

from pyspark.sql import functions as F

from signalframe.operators import geo, graph
from signalframe.sources import schemas


def _graph(spark):
    comps = spark.createDataFrame(
        [(n, "Actor" if n == "a" else "compute", n.upper(), None, "r", [], None) for n in "abcde"], schemas.COMPONENTS
    )
    links = spark.createDataFrame(
        [(1, "a", "b", "read"), (2, "b", "c", "both"), (3, "c", "d", " WRITE"), (4, "a", "b", "Read"), (5, "x", "a", None)],
        schemas.LINKS,
    )
    return comps, links


def test_neighbors_and_unconnected(spark):
    comps, links = _graph(spark)
    nb = graph.neighbors(links, comps).where("node_id = 'b'").orderBy("neighbor_id").collect()
    assert [(r.neighbor_id, r.out_edges, r.in_edges) for r in nb] == [("a", 0, 2), ("c", 1, 0)]
    assert sorted(r.node_id for r in graph.unconnected_nodes(links, comps, "b").collect()) == ["d", "e"]


def test_path_nodes_with_extra(spark):
    _, links = _graph(spark)
    assert sorted(r.node_id for r in graph.path_nodes(links, "read", ["e"]).collect()) == ["a", "b", "c", "e"]
    labels = {r.edge_id: r.label for r in graph.edges_on_path(links, "write").collect()}
    assert labels == {2: "both", 3: "write"}


def test_trace_directions(spark):
    _, links = _graph(spark)
    traces = spark.createDataFrame(
        [(1, 0, "a", None), (1, 1, "b", None), (1, 3, "a", None), (1, 4, "e", None), (1, 4, "e", None), (1, 5, None, None)],
        "trace_id bigint, step int, node_id string, ts timestamp",
    )
    hops = graph.match_hops(graph.trace_hops(traces), links).orderBy("step").collect()
    assert [(h.direction, h.edge_id) for h in hops] == [("forward", 1), ("reverse", 1), ("none", None)]


def test_reachability_matches_python_bfs(spark):
    rnd = random.Random(3)
    nodes = [f"n{i:02d}" for i in range(30)]
    edges = [(i, rnd.choice(nodes), rnd.choice(nodes), rnd.choice(["read", "write"])) for i in range(60)]
    links = spark.createDataFrame(edges, schemas.LINKS)
    comps = spark.createDataFrame([(n, "misc", n, None, "r", [], []) for n in nodes], schemas.COMPONENTS)
    adj = {}
    for _, s, d, _p in edges:
        adj.setdefault(s, set()).add(d)
    want = {}
    for src in nodes:
        dist, frontier = {src: 0}, [src]
        while frontier:
            nxt = []
            for u in frontier:
                for v in adj.get(u, ()):
                    if v not in dist:
                        dist[v] = dist[u] + 1
                        nxt.append(v)
            frontier = nxt
        reach = {k: v for k, v in dist.items() if k != src}
        want[src] = (len(reach), max(reach.values(), default=0))
    got = {r.node_id: (r.downstream, r.max_depth) for r in graph.downstream_impact(links, comps).collect()}
    assert got == want
    und = {}
    for _, s, d, _p in edges:
        und.setdefault(s, set()).add(d)
        und.setdefault(d, set()).add(s)
    comp = {}
    for n in nodes:
        if n in comp:
            continue
        stack, members = [n], set()
        while stack:
            u = stack.pop()
            if u in members:
                continue
            members.add(u)
            stack.extend(und.get(u, ()))
        for m in members:
            comp[m] = (min(members), len(members))
    got_c = {r.node_id: (r.component, r.size) for r in graph.graph_components(links, comps).collect()}
    assert got_c == comp


def _brute_pairs(points, radius):
    out = {}
    for i, (a, la, oa) in enumerate(points):
        for b, lb, ob in points[i + 1:]:
            p1, p2 = math.radians(la), math.radians(lb)
            h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(ob - oa) / 2) ** 2
            d = 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))
            if d < radius:
                out[(min(a, b), max(a, b))] = d
    return out


def test_nearby_stations_equals_all_pairs(spark):
    rnd = random.Random(7)
    pts = [(i, rnd.uniform(-89.9, 89.9), rnd.uniform(-180, 180)) for i in range(150)]
    pts += [(1000 + i, 89.5 + rnd.random() * 0.4, rnd.uniform(-180, 180)) for i in range(20)]
    pts += [(2000 + i, 10.0 + rnd.random(), 179.5 + rnd.random()) for i in range(20)]
    rows = [(i, f"s{i}", "UTC", la, lo if lo <= 180 else lo - 360, None, 3, "1") for i, la, lo in pts]
    pts = [(i, la, lo if lo <= 180 else lo - 360) for i, la, lo in pts]
    stations = spark.createDataFrame(rows, schemas.STATIONS)
    got = {(r.station_a, r.station_b): r.distance_km for r in geo.nearby_stations(stations, 800.0).collect()}
    want = _brute_pairs(pts, 800.0)
    assert set(got) == set(want)
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)


def test_no_cartesian_product_in_graph_plans(spark):
    comps, links = _graph(spark)
    plan = graph.neighbors(links, comps)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    _ = F


def _python_downstream(nodes, edges):
    adj = {}
    for _, s, d, _p in edges:
        adj.setdefault(s, set()).add(d)
    out = {}
    for src in nodes:
        dist, frontier = {src: 0}, [src]
        while frontier:
            nxt = []
            for u in frontier:
                for v in adj.get(u, ()):
                    if v not in dist:
                        dist[v] = dist[u] + 1
                        nxt.append(v)
            frontier = nxt
        reach = {k: v for k, v in dist.items() if k != src}
        out[src] = (len(reach), max(reach.values(), default=0))
    return out


@pytest.mark.parametrize("seed", [1, 2, 11])
def test_downstream_with_a_hub_matches_python_bfs(spark, seed):
    rnd = random.Random(seed)
    deps = [[f"d{j}.{r}" for r in ("client", "lb", "svc", "db")] for j in range(12)]
    nodes = [n for d in deps for n in d] + ["hub"]
    edges, eid = [], 0
    for d in deps:
        chain = [(d[0], "hub"), ("hub", d[1]), (d[1], d[2]), (d[2], d[3])]
        if rnd.random() < 0.5:
            chain.append((d[3], "hub"))
        if rnd.random() < 0.3:
            chain.append((d[2], rnd.choice(nodes)))
        for s, t in chain:
            eid += 1
            edges.append((eid, s, t, "read"))
    links = spark.createDataFrame(edges, schemas.LINKS)
    comps = spark.createDataFrame([(n, "misc", n, None, "r", [], []) for n in nodes], schemas.COMPONENTS)
    got = {r.node_id: (r.downstream, r.max_depth) for r in graph.downstream_impact(links, comps).collect()}
    assert got == _python_downstream(nodes, edges)


def test_components_on_a_long_chain(spark):
    nodes = [f"c{i:03d}" for i in range(200)]
    edges = [(i, nodes[i + 1], nodes[i], "read") for i in range(199)][::-1]
    links = spark.createDataFrame(edges, schemas.LINKS)
    comps = spark.createDataFrame([(n, "misc", n, None, "r", [], []) for n in nodes[:5]], schemas.COMPONENTS)
    got = {(r.component, r.size) for r in graph.graph_components(links, comps).collect()}
    assert got == {("c000", 200)}
