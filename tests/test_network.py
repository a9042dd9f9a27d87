"""Graph jobs against plain-Python versions on the same edges."""

from collections import defaultdict, deque

import numpy as np
import pytest

from flightlake.plans import network
from flightlake.sources.tables import read_table


@pytest.fixture(scope="module")
def flights(spark, data_dir):
    return read_table(spark, f"{data_dir}/sf0.001", "flights")


@pytest.fixture(scope="module")
def edges(flights):
    return [(r.src, r.dst, r.weight) for r in network.route_edges(flights).collect()]


def test_pagerank_matches_power_iteration(spark, flights, edges):
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    ix = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(float)
    for s, _, w in edges:
        out[s] += w
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[ix[d], ix[s]] += w / out[s]
    dangling = np.array([out[x] == 0 for x in nodes])
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = (1 - 0.85) / n + 0.85 * (m @ r + r[dangling].sum() / n)
        if np.abs(new - r).sum() < 1e-13:
            r = new
            break
        r = new
    got = {row.airport_iata: row.pagerank for row in network.pagerank(flights).collect()}
    assert set(got) == set(nodes)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    assert max(abs(got[x] - r[ix[x]]) for x in nodes) < 1e-9


def test_components_match_union_find(flights, edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d, _ in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    want = {x: min(g) for g in groups.values() for x in g}
    got = {r.airport_iata: r.component for r in network.connected_components(flights).collect()}
    assert got == want


def test_hops_match_breadth_first_search(flights, edges):
    hub = network.busiest_origin(flights)
    adj = defaultdict(set)
    for s, d, _ in edges:
        adj[s].add(d)
    want, queue = {hub: 0}, deque([hub])
    while queue:
        x = queue.popleft()
        for y in adj[x]:
            if y not in want:
                want[y] = want[x] + 1
                queue.append(y)
    got = {r.airport_iata: r.hops for r in network.hop_distance(flights, hub).collect()}
    assert got == want


def test_small_graph_with_dangling_node(spark):
    # Made-up route rows: A->B twice, B->C, C has no out-edge.
    from flightlake import schemas
    import datetime as dt
    names = schemas.FLIGHTS.fieldNames()
    t0 = dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc)

    def row(fid, o, d):
        v = dict.fromkeys(names)
        v.update(flight_id=fid, origin_airport_iata=o, destination_airport_iata=d, airline_icao="X", snapshot_ts=t0)
        return tuple(v[n] for n in names)

    df = spark.createDataFrame([row("1", "A", "B"), row("2", "A", "B"), row("3", "B", "C"), row("4", "D", "D")],
                               schemas.FLIGHTS)
    ranks = {r.airport_iata: r.pagerank for r in network.pagerank(df).collect()}
    assert set(ranks) == {"A", "B", "C"} and sum(ranks.values()) == pytest.approx(1.0)
    assert ranks["C"] > ranks["B"] > ranks["A"]
    comps = {r.airport_iata: r.component for r in network.connected_components(df).collect()}
    assert comps == {"A": "A", "B": "A", "C": "A"}
    hops = {r.airport_iata: r.hops for r in network.hop_distance(df, "A").collect()}
    assert hops == {"A": 0, "B": 1, "C": 2}
