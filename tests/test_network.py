"""Route-network jobs against brute-force graph algorithms on small graphs.

The airports and legs are made up for the test.
"""

from __future__ import annotations

from collections import deque
from datetime import datetime

import numpy as np

from fleetmart import schemas
from fleetmart.plans import network


def legs(spark, pairs):
    t0, t1 = datetime(2025, 1, 1), datetime(2025, 1, 1, 1)
    rows = [("QA-AAA", t0, t1, f"id{i}", a, b, None, None, c, None) for i, (a, b, c) in enumerate(pairs)]
    return spark.createDataFrame(rows, schemas.FLIGHTS)


PAIRS = [
    ("BCN", "MAD", False), ("MAD", "BCN", False), ("MAD", "LIS", False), ("LIS", "OPO", True),
    ("OPO", "FAO", False), ("bcn", "MAD", False), ("ZRH", "GVA", False), ("GVA", "ZRH", None),
    ("AMS", "AMS", False), ("MAD", "BCN", False), ("FAO", None, False), (None, "CDG", False),
]


def test_components(spark):
    got = {r["airport"]: r["component"] for r in network.route_network_components(legs(spark, PAIRS)).collect()}
    assert got == {
        "BCN": "BCN", "MAD": "BCN", "LIS": "BCN", "OPO": "BCN", "FAO": "BCN", "bcn": "BCN",
        "ZRH": "GVA", "GVA": "GVA", "AMS": "AMS",
    }


def test_min_hops_skips_cancelled_legs(spark):
    got = {(r["origin"], r["destination"]): r["hops"] for r in network.min_hops_between_airports(legs(spark, PAIRS)).collect()}
    edges = {}
    for a, b, c in PAIRS:
        if a and b and a != b and c is not True:
            edges.setdefault(a, set()).add(b)
    want = {}
    for src in edges:
        dist = {src: 0}
        q = deque([src])
        while q:
            u = q.popleft()
            for v in edges.get(u, ()):
                if v not in dist:
                    dist[v] = dist[u] + 1
                    q.append(v)
        want.update({(src, d): h for d, h in dist.items() if d != src})
    assert got == want


def test_pagerank_solves_the_linear_system(spark):
    got = {r["airport"]: r["rank"] for r in network.airport_rank(legs(spark, PAIRS)).collect()}
    weights = {}
    for a, b, _ in PAIRS:
        if a and b and a != b:
            weights[(a, b)] = weights.get((a, b), 0) + 1
    nodes = sorted({a for a, _ in weights} | {b for _, b in weights})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = {}
    for (a, b), w in weights.items():
        out[a] = out.get(a, 0) + w
    for (a, b), w in weights.items():
        m[idx[b], idx[a]] = w / out[a]
    for node in nodes:
        if node not in out:
            m[:, idx[node]] = 1.0 / n
    a = np.eye(n) - 0.85 * m
    r = np.linalg.solve(a, np.full(n, 0.15 / n))
    assert set(got) == set(nodes)
    for node in nodes:
        assert abs(got[node] - r[idx[node]]) < 1e-6
    assert abs(sum(got.values()) - 1.0) < 1e-6
