"""Graph traversals and jam episodes against brute-force versions."""

from __future__ import annotations

import datetime as dt
import heapq
from collections import defaultdict

from pyspark.sql import functions as F
from roadpulse.operators import graph
from roadpulse.operators.graph import connected_components, follow_links


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {x: find(x) for x in list(parent)}
    members = defaultdict(list)
    for x, c in comp.items():
        members[c].append(x)
    return {x: (min(members[c]), len(members[c])) for x, c in comp.items()}


def test_components_on_a_long_chain(spark):
    # A path of 300 nodes plus a separate triangle and a self loop.
    rows = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1001, 1002), (1002, 1000), (2000, 2000)]
    edges = spark.createDataFrame(rows, "src long, dst long")
    got = {r.noeud: (r.composante, r.taille) for r in connected_components(edges).collect()}
    assert got == _union_find(rows)


def _dijkstra(arcs, source):
    adj = defaultdict(list)
    nodes = set()
    for s, d, c in arcs:
        adj[s].append((d, c))
        nodes.update((s, d))
    if source not in nodes:
        return {}
    best = {source: (0.0, 0)}
    heap = [(0.0, 0, source)]
    while heap:
        c, k, n = heapq.heappop(heap)
        if best.get(n) != (c, k):
            continue
        for d, w in adj[n]:
            cand = (c + w, k + 1)
            if d not in best or cand < best[d]:
                best[d] = cand
                heapq.heappush(heap, (cand[0], cand[1], d))
    return best


def test_few_paths_grow_without_a_shuffle_of_the_arcs(spark, monkeypatch):
    # Made-up network: a ring of 8 nodes with a shortcut that has fewer arcs but costs more.
    arcs = [(i, (i + 1) % 8, 1.0) for i in range(8)] + [(0, 5, 7.0), (1, 4, 3.0)]
    frame = spark.createDataFrame([(*a, a[2]) for a in arcs], "src long, dst long, cost double, km double").checkpoint()
    start = spark.createDataFrame([("a", 0), ("b", 7)], "label string, node long")
    paths = start.selectExpr("label", "node", "0D AS cost", "0D AS km", "0L AS arcs").checkpoint()
    plan = graph.longer_paths(paths, frame, 2)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "BroadcastHashJoin" in plan
    for sent in (graph.SENT_ROWS, 0):
        monkeypatch.setattr(graph, "SENT_ROWS", sent)
        got = {(r.label, r.node): (r.cost, r.arcs) for r in graph.shortest_paths(frame, start).collect()}
        assert got == {(x, n): best for x, at in (("a", 0), ("b", 7)) for n, best in _dijkstra(arcs, at).items()}


def test_causes_are_followed_to_their_start(spark):
    # Made-up links: a chain of 40 nodes and one node alone.
    rows = [(i, i + 1 if i < 39 else None) for i in range(40)] + [(100, None)]
    got = {r.node: (r.end, r.steps) for r in follow_links(spark.createDataFrame(rows, "node long, next long")).collect()}
    assert got == {i: (39, 39 - i) for i in range(40)} | {100: (100, 0)}


def _episodes_brute(rows):
    """rows: (id_lieu, slot datetime, index float, incident bool)."""
    by = defaultdict(lambda: defaultdict(list))
    for lieu, slot, idx, inc in rows:
        by[lieu][slot].append((idx, inc))
    out = set()
    step = dt.timedelta(minutes=5)
    for lieu, slots in by.items():
        sat = sorted(s for s, fs in slots.items() if any(i is not None and i >= 2.5 for i, _ in fs))
        run = []
        for s in sat + [None]:
            if run and (s is None or s != run[-1] + step):
                facts = [f for t in run for f in slots[t]]
                out.add((lieu, run[0], run[-1] + step, len(run), max(i for i, _ in facts if i is not None),
                         sum(1 for _, inc in facts if inc)))
                run = []
            if s is not None:
                run.append(s)
    return out


def _made_up_facts(spark):
    # Made-up facts: place 1 has a run crossing midnight and a repeated slot,
    # place 2 two runs separated by one calm slot, place 3 an off-grid key.
    base = dt.datetime(2024, 3, 1, 23, 45)
    rows = []
    fid = 0
    for lieu, offsets, idx in [(1, [0, 1, 2, 3, 3, 4], 3.0), (1, [6], 1.2), (2, [0, 1, 3], 2.6),
                               (2, [2], 1.0), (3, [0], 4.0)]:
        for o in offsets:
            fid += 1
            t = base + dt.timedelta(minutes=5 * o)
            key = int(t.strftime("%Y%m%d%H%M")) + (2 if lieu == 3 else 0)
            rows.append((fid, key, lieu, idx + o / 100, fid % 3 == 0))
    return spark.createDataFrame(rows, "id_fait long, id_temps long, id_lieu long, "
                                       "indice_congestion double, flag_incident boolean") \
        .withColumn("indice_congestion", F.col("indice_congestion").cast("decimal(8,4)"))


def _as_set(df):
    return {(r.id_lieu, r.debut, r.fin, r.nb_creneaux, float(r.indice_max), r.nb_incidents) for r in df.collect()}


def _brute_input(df):
    rows = []
    for r in df.collect():
        s = str(r.id_temps)
        try:
            t = dt.datetime.strptime(s, "%Y%m%d%H%M")
        except ValueError:
            continue
        if t.minute % 5:
            continue
        rows.append((r.id_lieu, t, float(r.indice_congestion), r.flag_incident))
    return rows
