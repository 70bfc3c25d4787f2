"""Routes of trips with their delays, and types of weekly profiles."""

from __future__ import annotations

import heapq
import random
from collections import defaultdict

import numpy as np

from roadpulse.operators.graph import chain_members
from roadpulse.plans import road_types
from tests.helpers import run_sql


def _plain_best(arcs, source):
    """Least (cost, arcs, km) of every node reached from ``source``."""
    leaving, best, queue = defaultdict(list), {}, [(0.0, 0, 0.0, source)]
    for a in arcs:
        leaving[a[0]].append(a)
    while queue:
        cost, steps, km, node = heapq.heappop(queue)
        if node not in best:
            best[node] = (cost, steps, km)
            for _, end, c, k, *_ in leaving[node]:
                heapq.heappush(queue, (cost + c, steps + 1, km + k, end))
    return best


def test_chain_members_name_each_node_once(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 5), (200, 201)]
    got = sorted(map(tuple, chain_members(spark.createDataFrame(links, "node long, next long"),
                                          spark.createDataFrame([(0,), (100,), (20,)], "node long")).collect()))
    assert got == sorted([(0, i) for i in range(21)] + [(100, i) for i in (100, *range(5, 21))] + [(20, 20)])


def _profiles(spark, weeks: dict, parts: int):
    rows = [(name, hour, float(v)) for name, week in weeks.items() for hour, v in enumerate(week) if v is not None]
    means = spark.createDataFrame(rows, "axe_principal string, heure_semaine int, indice_moyen double")
    return road_types.week_profiles(means.repartition(parts))


def test_planted_week_types_are_separated(spark):
    draw, hours = np.random.default_rng(1), np.arange(168)
    plans = {"marche": np.where(hours // 24 == 5, 6.0, 3.0), "bureau": np.where(hours % 24 == 7, 5.0, 1.5),
             "soir": np.where(hours % 24 == 18, 5.0, 1.5), "calme": np.ones(168)}
    weeks = {f"{kind} {i}": week + draw.normal(0, 0.05, 168) for kind, week in plans.items() for i in range(8)}
    found = []
    for parts in (1, 5):
        profiles = _profiles(spark, weeks, parts)
        centres = road_types.type_profiles(profiles)
        found.append(sorted(profiles.select("axe_principal", road_types.nearest(centres).alias("n")).select("axe_principal", "n.*").collect()))
        assert (np.diff(centres.mean(axis=1)) < 0).all()
        for name, kind, distance in found[-1]:
            apart = ((weeks[name] - centres) ** 2).sum(axis=1)
            assert kind == apart.argmin() and abs(distance - apart[kind]) < 1e-6
    assert found[0] == found[1]
    assert len({(name.split()[0], kind) for name, kind, _ in found[0]}) == len({kind for _, kind, _ in found[0]}) == 4


def test_few_profiles_make_few_types(spark):
    weeks = {"a": [2.0] * 168, "b": [2.0] * 168, "c": [None] * 167 + [4.0]}
    centres = road_types.type_profiles(_profiles(spark, weeks, 2))
    assert centres.tolist() == [[2.0] * 168, [1.0] * 167 + [4.0]]
    assert len(road_types.type_profiles(_profiles(spark, {}, 1))) == 0


def test_every_road_has_a_type(spark, sf0001):
    rows = road_types.road_week_types(spark, sf0001).collect()
    _, roads = run_sql(sf0001, "SELECT DISTINCT axe_principal FROM fait_embouteillage JOIN dim_lieu USING (id_lieu) WHERE est_actif")
    assert sorted(r.axe_principal for r in rows) == sorted(r[0] for r in roads)
    assert {r.type for r in rows} == {1, 2, 3, 4}
