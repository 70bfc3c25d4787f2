"""Weather without gaps, structural importance, names, speed summaries, shifts,
unusual readings and roads jammed together, against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from roadpulse.operators.graph import walk_shares
from roadpulse.operators.star import with_calendar
from roadpulse.operators.weather import filled_hours
from roadpulse.plans import loads, patterns, road_names, speed_summaries, structure
from roadpulse.sources import tables

HOURS = "date_heure timestamp_ntz, condition_meteo string, pluie_mm double, temperature_c double"


def test_weather_gaps_take_the_nearest_hour(spark):
    draw, start = random.Random(4), dt.datetime(2024, 3, 30)
    maybe = lambda value, share: value if draw.random() < share else None
    rows = [(start + dt.timedelta(hours=i), maybe(f"c{i}", 0.7), maybe(float(i), 0.5), maybe(i / 2, 0.2)) for i in range(300)
            if i in (0, 299) or draw.random() < 0.6]
    got = {r.date_heure: r for r in filled_hours(spark.createDataFrame(rows, HOURS).repartition(3), 3).collect()}
    assert sorted(got) == [start + dt.timedelta(hours=i) for i in range(300)]
    for column, (name, constant) in enumerate((("condition", "Nuageux"), ("pluie", 0.0), ("temperature", 26.0)), 1):
        known = {r[0]: r[column] for r in rows if r[column] is not None}
        for hour, r in got.items():
            near = min((abs(k - hour), k) for k in known)
            source = near[1] if near[0] <= dt.timedelta(hours=3) else None
            assert (r[column], r[f"source_{name}"]) == (known.get(source, constant), source)
    assert all(r.meteo_imputee == ({r.source_condition, r.source_pluie, r.source_temperature} != {h}) for h, r in got.items())
    assert filled_hours(spark.createDataFrame([], HOURS)).count() == 0


def test_walk_shares_match_a_dense_solution(spark):
    draw = random.Random(2)
    arcs = [(draw.randint(0, 5), draw.randint(0, 30)) for _ in range(60)] + [(7, 8)] * 3 + [(7, 9), (9, 9)]
    nodes = sorted({n for a in arcs for n in a})
    at, leaving = {n: i for i, n in enumerate(nodes)}, Counter(a for a, _ in arcs)
    moves = np.full((len(nodes), len(nodes)), 1 / len(nodes))
    for n in leaving:
        moves[at[n]] = 0.15 / len(nodes)
    for a, b in arcs:
        moves[at[a], at[b]] += 0.85 / leaving[a]
    share = np.linalg.matrix_power(moves, 1 << 12)[0]
    got = {r.node: r.share for r in walk_shares(spark.createDataFrame(arcs, "src long, dst long")).collect()}
    assert sorted(got) == nodes and np.allclose([got[n] for n in nodes], share, rtol=1e-6)


def test_structural_roads_share_all_moves(spark, sf0001):
    rows = structure.structural_critical_roads(spark, sf0001).collect()
    assert len({r.code_segment for r in rows}) == len(rows) == loads.road_segments_load(spark, sf0001).count()
    mean = sum(r.passages for r in rows) / len(rows)
    assert 0 < sum(r.passages for r in rows) <= 0.85 + 1e-6
    assert all(r.est_oublie == (r.passages > 2 * mean and not r.est_axe_critique) for r in rows)


def _folded(name: str) -> str:
    text = "".join(c for c in unicodedata.normalize("NFD", name[:150].lower()) if not unicodedata.combining(c))
    return re.sub(r"[\W_]+", " ", text).strip()


def _one_edit(a: str, b: str) -> bool:
    if re.sub(r"\D", "", a) != re.sub(r"\D", "", b):
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _check_names(spark, stored, exported):
    frame = lambda names, column: spark.createDataFrame([(n,) for n in names], f"{column} string")
    count = Counter(exported)
    best = lambda names: min(names, key=lambda n: (-count[n], n.encode()), default=None)
    got = {r.axe_principal: (r.nom_exporte, r.nb_ecarts)
           for r in road_names.matched_names(frame(stored, "axe_principal"), frame(exported, "nom_segment")).collect()}
    forms = {e: _folded(e) for e in count}
    assert set(got) == set(stored)
    for name in set(stored):
        form = _folded(name)
        same = [e for e in count if forms[e] == form]
        near = [e for e in count if _one_edit(forms[e], form)]
        assert got[name] == ((best(same), 0) if same else (best(near), 1) if near else (None, None)), name


def test_names_match_as_in_a_full_comparison(spark, sf0001):
    # Made-up spellings.
    exported = ["Rue de l'Église", "Rue de l'Église", "RUE DE L EGLISE", "Avenue 12", "Avenue 13", "Bd  Léopold", "a", "", "Pont́ é" * 60]
    stored = ["rue de l’eglise", "Rue de leglise", "Rue de l'Eglisse", "Avenue 1", "avenue 12.", "Avenuee 13", "BD LÉOPOLD", "Bd Leopald",
              "b", "", "!!", "Nothing like it", ("Pont́ é" * 60)[:150], "rue de l’eglise"]
    _check_names(spark, stored, exported)
    _check_names(spark, [r[0] for r in tables.dim_lieu(spark, sf0001).select("axe_principal").collect()],
                 [r[0] for r in loads.road_segments_load(spark, sf0001).select("nom_segment").collect()])


def test_speed_percentiles_stay_within_their_rank_error(spark, data_dir, scratch_dir):
    fact = tables.fait_embouteillage(spark, os.path.join(data_dir, "sf0.01"))
    path = os.path.join(scratch_dir, "vitesses")
    for part in (2, 0, 1):
        speed_summaries.add_speed_summaries(fact.where(F.col("id_fait") % 3 == part), path)
    groups = defaultdict(list)
    for *level, speed in with_calendar(fact, speed_summaries.LEVELS).select(*speed_summaries.LEVELS, "vitesse_moyenne_kmh").collect():
        for depth in range(5):
            groups[tuple(level[:depth]) + (None,) * (4 - depth)].append(float(speed))
    rows = speed_summaries.speed_percentiles(spark.read.parquet(path)).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = np.sort(groups[tuple(r)[:4]])
        n = len(values)
        assert r.nb_mesures == n and r.p50 <= r.p85 <= r.p95
        for share, value in ((0.5, r.p50), (0.85, r.p85), (0.95, r.p95)):
            low, high = np.searchsorted(values, value, "left") + 1, np.searchsorted(values, value, "right")
            rank = math.ceil(share * n)
            assert low <= high and low - math.ceil(0.01 * n) <= rank <= high + math.ceil(0.01 * n)


def _plain_cost(values, starts):
    ends = [*starts[1:], len(values)]
    noise = (np.diff(values) ** 2).mean() / 2
    return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(starts, ends)) + 3 * noise * math.log(len(values)) * (len(starts) - 1)


def test_stretches_are_the_best_of_all_cuttings():
    draw = np.random.default_rng(1)
    for n in (1, 7, 8, 13, 17):
        for _ in range(6):
            values = draw.normal(size=n) + np.repeat(draw.normal(size=n) * 3, 5)[:n]
            allowed = [[0, *cuts] for k in range(n // 4) for cuts in itertools.combinations(range(4, n - 3), k)
                       if all(b - a >= 4 for a, b in zip((0, *cuts), (*cuts, n)))] or [[0]]
            found = patterns.stretches(values)
            if n >= 8:
                assert found in allowed and abs(_plain_cost(values, found) - min(_plain_cost(values, a) for a in allowed)) < 1e-9
            else:
                assert found == [0]
    flat = 1.5 + 0.1 * draw.normal(size=100)
    assert patterns.stretches(np.full(50, 1.3)) == [0] and patterns.stretches(flat) == [0]
    flat[60:] += 0.8  # a planted shift
    assert patterns.stretches(flat) == [0, 60]


def test_change_points_cover_each_roads_weeks(spark, sf0001):
    rows = patterns.congestion_change_points(spark, sf0001).collect()
    assert rows and all(r.debut.weekday() == 0 and r.debut <= r.fin for r in rows)
    by_road = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.debut):
        by_road[r.axe_principal].append(r)
    for parts in by_road.values():
        assert parts[0].variation is None and all(a.fin < b.debut for a, b in zip(parts, parts[1:]))
        assert all(abs(b.indice_moyen - a.indice_moyen - b.variation) < 1e-9 for a, b in zip(parts, parts[1:]))


def test_far_readings_match_plain_medians(spark):
    draw, rows = np.random.default_rng(3), []
    for i in range(3000):
        when = dt.datetime(2024, 5, 1) + dt.timedelta(minutes=5 * int(draw.integers(0, 20_000)))
        peak = when.weekday() < 5 and when.hour in (6, 7, 8, 17, 18, 19)
        value = 40.0 if i % 300 == 0 else round(float((2.5 if peak else 1.2) + 0.1 * draw.normal()), 2)  # made-up faults
        rows.append((i, f"s{i % 7 % 3}", when, value))
    rows += [(5000 + i, "steady", dt.datetime(2024, 5, 1, 12), 1.0 if i else 9.0) for i in range(30)]
    rows += [(6000 + i, "few", dt.datetime(2024, 5, 1, 12), 1.0 + i if i < 18 else 900.0) for i in range(19)]
    part = lambda h: 0 if 6 <= h <= 8 else 1 if 9 <= h <= 16 else 2 if 17 <= h <= 19 else 3
    groups = defaultdict(list)
    for r in rows:
        groups[r[1], r[2].weekday() >= 5, part(r[2].hour)].append(r)
    want = {}
    for members in groups.values():
        values = np.array([r[3] for r in members])
        middle = np.median(values)
        usual = np.median(np.abs(values - middle))
        if len(members) >= 20 and usual > 0:
            want |= {r[0]: (middle, usual) for r in members if round(abs(r[3] - middle), 6) > round(10 * usual, 6)}
    frame = spark.createDataFrame(rows, "id_lecture long, code_segment string, date_heure timestamp_ntz, indice_congestion double")
    got = {r.id_lecture: (r.mediane, r.ecart_median) for r in patterns.far_readings(frame).collect()}
    assert set(range(0, 3000, 300)) <= set(got) == set(want)
    assert all(np.allclose(got[i], want[i]) for i in got)


def test_sets_jammed_together_match_plain_counts(spark):
    draw = random.Random(8)
    windows = [{r for r in "abcdé" if draw.random() < 0.4} | ({"x", "y"} if i % 3 == 0 else set()) for i in range(60)]
    windows = [w for w in windows if w]
    frame = spark.createDataFrame([(i, r) for i, w in enumerate(windows) for r in w], "fenetre int, axe_principal string")
    for share in (0.005, 0.2):
        least = max(2, math.ceil(share * len(windows)))
        support = {s: sum(set(s) <= w for w in windows) for k in range(1, 8) for s in itertools.combinations(sorted("abcdéxy"), k)}
        got = {tuple(r.routes): r for r in patterns.sets_jammed_together(frame, share).collect()}
        assert {s: r.nb_plages for s, r in got.items()} == {s: n for s, n in support.items() if n >= least}
        for s, r in got.items():
            expected = math.prod(support[(one,)] / len(windows) for one in s)
            assert r.taille == len(s) and abs(r.lift - r.nb_plages / len(windows) / expected) < 1e-9
    assert patterns.sets_jammed_together(frame.where("false")).count() == 0
