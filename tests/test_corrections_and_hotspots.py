"""Filled gaps, corrected weather events and jam areas, against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import defaultdict

from pyspark.sql import functions as F

from roadpulse.functions.calendar import slot_of_id_temps
from roadpulse.plans import corrections, hotspots
from roadpulse.plans.storage import read_weekly, write_weekly
from roadpulse.plans.weather import weather_gap_fill
from roadpulse.rules import EVENT_ID_OF_CONDITION
from roadpulse.sources import tables


def test_short_gaps_are_filled_once(spark, sf0001, scratch_dir):
    # Made-up series: the first facts' rows, spread over slots with gaps of every length.
    draw, slots = random.Random(3), []
    for place in (1, 2, 3, None):
        at = dt.datetime(2024, 3, 31)
        for _ in range(40):
            at += dt.timedelta(minutes=5 * draw.choice([1, 1, 2, 3, 12, 13, 14, 40]))
            slots += [(len(slots) + 1, place, int(at.strftime("%Y%m%d%H%M")), draw.randint(0, 90), draw.randint(10, 50) / 10)] \
                * draw.choice([1, 1, 2])
    own = spark.createDataFrame(slots, "id_fait long, id_lieu long, id_temps long, volume_vehicules int, indice double")
    rest = tables.fait_embouteillage(spark, sf0001).limit(1).drop("id_fait", "id_lieu", "id_temps", "volume_vehicules", "indice_congestion", "ts")
    fact = own.withColumn("indice_congestion", F.col("indice").cast("decimal(8,4)")).drop("indice").crossJoin(rest) \
        .withColumn("ts", slot_of_id_temps("id_temps")).select(tables.fait_embouteillage(spark, sf0001).columns)
    path = os.path.join(scratch_dir, "faits")
    write_weekly(fact, path)
    known = defaultdict(lambda: defaultdict(list))
    for _, place, key, volume, index in slots:
        known[place][dt.datetime.strptime(str(key), "%Y%m%d%H%M")].append((volume, index))
    want = {}
    for place, series in known.items():
        mean = {t: [sum(c) / len(c) for c in zip(*v)] for t, v in series.items()}
        for a, b in zip(sorted(mean), sorted(mean)[1:]):
            steps = (b - a) // dt.timedelta(minutes=5)
            if steps <= 12:
                for i in range(1, steps):
                    want[place, int((a + i * dt.timedelta(minutes=5)).strftime("%Y%m%d%H%M"))] = [
                        x + (y - x) * i / steps for x, y in zip(mean[a], mean[b])]
    rows = corrections.append_interpolated(spark, path).collect()
    assert {(r.id_lieu, r.id_temps) for r in rows} == set(want) and len(rows) == len(want)
    assert all(math.isclose(r.volume_vehicules, want[r.id_lieu, r.id_temps][0], abs_tol=1e-9)
               and math.isclose(r.indice_congestion, want[r.id_lieu, r.id_temps][1], abs_tol=1e-9) for r in rows)
    stored = read_weekly(spark, path)
    assert stored.where("flag_donnee_manquante and batch_id = 'INTERPOLATION'").count() == len(want)
    assert corrections.append_interpolated(spark, path).count() == 0
    assert read_weekly(spark, path).count() == len(slots) + len(want)


def test_weather_events_follow_the_measured_hours(spark, sf0001, scratch_dir):
    fact = tables.fait_embouteillage(spark, sf0001)
    hours = weather_gap_fill(spark, sf0001).cache()
    condition = {r.date_heure: r.condition_meteo for r in hours.collect()}
    path, mart = os.path.join(scratch_dir, "faits"), os.path.join(scratch_dir, "mart")
    write_weekly(fact, path)
    files = {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.endswith("parquet")}
    want = {}
    for r in fact.withColumn("slot", slot_of_id_temps("id_temps")).collect():
        event = EVENT_ID_OF_CONDITION.get(condition.get(r.slot and r.slot.replace(minute=0)))
        if 2 <= r.id_evenement <= 6 and event and event != r.id_evenement:
            want[r.id_fait] = (r.slot.replace(minute=0), r.id_evenement, event)
    assert {r.id_fait: tuple(r)[1:] for r in corrections.correct_weather(spark, path, hours, mart).collect()} == want != {}
    after = {r.id_fait: r for r in read_weekly(spark, path).drop("bucket_debut").collect()}
    for r in fact.collect():
        assert after[r.id_fait].asDict() == r.asDict() | {"id_evenement": want[r.id_fait][2] if r.id_fait in want else r.id_evenement}
    assert spark.read.parquet(mart).agg(F.sum("nb_observations")).first()[0] == sum(2 <= r.id_evenement <= 7 for r in after.values())
    touched = {r[0] for r in read_weekly(spark, path).where(F.col("id_fait").isin(list(want))).select("bucket_debut").distinct().collect()}
    for file, time in files.items():
        week = os.path.basename(os.path.dirname(file)).split("=")[1]
        if week not in {str(t) if t else "__HIVE_DEFAULT_PARTITION__" for t in touched}:
            assert os.stat(file).st_mtime_ns == time
    assert corrections.correct_weather(spark, path, hours, mart).count() == 0


def _km(a, b):
    (x, y), (u, v) = (map(math.radians, p) for p in (a, b))
    return 2 * 6371 * math.asin(math.sqrt(math.sin((u - x) / 2) ** 2 + math.cos(x) * math.cos(u) * math.sin((v - y) / 2) ** 2))


def _plain_areas(rows):
    least = 0.01 * sum(n for *_, n in rows)
    near = {i: [(d, j) for j, u, v, _ in rows if (d := _km((x, y), (u, v))) <= 0.5] for i, x, y, _ in rows}
    nb = {r[0]: r[3] for r in rows}
    central = {i for i in near if sum(nb[j] for _, j in near[i]) >= least}
    area: dict = {}
    for start in sorted(central):
        todo = [start]
        while todo:
            i = todo.pop()
            if i not in area:
                area[i] = area[start] if start in area else start
                todo += [j for _, j in near[i] if j in central]
    out = {i: (z, True, nb[i]) for i, z in area.items()}
    for i in set(near) - central:
        to = min(((d, j) for d, j in near[i] if j in central), default=None)
        if to:
            out[i] = (area[to[1]], False, nb[i])
    return out


def test_jam_areas_equal_a_plain_clustering(spark, data_dir):
    draw, rows = random.Random(7), []
    for lat, lon in ((4.05, 9.7), (4.06, 9.71), (0.0, 180.0), (89.999, 20.0)):
        for _ in range(60):
            east = lon + draw.gauss(0, 0.006)
            rows.append((len(rows) * 3 + 5, min(lat + draw.gauss(0, 0.006), 90.0), east - 360 if east > 180 else east, draw.choice([1, 1, 2, 9])))
    rows += [(r[0] + 1, *r[1:]) for r in rows[:20]]  # versions of a place at the same point
    frame = spark.createDataFrame(rows, "id_lieu long, lat double, lon double, nb_satures long")
    assert {r.id_lieu: tuple(r)[1:] for r in hotspots.jam_areas(frame).collect()} == _plain_areas(rows)
    root = os.path.join(data_dir, "sf0.01")
    saturated = {r[0]: r[1] for r in tables.fait_embouteillage(spark, root).where("indice_congestion >= 2.5").groupBy("id_lieu").count().collect()}
    rows = [(r.id_lieu, float(r.latitude_centre), float(r.longitude_centre), saturated[r.id_lieu]) for r in tables.dim_lieu(spark, root).collect()
            if r.id_lieu in saturated and r.latitude_centre is not None and r.longitude_centre is not None]
    assert {r.id_lieu: tuple(r)[1:] for r in hotspots.jam_hotspot_areas(spark, root).collect()} == _plain_areas(rows) != {}
    assert hotspots.jam_areas(frame.where("false")).count() == 0
