"""What keeps a night's cost in step with its feed: few files a week of facts,
one search for repeated keys, and times worked out without time-zone rules."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from roadpulse.functions.calendar import is_calendar_slot
from roadpulse.functions.literals import epoch_micros, floor_time
from roadpulse.plans import loads, quality
from roadpulse.rules import CityRules
from roadpulse.sources.schemas import FAIT_EMBOUTEILLAGE, TRAFFIC_READINGS

WEEKS = 12


def test_a_load_adds_few_files_to_each_week(spark, scratch_dir):
    places = [(i, f"OSM_{i}_1_0", 1.5, "Piste", True) for i in range(1, 9)]
    spark.createDataFrame(places, "id_lieu long, code_segment string, longueur_km double, type_route string, "
                                  "est_actif boolean").write.parquet(os.path.join(scratch_dir, "dim_lieu"))
    spark.createDataFrame([], "date_heure timestamp_ntz, condition_meteo string") \
        .write.parquet(os.path.join(scratch_dir, "meteo_horaire"))
    start = dt.datetime(2024, 1, 4, 8, 0)
    readings = [(week * 100 + place[0], start + dt.timedelta(weeks=week), place[1], 10, 1.5, None, False, "L", start)
                for week in range(WEEKS) for place in places]
    option = "spark.sql.adaptive.coalescePartitions.enabled"  # as many tasks as a long feed has
    before = spark.conf.get(option)
    spark.conf.set(option, "false")
    try:
        report = loads.load_facts(spark, spark.createDataFrame(readings, TRAFFIC_READINGS), scratch_dir, "B", start)
    finally:
        spark.conf.set(option, before)
    stored = spark.read.parquet(os.path.join(scratch_dir, "fait_embouteillage"))
    assert report["faits_ajoutes"] == stored.count() == len(readings)
    assert stored.select("bucket_debut").distinct().count() == WEEKS
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(stored.inputFiles()) < WEEKS + tasks


def test_a_quality_run_looks_for_violations_once(spark, scratch_dir, monkeypatch):
    row = {f.name: None for f in FAIT_EMBOUTEILLAGE} | {"id_fait": 1, "id_temps": 202401040800, "id_lieu": 1,
                                                        "id_vehicule": 10, "id_capteur": 3}
    fact = spark.createDataFrame([tuple(row.values())] * 3, FAIT_EMBOUTEILLAGE)
    places = spark.createDataFrame([(1,), (1,)], "id_lieu long")
    searches, check = [], quality.Q.check_unique
    monkeypatch.setattr(quality.Q, "check_unique", lambda df, keys: searches.append(tuple(keys)) or check(df, keys))
    run = quality.run_quality_report(fact, places, os.path.join(scratch_dir, "rapports"), dt.datetime(2025, 1, 1),
                                     fail_on_error=False)
    found = {r["test"]: r["nb"] for r in run.collect()}
    assert sorted(searches) == sorted([("id_fait",), quality.NATURAL_KEY, ("id_lieu",)])
    assert (found["id_fait_unique"], found["cle_naturelle_unique"], found["id_lieu_unique"]) == (2, 2, 1)
    plain = quality.warehouse_quality_report_frame(fact, places).collect()
    assert {r["test"]: r["nb"] for r in plain} == found


def test_times_are_wall_clock_times_in_every_zone(spark):
    times = [dt.datetime(1969, 12, 31, 23, 59, 59, 999999), dt.datetime(2024, 3, 31, 2, 30, 0, 123456),
             dt.datetime(2024, 10, 27, 2, 59, 59), dt.datetime(2022, 1, 1), None]
    rows = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        got = rows.select("t", epoch_micros(F.col("t")).alias("m"), floor_time(F.col("t"), 3600).alias("h")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    for t, micros, hour in got:
        assert micros == (t and (t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1))
        assert hour == (t and t.replace(minute=0, second=0, microsecond=0))


def test_a_time_belongs_to_the_slot_of_its_minute(spark):
    rules = CityRules(calendar_start=dt.datetime(2024, 1, 1, 0, 4, 30), calendar_end=dt.datetime(2024, 1, 1, 0, 10))
    times = {"00:04:59": False, "00:05:00": True, "00:05:59": True, "00:06:00": False, "00:10:59": True, "00:15:00": False}
    rows = spark.createDataFrame([(dt.datetime.fromisoformat(f"2024-01-01 {t}"),) for t in times], "t timestamp_ntz")
    assert [r[0] for r in rows.select(is_calendar_slot(F.col("t"), rules)).collect()] == list(times.values())
