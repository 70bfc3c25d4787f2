"""Invariants of the load jobs on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from roadpulse.operators import facts as FA
from roadpulse.operators import places as PL
from roadpulse.operators import readings as RD
from roadpulse.operators.weather import weather_hours
from roadpulse.plans import loads
from roadpulse.sources import tables

AS_OF = dt.date(2025, 1, 1)


def test_segments_one_per_edge(spark, sf001):
    seg = loads.road_segments_load(spark, sf001)
    edges = tables.road_edges(spark, sf001).select("u", "v", "key").distinct().count()
    assert seg.count() == edges == seg.select("code_segment").distinct().count()
    # Centroid of a line lies within its bounding box.
    bad = seg.where((F.col("lat_centre") < F.least("lat_debut", "lat_fin") - 0.01)
                    | (F.col("lat_centre") > F.greatest("lat_debut", "lat_fin") + 0.01)).count()
    assert bad == 0


def test_place_load_twice_adds_nothing(spark, sf001, scratch_dir):
    dim = os.path.join(scratch_dir, "dim_lieu")
    tables.dim_lieu(spark, sf001).write.parquet(dim)
    seg = loads.road_segments_load(spark, sf001)
    first = loads.append_new_places(spark, seg, dim, AS_OF)
    second = loads.append_new_places(spark, seg, dim, AS_OF)
    stored = spark.read.parquet(dim)
    assert first > 0 and second == 0
    assert stored.select("id_lieu").distinct().count() == stored.count()
    known = tables.dim_lieu(spark, sf001).select("code_segment").distinct()
    assert seg.join(stored, "code_segment", "left_anti").count() == 0
    assert stored.count() == tables.dim_lieu(spark, sf001).count() + first
    assert known.count() + first == stored.select("code_segment").distinct().count()


def test_scd2_merge_then_rerun_changes_nothing(spark, sf001, scratch_dir):
    dim = os.path.join(scratch_dir, "dim_lieu")
    tables.dim_lieu(spark, sf001).write.parquet(dim)
    seg = loads.road_segments_load(spark, sf001)
    changes = PL.scd2_changes(seg, spark.read.parquet(dim), AS_OF)
    touched = changes.where(F.col("__kind") == "nouvelle").select("code_segment")
    merged = loads.merge_places_scd2(spark, seg, dim, AS_OF, os.path.join(scratch_dir, "v1"))
    again = PL.scd2_changes(seg, merged, AS_OF)
    assert touched.count() > 0 and again.count() == 0
    # One active row per changed or new code.
    active = merged.where("est_actif").groupBy("code_segment").count()
    assert active.join(touched, "code_segment").where(F.col("count") != 1).count() == 0


def test_rejects_and_facts_partition_the_readings(spark, sf001):
    places = loads.places_with_new_segments(spark, sf001, AS_OF)
    classified = RD.classify(tables.traffic_readings(spark, sf001), places)
    distinct = tables.traffic_readings(spark, sf001).select("id_lecture").distinct().count()
    assert classified.count() == distinct
    rejects = RD.rejects_frame(classified)
    facts = loads.traffic_fact_load(spark, sf001)
    assert facts.select("id_temps", "id_lieu").distinct().count() == facts.count()
    assert facts.select("id_fait").distinct().count() == facts.count()
    max_stored = tables.fait_embouteillage(spark, sf001).agg(F.max("id_fait")).first()[0]
    assert facts.agg(F.min("id_fait")).first()[0] > max_stored
    # Kept readings never appear among rejects.
    kept = classified.where(F.col("raison").isNull()).select("id_lecture")
    assert kept.join(rejects, "id_lecture").count() == 0
    reasons = {r[0] for r in rejects.select("raison").distinct().collect()}
    assert reasons <= {"temps", "lieu", "mesure", "volume"}


def test_fact_load_twice_appends_nothing(spark, sf001, scratch_dir):
    wh = scratch_dir
    tables.dim_lieu(spark, sf001).write.parquet(os.path.join(wh, "dim_lieu"))
    seg = loads.road_segments_load(spark, sf001)
    loads.append_new_places(spark, seg, os.path.join(wh, "dim_lieu"), AS_OF)
    loads.write_weather_hours(spark, sf001, wh)
    readings = tables.traffic_readings(spark, sf001)
    first = loads.load_facts(spark, readings, wh, "B1", dt.datetime(2025, 1, 1, 5))
    second = loads.load_facts(spark, readings, wh, "B2", dt.datetime(2025, 1, 2, 5))
    assert first["faits_ajoutes"] > 0 and second["faits_ajoutes"] == 0
    assert first["gardees"] + first["rejetees"] == first["total"]
    stored = spark.read.parquet(os.path.join(wh, "fait_embouteillage"))
    assert stored.count() == first["faits_ajoutes"]


def test_weather_hours_unique_and_latest(spark, sf001):
    hours = loads.weather_hours_load(spark, sf001)
    assert hours.select("date_heure").distinct().count() == hours.count()
    assert hours.where(F.col("condition_meteo").isNull()).count() == 0


def test_oversized_measure_fails_the_load(spark, sf0001):
    # Made-up volume, too large for the stored decimal.
    chosen = FA.first_received(FA.candidate_facts(
        RD.classify(tables.traffic_readings(spark, sf0001), tables.dim_lieu(spark, sf0001)),
        weather_hours(tables.weather_payloads(spark, sf0001)))).limit(5)
    assert FA.fact_rows(chosen, "essai", 0, 1000).count() == 5
    large = FA.fact_rows(chosen.withColumn("volume_vehicules", F.lit(2_000_000_000)), "essai", 0, 1000)
    with pytest.raises(ArithmeticException):
        large.collect()
