"""Loads that can run twice, and refreshes that readers don't notice."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from roadpulse.functions.calendar import slot_of_id_temps
from roadpulse.operators.facts import not_yet_stored
from roadpulse.plans import loads, marts
from roadpulse.plans.storage import read_weekly, write_weekly
from roadpulse.rules import SIMULATION_SENSOR_ID, UNKNOWN_VEHICLE_ID
from roadpulse.sources import tables


def test_stored_facts_are_known_whatever_their_ts(spark, sf0001, scratch_dir):
    fact = tables.fait_embouteillage(spark, sf0001).where(slot_of_id_temps("id_temps").isNotNull()) \
        .withColumn("id_vehicule", F.lit(UNKNOWN_VEHICLE_ID).cast("long")) \
        .withColumn("id_capteur", F.lit(SIMULATION_SENSOR_ID).cast("long"))
    # Made-up times: a third missing, a third 400 days late.
    late = F.timestamp_add("DAY", F.lit(400), slot_of_id_temps("id_temps"))
    kind = F.col("id_fait") % 3
    path = os.path.join(scratch_dir, "faits")
    write_weekly(fact.withColumn("ts", F.when(kind == 1, late).when(kind == 2, slot_of_id_temps("id_temps"))), path)
    load = fact.select("id_temps", "id_lieu", slot_of_id_temps("id_temps").alias("ts")).distinct()
    new = load.limit(1).withColumn("id_lieu", F.lit(-5).cast("long"))
    assert [r.id_lieu for r in not_yet_stored(load.unionByName(new), read_weekly(spark, path)).collect()] == [-5]


def test_readers_find_complete_marts_at_every_moment(spark, sf0001, scratch_dir, monkeypatch):
    fact, places = tables.fait_embouteillage(spark, sf0001), tables.dim_lieu(spark, sf0001)
    read = lambda: marts.read_mart(spark, scratch_dir, "vm_impact_meteo").agg(F.sum("nb_observations")).first()[0]
    marts.refresh_marts(spark, fact, places, scratch_dir, dt.datetime(2025, 1, 1))
    before, frames = read(), marts.mart_frames

    def watched(*args):
        for name, frame in frames(*args).items():
            assert read() == before
            yield name, frame
        raise RuntimeError("stopped before the switch")

    monkeypatch.setattr(marts, "mart_frames", lambda *args: type("Frames", (), {"items": lambda self: watched(*args)})())
    with pytest.raises(RuntimeError):
        marts.refresh_marts(spark, fact.limit(50), places, scratch_dir, dt.datetime(2025, 1, 2))
    assert read() == before
    monkeypatch.undo()
    marts.refresh_marts(spark, fact.limit(50), places, scratch_dir, dt.datetime(2025, 1, 3))
    assert read() <= 50


def test_merged_places_are_stored(spark, sf0001, scratch_dir):
    as_of = dt.date(2025, 1, 1)
    seg = loads.road_segments_load(spark, sf0001)
    first = os.path.join(scratch_dir, "lieux")
    merged = loads.merge_places_scd2(spark, seg, tables.table_path(sf0001, "dim_lieu"), as_of, first)
    written = spark.read.parquet(loads.changes_path(first))
    assert written.count() > 0
    changed = written.select("code_segment").distinct()
    assert merged.where("est_actif").join(changed, "code_segment").groupBy("code_segment").count().where("count <> 1").isEmpty()
    again = os.path.join(scratch_dir, "lieux2")
    loads.merge_places_scd2(spark, seg, first, as_of, again)
    assert spark.read.parquet(loads.changes_path(again)).isEmpty()
