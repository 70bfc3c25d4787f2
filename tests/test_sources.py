"""CSV round trip, appends and the enriched calendar."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from roadpulse.operators.calendar_dim import calendar_dimension, calendar_enriched
from roadpulse.sources import files, tables
from roadpulse.sources.schemas import TRAFFIC_READINGS


def test_csv_round_trip(spark, sf0001, scratch_dir):
    readings = tables.traffic_readings(spark, sf0001)
    path = os.path.join(scratch_dir, "lectures_csv")
    files.write_csv(readings, path)
    back = files.read_csv(spark, path, TRAFFIC_READINGS)
    assert back.exceptAll(readings).count() == 0 and readings.exceptAll(back).count() == 0


def test_append_keeps_duplicates(spark, sf0001, scratch_dir):
    edges = tables.road_edges(spark, sf0001)
    path = os.path.join(scratch_dir, "edges")
    files.append_table(edges, path)
    files.append_table(edges, path)
    assert spark.read.parquet(path).count() == 2 * edges.count()
    assert files.union_batches(edges, edges, edges).count() == 3 * edges.count()


def test_enriched_calendar_categories(spark):
    cal = calendar_enriched(calendar_dimension(spark, created_at=dt.datetime(2025, 1, 1)))
    assert "semaine_annee" not in cal.columns and "categorie_temporelle" in cal.columns
    row = cal.where(F.col("id_temps") == 202401150730).first()
    assert row.categorie_temporelle == "Pointe semaine"
    row = cal.where(F.col("id_temps") == 202401131200).first()
    assert row.categorie_temporelle == "Weekend creux"
