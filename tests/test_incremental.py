"""The incremental hourly mart equals a full recomputation after an update."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from roadpulse.plans import analysis, marts
from roadpulse.sources import tables


def test_update_touched_dates_only(spark, sf001, scratch_dir):
    fact = tables.fait_embouteillage(spark, sf001)
    places = tables.dim_lieu(spark, sf001)
    batch = analysis.latest_batch(fact)
    before = fact.where(~F.coalesce(F.col("batch_id") == F.lit(batch), F.lit(False)))
    path = os.path.join(scratch_dir, "vm_trafic_horaire")
    marts.mart_hourly_frame(before, places).write.partitionBy("date_complete").parquet(path)
    touched = analysis.touched_dates(fact, batch)
    untouched_before = spark.read.parquet(path).join(touched, "date_complete", "left_anti").collect()
    rows = analysis.update_hourly_mart(spark, fact, places, batch, path)
    assert rows.join(touched, "date_complete", "left_anti").count() == 0
    stored = spark.read.parquet(path)
    full = marts.mart_hourly_frame(fact, places)
    cols = full.columns
    assert stored.select(*cols).exceptAll(full).count() == 0 and full.exceptAll(stored.select(*cols)).count() == 0
    after = spark.read.parquet(path).join(touched, "date_complete", "left_anti").collect()
    assert sorted(map(tuple, after)) == sorted(map(tuple, untouched_before))
