"""Queries that update a table leave it stored, and return what is stored."""

from __future__ import annotations

import os
from pathlib import Path
from roadpulse.plans import analysis, marts, storage
from roadpulse.session import warehouse_dir
from roadpulse.sources import tables


def _run(spark, query, root, folder):
    """The query's rows and the one folder that it adds to ``folder``."""
    base = Path(warehouse_dir(spark).removeprefix("file:")) / folder
    earlier = set(base.glob("*"))
    rows = query(spark, root)
    new, = set(base.glob("*")) - earlier
    return rows, str(new)


def _same(a, b) -> bool:
    b = b.select(a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_backfilled_fact_is_stored(spark, sf0001):
    rows, path = _run(spark, storage.fact_timestamp_backfill, sf0001, "fait_ts_corrige")
    fact, stored = tables.fait_embouteillage(spark, sf0001), spark.read.parquet(path)
    assert stored.columns == fact.columns and _same(fact.drop("ts"), stored.drop("ts"))
    assert _same(rows.select("id_fait", "ts"), stored.select("id_fait", "ts"))


def test_hourly_mart_is_stored_whole(spark, sf0001):
    _, path = _run(spark, analysis.incremental_hourly_mart_update, sf0001, "marts_incrementales/vm_trafic_horaire")
    full = marts.mart_hourly_frame(tables.fait_embouteillage(spark, sf0001), tables.dim_lieu(spark, sf0001))
    assert _same(full, spark.read.parquet(path))
