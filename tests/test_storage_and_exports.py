"""Weekly fact storage, compaction, JSON export and positions."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from roadpulse.operators.ordering import positions
from roadpulse.operators.partitions import bucket_start, partition_ranges
from roadpulse.plans import dashboard, storage
from roadpulse.sources import tables
from roadpulse.sources.schemas import FAIT_EMBOUTEILLAGE


def _digest(folder):
    out = {}
    for dirpath, _, files in os.walk(folder):
        for f in files:
            if f.endswith(".parquet"):
                with open(os.path.join(dirpath, f), "rb") as fh:
                    out[os.path.relpath(os.path.join(dirpath, f), folder)] = hashlib.sha256(fh.read()).hexdigest()
    return out


def test_weekly_write_round_trip_and_pruning(spark, sf001, scratch_dir):
    fact = tables.fait_embouteillage(spark, sf001)
    path = os.path.join(scratch_dir, "fait")
    storage.write_weekly(fact, path)
    back = storage.read_weekly(spark, path)
    cols = [f.name for f in FAIT_EMBOUTEILLAGE.fields]
    assert back.select(*cols).exceptAll(fact).count() == 0 and fact.exceptAll(back.select(*cols)).count() == 0
    # Every fact sits in the bucket of its slot time, buckets start on Thursdays.
    wrong = back.where(F.col("ts").isNotNull() & (F.to_date(bucket_start(F.col("ts"))) != F.col("bucket_debut")))
    assert wrong.count() == 0
    assert back.where(F.col("bucket_debut").isNotNull() & (F.dayofweek("bucket_debut") != 5)).count() == 0
    window = storage.read_weekly(spark, path, dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 8))
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "bucket_debut" in plan
    exp = fact.where((F.col("ts") >= dt.datetime(2024, 3, 1)) & (F.col("ts") < dt.datetime(2024, 3, 8))).count()
    assert window.count() == exp


def test_compaction_rewrites_only_aged_buckets(spark, sf001, scratch_dir):
    fact = tables.fait_embouteillage(spark, sf001)
    live = os.path.join(scratch_dir, "live")
    storage.write_weekly(fact, live)
    as_of = dt.datetime(2024, 7, 1)
    before = _digest(live)
    rows = storage.compact_aged(spark, live, as_of, os.path.join(scratch_dir, "staged"))
    storage.replace_buckets(spark, os.path.join(scratch_dir, "staged"), live)
    after = _digest(live)
    limit = dt.date(2024, 7, 1) - dt.timedelta(days=37)
    for name, digest in before.items():
        bucket = name.split("/")[0]
        if bucket.startswith("bucket_debut=") and "__HIVE_DEFAULT" not in bucket:
            day = dt.date.fromisoformat(bucket.split("=")[1])
            if day > limit:
                assert after.get(name) == digest, name
    back = storage.read_weekly(spark, live)
    cols = [f.name for f in FAIT_EMBOUTEILLAGE.fields]
    assert back.select(*cols).exceptAll(fact).count() == 0 and back.count() == fact.count()
    # Positions follow place, time descending, id within each rewritten bucket.
    w = Window.partitionBy("bucket_debut").orderBy(F.col("id_lieu"), F.col("ts").desc(), F.col("id_fait"))
    exp = rows.withColumn("rn", F.row_number().over(w))
    assert exp.where(F.col("rn") != F.col("position")).count() == 0
    assert rows.count() == fact.where(F.col("ts").isNotNull()).where(
        F.to_date(bucket_start(F.col("ts"))) <= F.lit(limit)).count()


def test_partition_ranges_cover_facts(spark, sf001):
    fact = tables.fait_embouteillage(spark, sf001)
    r = partition_ranges(fact)
    assert r.agg(F.sum("nb_faits")).first()[0] == fact.where(F.col("ts").isNotNull()).count()
    first = r.first()
    assert first.nom == "bucket_" + first.bucket_debut.strftime("%Y%m%d")
    assert first.bucket_fin - first.bucket_debut == dt.timedelta(days=7)


def test_positions_match_row_number(spark):
    rows = [(g, i, (i * 37) % 11) for g in ("a", "b", "c") for i in range(200)]
    df = spark.createDataFrame(rows, "g string, i int, v int")
    got = positions(df, ["g"], [F.col("v").desc(), F.col("i")], partitions=7)
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("i"))
    exp = df.withColumn("position", F.row_number().over(w).cast("long"))
    assert got.exceptAll(exp).count() == 0 and got.count() == exp.count()


def test_positions_are_gapless_on_rows_beyond_the_range_sample(spark):
    df = spark.range(200_000).select("id", F.xxhash64("id").alias("v"), F.repeat(F.lit("x"), 50).alias("more"))
    got = positions(df, [], [F.col("v")], partitions=8)
    r = got.agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()
    assert tuple(r) == (1, 200_000, 200_000)


def test_full_overwrite_leaves_no_old_bucket(spark, sf001, scratch_dir):
    fact = tables.fait_embouteillage(spark, sf001)
    path = os.path.join(scratch_dir, "weekly")
    storage.write_weekly(fact.limit(1000), path)
    some = fact.where("id_temps < 202302010000").limit(45)
    n = some.count()
    storage.write_weekly(some, path)
    assert storage.read_weekly(spark, path).count() == n


def test_json_export_round_trips(spark, sf001):
    out = dashboard.dashboard_json_export(spark, sf001)
    recs = out.where(F.col("endpoint") == "top_roads").orderBy("position").collect()
    top = dashboard.top_roads(spark, sf001).collect()
    assert [r.position for r in recs] == list(range(1, len(top) + 1))
    for rec, row in zip(recs, top):
        assert json.loads(rec.record) == row.asDict()
    points = [json.loads(r.record) for r in out.where(F.col("endpoint") == "map_points").orderBy("position").collect()]
    assert points == [r.asDict() for r in dashboard.map_points(spark, sf001).collect()]
    kpi = json.loads(out.where(F.col("endpoint") == "global_kpis").first().record)
    assert kpi["total_mesures"] == tables.fait_embouteillage(spark, sf001).count()
