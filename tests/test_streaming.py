"""Streaming jobs: the final result equals a brute-force reading of the
rules, whatever the micro-batch split, and a restart repeats nothing."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from collections import defaultdict

from pyspark.sql import functions as F

from roadpulse.operators.readings import reading_places
from roadpulse.operators.weather import weather_hours
from roadpulse.plans import loads
from roadpulse.sources import tables
from roadpulse.sources.schemas import TRAFFIC_READINGS
from roadpulse.streaming import feed, jams, monitors
from roadpulse.streaming.feed import feed_stream, run_until_caught_up
from roadpulse.streaming.load import STREAM_FACT_COLUMNS, StreamFactLoad

LATE = dt.timedelta(hours=2)


def _brute_kept(rows):
    """rows: readings as dicts; the feed's keep rules written out directly."""
    rows = [r for r in rows if r["date_heure"] <= r["recu_le"]]
    rows.sort(key=lambda r: r["recu_le"])
    kept, seen = [], set()
    best_before = None  # largest date_heure of strictly earlier arrivals
    i = 0
    while i < len(rows):
        j = i
        while j < len(rows) and rows[j]["recu_le"] == rows[i]["recu_le"]:
            j += 1
        for r in rows[i:j]:
            late = best_before is not None and r["date_heure"] < best_before - LATE
            if not late and r["id_lecture"] not in seen:
                seen.add(r["id_lecture"])
                kept.append(r)
        top = max(r["date_heure"] for r in rows[i:j])
        best_before = top if best_before is None else max(best_before, top)
        i = j
    return kept


def _brute_hourly(rows):
    out = defaultdict(lambda: [0, 0, 0, 0.0, 0, 0])
    for r in _brute_kept(rows):
        k = (r["code_segment"], r["date_heure"].replace(minute=0, second=0, microsecond=0))
        a = out[k]
        a[0] += 1
        if r["volume_vehicules"] is not None:
            a[1] += r["volume_vehicules"]
            a[2] += 1
        if r["indice_congestion"] is not None and r["indice_congestion"] > 0:
            a[3] += r["indice_congestion"]
            a[4] += 1
        if r["flag_incident"]:
            a[5] += 1
    return {k: (a[0], a[1] if a[2] else None, (a[3] / a[4]) if a[4] else None, a[5]) for k, a in out.items()}


def _as_dict(df):
    return {(r.code_segment, r.heure_debut): (r.nb_lectures, r.volume_total, r.indice_moyen, r.nb_incidents)
            for r in df.collect()}


def _same(a, b):
    assert set(a) == set(b)
    for k in a:
        x, y = a[k], b[k]
        assert x[0] == y[0] and x[1] == y[1] and x[3] == y[3], (k, x, y)
        assert (x[2] is None and y[2] is None) or abs(x[2] - y[2]) < 1e-9, (k, x, y)


def _deliver(part_dir, feed_dir, i):
    """Copy part ``i`` into the feed folder, stamped as arriving i seconds
    after the first part (the file source takes files in arrival order)."""
    src = [f for f in os.listdir(part_dir) if f.endswith(".parquet")][0]
    dst = os.path.join(feed_dir, f"traffic_readings_{i:02d}.parquet")
    shutil.copy(os.path.join(part_dir, src), dst)
    stamp = 1_700_000_000 + 10 * i
    os.utime(dst, (stamp, stamp))


def _split_feed(spark, root, folder, parts):
    """Write the feed as ``parts`` files in arrival order (a test copy of the
    feed, cut at arrival instants so later files arrive later)."""
    r = tables.traffic_readings(spark, root)
    ordered = r.withColumn("k", F.unix_micros(F.col("recu_le").cast("timestamp")))
    qs = ordered.approxQuantile("k", [i / parts for i in range(1, parts)], 0.0)
    edges = [float("-inf"), *qs, float("inf")]
    paths = []
    for i in range(parts):
        part = ordered.where((F.col("k") > edges[i]) & (F.col("k") <= edges[i + 1])).drop("k")
        p = os.path.join(folder, f"part{i:02d}")
        part.coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_hourly_monitor_matches_rules(spark, sf0001):
    got = _as_dict(monitors.streaming_segment_hourly(spark, sf0001))
    rows = [r.asDict() for r in tables.traffic_readings(spark, sf0001).collect()]
    _same(got, _brute_hourly(rows))


def test_saturation_alerts_match_rules(spark, sf001):
    got = {(r.code_segment, r.debut): (r.nb_lectures, r.indice_moyen)
           for r in monitors.streaming_saturation_alerts(spark, sf001).collect()}
    index = {r.id_lecture: r.indice_congestion for r in loads.reading_measures(spark, sf001).collect()}
    windows = defaultdict(list)
    for r in _brute_kept([r.asDict() for r in tables.traffic_readings(spark, sf001).collect()]):
        if r["id_lecture"] in index:
            t = r["date_heure"]
            start = t.replace(minute=t.minute - t.minute % 15, second=0, microsecond=0)
            windows[(r["code_segment"], start)].append(index[r["id_lecture"]])
    exp = {k: (len(v), sum(v) / len(v)) for k, v in windows.items() if sum(v) / len(v) >= 2.5}
    assert set(got) == set(exp)
    for k in exp:
        assert got[k][0] == exp[k][0] and abs(got[k][1] - exp[k][1]) < 1e-9


def test_hourly_monitor_in_batches_with_restart(spark, sf0001, scratch_dir):
    parts = _split_feed(spark, sf0001, os.path.join(scratch_dir, "src"), 4)
    feed_dir = os.path.join(scratch_dir, "feed")
    os.makedirs(feed_dir)
    work = os.path.join(scratch_dir, "work")
    ckpt = os.path.join(work, "checkpoint")
    job = monitors.hourly_job(spark, work)
    def arrive(i):
        _deliver(parts[i], feed_dir, i)

    arrive(0)
    arrive(1)
    run_until_caught_up(feed_stream(spark, feed_dir, max_files=1), job, ckpt)
    # Stop, then more files arrive and the job restarts from its checkpoint.
    arrive(2)
    arrive(3)
    job2 = monitors.hourly_job(spark, work)
    run_until_caught_up(feed_stream(spark, feed_dir, max_files=1), job2, ckpt)
    got = _as_dict(monitors.hourly_result(job2))
    rows = [r.asDict() for r in tables.traffic_readings(spark, sf0001).collect()]
    _same(got, _brute_hourly(rows))


def _plain_jams(readings, measures):
    """Jams of kept readings; ``measures``: place and index by reading."""
    slots = defaultdict(list)
    for r in readings:
        t = r["date_heure"].replace(second=0, microsecond=0)
        if r["id_lecture"] in measures and t.minute % 5 == 0:
            place, index = measures[r["id_lecture"]]
            slots[place, t].append((index, bool(r["flag_incident"])))
    slots = {k: v for k, v in slots.items() if max(v)[0] >= 2.5}
    step, out = dt.timedelta(minutes=5), {}
    for place, t in slots:
        if (place, t - step) not in slots:
            run = []
            while (place, t + len(run) * step) in slots:
                run.append(slots[place, t + len(run) * step])
            out[place, t] = (t + len(run) * step, len(run), max(i for s in run for i, _ in s), sum(f for s in run for _, f in s))
    return out


def _jams(df):
    return {(r.id_lieu, r.debut): (r.fin, r.nb_creneaux, r.indice_max, r.nb_incidents) for r in df.collect()}


def test_live_jams_in_batches_with_restart(spark, sf0001, scratch_dir):
    parts = _split_feed(spark, sf0001, os.path.join(scratch_dir, "src"), 4)
    feed_dir, work = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "work")
    os.makedirs(feed_dir)
    places = loads.places_with_new_segments(spark, sf0001).cache()
    for arriving in (parts[:2], parts[2:]):  # the second job continues where the first stopped
        for p in arriving:
            _deliver(p, feed_dir, parts.index(p))
        job = jams.JamFeedJob(spark, work, places)
        run_until_caught_up(feed_stream(spark, feed_dir, max_files=1), job, os.path.join(work, "checkpoint"))
    kept = _brute_kept([r.asDict() for r in tables.traffic_readings(spark, sf0001).collect()])
    measures = {r.id_lecture: (r.id_lieu, r.indice_congestion) for r in loads.reading_measures(spark, sf0001).collect()}
    assert _jams(job.result()) == _plain_jams(kept, measures)
    assert job.result().count() == len(_jams(job.result()))


def test_a_jam_ends_although_its_place_falls_silent(spark, sf0001, scratch_dir):
    places = loads.places_with_new_segments(spark, sf0001).cache()
    (silent, silent_id), (other, other_id) = [
        (r.code_segment, r.id_lieu) for r in reading_places(places).orderBy("id_lieu").limit(2).collect()]
    start = dt.datetime(2024, 5, 6, 8)

    def reading(i, code, minutes, index):  # made up for the test
        t = start + dt.timedelta(minutes=minutes)
        return (i, t, code, 10, index, None, i == 2, "L", t + dt.timedelta(seconds=i))

    batches = [[reading(1, silent, 0, 3.0), reading(2, silent, 10, 4.0), reading(3, other, 10, 1.0)],
               [reading(4, silent, 5, 2.6), reading(5, other, 60, 1.0)],  # joins both slots into one jam
               [reading(6, other, 200, 3.0), reading(7, other, 205, 3.0)], [reading(5, other, 60, 1.0)]]
    job = jams.JamFeedJob(spark, scratch_dir, places)
    assert job.result().count() == 0
    states = []
    for i, batch in enumerate(batches):
        for _ in range(2):  # a repeated batch changes nothing
            job.process(spark.createDataFrame(batch, TRAFFIC_READINGS), i)
        states.append({(r.id_lieu, r.debut, r.nb_creneaux, r.nb_incidents, r.etat) for r in job.result().collect()})
    jam, later = (silent_id, start, 3, 1), (other_id, start + dt.timedelta(minutes=200), 2, 0)
    assert states[1:] == [{(*jam, "ouvert")}, {(*jam, "clos"), (*later, "ouvert")}, {(*jam, "clos"), (*later, "ouvert")}]
    assert [r.id_lieu for r in job.ended.all().collect()] == [silent_id]


def test_stream_fact_load_equals_batch_load(spark, sf0001, scratch_dir):
    parts = _split_feed(spark, sf0001, os.path.join(scratch_dir, "src"), 3)
    feed_dir = os.path.join(scratch_dir, "feed")
    os.makedirs(feed_dir)
    for i, p in enumerate(parts):
        _deliver(p, feed_dir, i)
    places = loads.places_with_new_segments(spark, sf0001, loads.DEFAULT_AS_OF)
    weather = weather_hours(tables.weather_payloads(spark, sf0001))
    work = os.path.join(scratch_dir, "work")
    job = StreamFactLoad(spark, work, places, weather, tables.fait_embouteillage(spark, sf0001),
                         loads.place_id_bound(spark, sf0001))
    run_until_caught_up(feed_stream(spark, feed_dir, max_files=1), job, os.path.join(work, "ckpt"))
    # A second run on the same input with the same checkpoint adds nothing.
    run_until_caught_up(feed_stream(spark, feed_dir, max_files=1), job, os.path.join(work, "ckpt"))
    got = job.result().select(*STREAM_FACT_COLUMNS)
    exp = loads.traffic_fact_load(spark, sf0001).select(*STREAM_FACT_COLUMNS)
    assert got.count() == exp.count()
    assert got.exceptAll(exp).count() == 0
    rej = job.rejects()
    assert rej.count() == rej.select("id_lecture").distinct().count()
    assert rej.count() == loads.reading_rejects(spark, sf0001).count()


def test_feed_reads_a_folder_of_part_files(spark, sf0001, scratch_dir):
    readings = tables.traffic_readings(spark, sf0001)
    readings.repartition(3).write.parquet(os.path.join(scratch_dir, "traffic_readings.parquet"))
    query = feed.feed_stream(spark, scratch_dir, "traffic_readings.parquet").writeStream.format("memory") \
        .queryName("parts").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("parts").count() == readings.count()


def test_latest_state_can_be_empty(spark, scratch_dir):
    table = feed.VersionedTable(spark, os.path.join(scratch_dir, "state"))
    assert table.latest() is None
    table.write(spark.range(3), 0)
    table.write(spark.range(0), 1)
    assert table.latest().count() == 0 and table.latest(1).count() == 3


def test_feed_schema_is_explicit():
    assert [f.name for f in TRAFFIC_READINGS.fields][0] == "id_lecture"
