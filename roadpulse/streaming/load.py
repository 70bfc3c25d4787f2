"""The fact load run continuously on the reading feed.

Each micro-batch classifies its readings, quarantines new rejects, and
turns usable readings into fact candidates. For each (slot, place) the fact
comes from the earliest received reading (then lowest id). Because readings
with the same arrival instant may be split across micro-batches, candidates
received at the latest arrival instant seen so far stay pending in the state
until a later instant arrives; earlier ones are final and appended. Outputs
and state are written per batch id and each batch reads the state of the
latest earlier batch, so replays and restarts neither lose nor repeat facts
or rejects.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.literals import ntz
from roadpulse.operators import facts as FA
from roadpulse.operators import readings as RD
from roadpulse.operators.weather import weather_hours
from roadpulse.plans.loads import (
    DEFAULT_AS_OF,
    DEFAULT_BATCH_ID,
    TRAFFIC_FACT_LOAD_SQL,
    places_with_new_segments,
    place_id_bound,
)
from roadpulse.rules import SIMULATION_SENSOR_ID, UNKNOWN_VEHICLE_ID
from roadpulse.session import warehouse_dir
from roadpulse.sources import tables
from roadpulse.streaming.feed import VersionedTable, feed_stream, run_until_caught_up

STREAM_FACT_COLUMNS = (
    "id_fait", "id_temps", "id_lieu", "id_vehicule", "id_evenement", "id_capteur", "volume_vehicules",
    "vitesse_moyenne_kmh", "vitesse_libre_kmh", "indice_congestion", "niveau_service",
    "delai_supplementaire_min", "longueur_bouchon_km", "flag_incident", "ts",
)


READINGS_PER_TASK = 500_000


def dealt(rows: DataFrame, readings: int, *keys: str) -> DataFrame:
    """Rows dealt by their keys over enough tasks for a batch of so many
    readings, so that a long feed makes more tasks and not larger ones."""
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(usual, readings // READINGS_PER_TASK + 1), *keys)


class StreamFactLoad:
    """``foreachBatch`` handler of the continuous fact load."""

    def __init__(self, spark: SparkSession, workdir: str, places: DataFrame, weather: DataFrame,
                 stored_facts: DataFrame, place_bound: int, batch_label: str = DEFAULT_BATCH_ID):
        self.spark = spark
        self.place_bound = place_bound
        self.places = places
        self.weather = weather
        self.stored = stored_facts.where(
            (F.col("id_vehicule") == UNKNOWN_VEHICLE_ID) & (F.col("id_capteur") == SIMULATION_SENSOR_ID)
        ).select("id_temps", "id_lieu")
        self.label = batch_label
        self.facts = VersionedTable(spark, os.path.join(workdir, "faits"))
        self.quarantine = VersionedTable(spark, os.path.join(workdir, "quarantaine"))
        self.pending = VersionedTable(spark, os.path.join(workdir, "etat_en_attente"))
        self.meta = VersionedTable(spark, os.path.join(workdir, "etat_meta"))
        self._stored_facts = stored_facts

    def _meta(self, batch_id: int) -> tuple:
        m = self.meta.latest(batch_id)
        row = m.first() if m is not None else None
        if row is not None:
            return row["id_base"], row["borne_lieu"], row["r"]
        # Fixed at the first batch so that ids stay the same across restarts.
        id_base = self._stored_facts.agg(F.coalesce(F.max("id_fait"), F.lit(0))).first()[0]
        return int(id_base), int(self.place_bound), None

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        id_base, bound, r_old = self._meta(batch_id)
        # The batch's time span bounds every comparison with earlier output:
        # a re-sent reading has the same date_heure, a fact the same slot, so
        # earlier files outside the span are skipped by their min/max stats.
        span = batch.agg(F.min("date_heure").alias("lo"), F.max("date_heure").alias("hi"),
                         F.max("recu_le").alias("recu"), F.count("*").alias("lectures")).first()
        classified = RD.classify(dealt(batch, span["lectures"], "id_lecture"), self.places).persist()
        rejects = RD.rejects_frame(classified)
        earlier_rejects = self.quarantine.all(batch_id)
        if earlier_rejects is not None and span["lo"] is not None:
            earlier_rejects = earlier_rejects.where(F.col("date_heure").between(span["lo"], span["hi"]))
            rejects = rejects.join(earlier_rejects.select("id_lecture"), "id_lecture", "left_anti")
        self.quarantine.write(rejects, batch_id)

        cand = FA.candidate_facts(classified, self.weather)
        pending = self.pending.latest(batch_id)
        if pending is not None:
            cand = cand.unionByName(pending)
        chosen = FA.first_received(dealt(cand, span["lectures"], "id_temps", "id_lieu"))
        done = self.stored
        emitted = self.facts.all(batch_id)
        if emitted is not None:
            done = done.unionByName(emitted.select("id_temps", "id_lieu"))
        keys = chosen.agg(F.min("id_temps").alias("lo"), F.max("id_temps").alias("hi")).first()
        if keys["lo"] is not None:
            done = done.where(F.col("id_temps").between(keys["lo"], keys["hi"]))
        chosen = chosen.join(done, ["id_temps", "id_lieu"], "left_anti").persist()

        r_new = max([r for r in (r_old, span["recu"]) if r is not None], default=None)
        if r_new is None:
            final, still = chosen.limit(0), chosen.limit(0)
        else:
            final = chosen.where(F.col("recu_le") < ntz(r_new))
            still = chosen.where(F.col("recu_le") >= ntz(r_new))
        self.facts.write(FA.fact_rows(final, self.label, id_base, bound), batch_id)
        self.pending.write(still, batch_id)
        self.meta.write(spark.createDataFrame([(id_base, bound, r_new)],
                                              "id_base long, borne_lieu long, r timestamp_ntz"), batch_id)
        chosen.unpersist()
        classified.unpersist()

    def result(self, final: bool = True) -> DataFrame:
        """Appended facts, plus (``final``) the pending ones once the whole
        feed has arrived."""
        facts = self.facts.all()
        out = facts.drop("batch") if facts is not None else None
        if final:
            meta = self.meta.latest()
            if meta is not None:
                row = meta.first()
                pending = self.pending.latest()
                if pending is not None:
                    rows = FA.fact_rows(pending, self.label, row["id_base"], row["borne_lieu"])
                    out = rows if out is None else out.unionByName(rows)
        return out

    def rejects(self) -> DataFrame:
        q = self.quarantine.all()
        return q.drop("batch") if q is not None else None


def readings_stream_load(spark: SparkSession, root: str) -> DataFrame:
    """Run the continuous fact load over the feed of ``root`` until caught up
    and return the facts it produced."""
    work = os.path.join(warehouse_dir(spark), "flux", "chargement", uuid.uuid4().hex)
    places = places_with_new_segments(spark, root, DEFAULT_AS_OF).cache()
    weather = weather_hours(tables.weather_payloads(spark, root)).cache()
    job = StreamFactLoad(spark, work, places, weather, tables.fait_embouteillage(spark, root),
                         place_id_bound(spark, root))
    run_until_caught_up(feed_stream(spark, root, "traffic_readings.parquet"), job,
                        os.path.join(work, "checkpoint"))
    return job.result().select(*STREAM_FACT_COLUMNS)


# The final facts equal those of the batch load over the whole feed.
READINGS_STREAM_LOAD_SQL = "SELECT " + ", ".join(STREAM_FACT_COLUMNS) + f" FROM ({TRAFFIC_FACT_LOAD_SQL})"
