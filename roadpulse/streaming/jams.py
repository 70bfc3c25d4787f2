"""Traffic jams followed live from the reading feed.

A slot can still change until the watermark has passed it, and a jam can still
grow until the slot after it is past too. Only the slots of such jams are kept
between micro-batches. The watermark moves with the whole feed, so a jam also
ends when its own place sends nothing more.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions.literals import ntz
from roadpulse.operators import readings as RD
from roadpulse.operators.episodes import episodes_from_slots, slot_number
from roadpulse.plans.loads import places_with_new_segments
from roadpulse.rules import DEFAULT_RULES, SATURATION_INDEX
from roadpulse.session import warehouse_dir
from roadpulse.streaming.feed import FeedJob, VersionedTable, feed_stream, run_until_caught_up

OPEN_FOR = dt.timedelta(hours=2)
JAMS = ("id_lieu bigint, debut timestamp_ntz, fin timestamp_ntz, nb_creneaux bigint, indice_max double, "
        "nb_incidents bigint")


def is_saturated() -> Column:
    return F.col("indice_max") >= SATURATION_INDEX


def measured_slots(readings: DataFrame, places: DataFrame) -> DataFrame:
    """(id_lieu, slot, indice_max, nb_incidents) of readings on a 5-minute slot
    that have a place and a usable measure."""
    slot = RD.slot_of(F.col("date_heure"))
    r = RD.measured(RD.with_place(readings.select(*RD.JUDGED_BY, "flag_incident"), places))
    return r.select("id_lieu", slot.alias("slot"), "indice_congestion", "flag_incident") \
        .where(F.minute("slot") % DEFAULT_RULES.slot_minutes == 0) \
        .groupBy("id_lieu", "slot").agg(
            F.max("indice_congestion").alias("indice_max"),
            F.count_if(F.coalesce("flag_incident", F.lit(False))).alias("nb_incidents"))


class JamFeedJob(FeedJob):
    """Writes each jam once, when it has ended for good, and keeps the others' slots."""

    def __init__(self, spark: SparkSession, workdir: str, places: DataFrame):
        super().__init__(spark, workdir)
        self.places = places
        self.open = VersionedTable(spark, os.path.join(workdir, "etat_creneaux"))
        self.ended = VersionedTable(spark, os.path.join(workdir, "bouchons_termines"))

    def fold(self, kept: DataFrame, floor: dt.datetime | None, batch_id: int) -> None:
        slots = measured_slots(kept, self.places)
        earlier = self.open.latest(batch_id)
        if earlier is not None:
            slots = earlier.unionByName(slots).groupBy("id_lieu", "slot").agg(
                F.max("indice_max").alias("indice_max"), F.sum("nb_incidents").alias("nb_incidents"))
        in_order = Window.partitionBy("id_lieu", "sature").orderBy("n")
        slots = slots.withColumn("n", slot_number(F.col("slot"))).withColumn("sature", is_saturated()) \
            .withColumn("suite", F.col("n") - F.row_number().over(in_order))
        last = F.when(F.col("sature"), F.max("slot").over(Window.partitionBy("id_lieu", "sature", "suite"))).otherwise(F.col("slot"))
        after = F.timestamp_add("MINUTE", F.lit(2 * DEFAULT_RULES.slot_minutes), last)
        slots = slots.withColumn("passe", after <= ntz(floor) if floor is not None else F.lit(False)).persist()
        self.ended.write(episodes_from_slots(slots.where("passe AND sature")), batch_id)
        self.open.write(slots.where("NOT passe").select("id_lieu", "slot", "indice_max", "nb_incidents"), batch_id)
        slots.unpersist()

    def result(self) -> DataFrame:
        """Every jam so far. One is open if it lasted until two hours before the
        latest reading or longer."""
        ended, slots = self.ended.all(), self.open.latest()
        if ended is None or slots is None:
            return self.spark.createDataFrame([], JAMS + ", etat string")
        growing = episodes_from_slots(slots.where(is_saturated()).withColumn("n", slot_number(F.col("slot"))))
        _, *latest = self._previous_frontier()
        latest = max((t for t in latest if t is not None), default=None)
        is_open = F.col("fin") >= ntz(latest - OPEN_FOR) if latest else F.lit(False)
        return ended.drop("batch").unionByName(growing) \
            .withColumn("etat", F.when(is_open, "ouvert").otherwise("clos"))


def live_jam_states(spark: SparkSession, root: str) -> DataFrame:
    """Follow the jams of the feed of ``root`` until caught up, and return them
    all with their state."""
    work = os.path.join(warehouse_dir(spark), "flux", "bouchons", uuid.uuid4().hex)
    job = JamFeedJob(spark, work, places_with_new_segments(spark, root).cache())
    run_until_caught_up(feed_stream(spark, root, "traffic_readings.parquet"), job, os.path.join(work, "checkpoint"))
    return job.result()
