"""Short gaps in the places' series, filled on a straight line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.calendar import id_temps_of, slot_of_id_temps
from roadpulse.functions.literals import epoch_micros, from_epoch_micros
from roadpulse.functions.measures import service_level
from roadpulse.operators.star import MEASURE_SCALE
from roadpulse.rules import DEFAULT_RULES

MEASURES = ("volume_vehicules", *MEASURE_SCALE)
_SLOT = DEFAULT_RULES.slot_minutes * 60_000_000


def interpolated_slots(fact: DataFrame, limit: int = 11) -> DataFrame:
    """A row for each missing slot of a place where at most ``limit`` are
    missing between two known ones: ``id_lieu``, ``id_temps``, ``ts``, every
    measure between the two slots' means, the event of the earlier one and the
    level of service.

    Facts are reduced to one row a place and slot first. The window then holds
    the slots of one place, at most one row for every five minutes.
    """
    slots = fact.withColumn("slot", slot_of_id_temps("id_temps")).where("slot is not null") \
        .groupBy("id_lieu", F.floor(epoch_micros(F.col("slot")) / _SLOT).alias("n")).agg(
            F.min("id_evenement").alias("id_evenement"),
            F.struct(*((F.sum(m).cast("double") / F.count(m)).alias(m) for m in MEASURES)).alias("a"))
    order = Window.partitionBy("id_lieu").orderBy("n")
    gaps = slots.withColumn("b", F.lead("a").over(order)).withColumn("steps", F.lead("n").over(order) - F.col("n")) \
        .where(F.col("steps").between(2, limit + 1)) \
        .withColumn("step", F.explode(F.sequence(F.lit(1).cast("long"), F.col("steps") - 1)))
    on_line = lambda m: F.col(f"a.{m}") + (F.col(f"b.{m}") - F.col(f"a.{m}")) * F.col("step") / F.col("steps")
    ts = from_epoch_micros((F.col("n") + F.col("step")) * _SLOT)
    return gaps.select("id_lieu", id_temps_of(ts).alias("id_temps"), ts.alias("ts"), "id_evenement", *(on_line(m).alias(m) for m in MEASURES)) \
        .withColumn("niveau_service", service_level(F.round("indice_congestion", 4))) \
        .withColumn("flag_donnee_manquante", F.lit(True))
