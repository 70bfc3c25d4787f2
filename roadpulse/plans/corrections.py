"""Corrections of a stored, weekly partitioned fact: gaps filled with marked
facts, and weather events brought in line with what was measured."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.calendar import slot_of_id_temps
from roadpulse.functions.literals import epoch_micros, floor_time, ntz
from roadpulse.operators.facts import event_id_of
from roadpulse.operators.gaps import MEASURES, interpolated_slots
from roadpulse.operators.places import max_id
from roadpulse.plans.loads import DEFAULT_LOAD_TIME
from roadpulse.plans.marts import mart_weather_frame
from roadpulse.plans.storage import PARTITION_COLUMN, read_weekly, replace_buckets, write_weekly
from roadpulse.plans.weather import weather_gap_fill
from roadpulse.rules import DEFAULT_RULES, EVENT_ID_OF_CONDITION, SIMULATION_SENSOR_ID, UNKNOWN_VEHICLE_ID
from roadpulse.session import warehouse_dir
from roadpulse.sources import tables
from roadpulse.sources.schemas import FAIT_EMBOUTEILLAGE

FILL_BATCH = "INTERPOLATION"


def _copy_of_fact(spark: SparkSession, root: str, name: str) -> str:
    path = os.path.join(warehouse_dir(spark), name, uuid.uuid4().hex, "fait_embouteillage")
    write_weekly(tables.fait_embouteillage(spark, root), path)
    return path


# --- gaps ----------------------------------------------------------------------

def append_interpolated(spark: SparkSession, fact_path: str, limit: int = 11, loaded_at: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Append facts for the short gaps of a stored fact, marked as missing data,
    and return them unrounded. A second run finds no such gaps."""
    stored = read_weekly(spark, fact_path)
    staged = os.path.join(os.path.dirname(fact_path), "interpolation", uuid.uuid4().hex)
    interpolated_slots(stored, limit).write.parquet(staged)
    rows = spark.read.parquet(staged)
    since = F.floor((epoch_micros(F.col("ts")) - epoch_micros(ntz(DEFAULT_RULES.calendar_start))) / (DEFAULT_RULES.slot_minutes * 60_000_000))
    values = {
        "id_fait": F.lit(max_id(stored, "id_fait") + 1) + since * F.lit(max_id(stored, "id_lieu") + 1) + F.coalesce("id_lieu", F.lit(0)),
        "id_vehicule": F.lit(UNKNOWN_VEHICLE_ID), "id_capteur": F.lit(SIMULATION_SENSOR_ID), "id_trajet": F.lit(None),
        "flag_incident": F.lit(False), "date_chargement": ntz(loaded_at), "batch_id": F.lit(FILL_BATCH),
        "volume_vehicules": F.round("volume_vehicules"),
    }
    facts = rows.select(*(values.get(f.name, F.col(f.name) if f.name in rows.columns else None).cast(f.dataType).alias(f.name)
                          for f in FAIT_EMBOUTEILLAGE))
    write_weekly(facts, fact_path, mode="append")
    return rows


def fact_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """Fill the short gaps of a copy of the fact and return the filled slots."""
    rows = append_interpolated(spark, _copy_of_fact(spark, root, "faits_completes"))
    return rows.select("id_lieu", "id_temps", "indice_congestion", "vitesse_moyenne_kmh", "volume_vehicules", "niveau_service",
                       "flag_donnee_manquante")


# --- weather -------------------------------------------------------------------

def with_measured_weather(fact: DataFrame, hours: DataFrame) -> DataFrame:
    """Add ``heure`` and ``evenement``, the event of a fact whose event comes
    from the weather; null for other facts, slots and hours."""
    known = hours.select(F.col("date_heure").alias("heure"), event_id_of(F.col("condition_meteo")).alias("evenement"))
    from_weather = F.col("id_evenement").isin(*sorted(set(EVENT_ID_OF_CONDITION.values())))
    return fact.withColumn("heure", F.when(from_weather, floor_time(slot_of_id_temps("id_temps"), 3600))).join(known, "heure", "left")


def correct_weather(spark: SparkSession, fact_path: str, hours: DataFrame, mart_path: str) -> DataFrame:
    """Correct the weather events of a stored fact and its weather mart.

    Only weekly buckets with a correction are written again: to a new place
    first, then over the old ones. Returns the corrections.
    """
    folder = os.path.join(os.path.dirname(fact_path), "corrections", uuid.uuid4().hex)
    compared = with_measured_weather(read_weekly(spark, fact_path), hours)
    compared.where("evenement <> id_evenement").select(
        "id_fait", "heure", F.col("id_evenement").alias("id_evenement_avant"), F.col("evenement").alias("id_evenement"), PARTITION_COLUMN) \
        .write.parquet(os.path.join(folder, "liste"))
    changes = spark.read.parquet(os.path.join(folder, "liste"))
    if not changes.isEmpty():
        touched = changes.select(F.col(PARTITION_COLUMN).alias("touched")).distinct()
        compared.join(touched, F.col(PARTITION_COLUMN).eqNullSafe(F.col("touched")), "left_semi") \
            .withColumn("id_evenement", F.coalesce("evenement", "id_evenement")).drop("heure", "evenement") \
            .write.partitionBy(PARTITION_COLUMN).parquet(os.path.join(folder, "semaines"))
        replace_buckets(spark, os.path.join(folder, "semaines"), fact_path)
    mart_weather_frame(read_weekly(spark, fact_path)).write.mode("overwrite").parquet(mart_path)
    return changes.drop(PARTITION_COLUMN)


def fact_weather_correction(spark: SparkSession, root: str) -> DataFrame:
    """Correct a copy of the fact by the weather known now, and list what changed."""
    path = _copy_of_fact(spark, root, "faits_meteo_corrigee")
    return correct_weather(spark, path, weather_gap_fill(spark, root), os.path.join(os.path.dirname(path), "vm_impact_meteo"))
