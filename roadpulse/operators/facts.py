"""Fact rows from usable readings, and the append-only fact load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.calendar import id_temps_of
from roadpulse.functions.literals import epoch_micros, floor_time, literal_map, ntz
from roadpulse.operators.readings import measured, slot_of
from roadpulse.rules import (
    DEFAULT_RULES,
    EVENT_ID_OF_CONDITION,
    MISSING_WEATHER_CONDITION,
    SIMULATION_SENSOR_ID,
    UNKNOWN_VEHICLE_ID,
    CityRules,
)

FACT_LOAD_COLUMNS = (
    "id_fait", "id_temps", "id_lieu", "id_vehicule", "id_evenement", "id_trajet", "id_capteur",
    "volume_vehicules", "volume_pce", "densite_vehicules_km", "vitesse_moyenne_kmh", "vitesse_libre_kmh",
    "indice_congestion", "niveau_service", "longueur_bouchon_km", "temps_parcours_min",
    "temps_reference_min", "delai_supplementaire_min", "flag_incident", "flag_donnee_manquante",
    "batch_id", "ts",
)


def event_id_of(condition) -> F.Column:
    return F.try_element_at(literal_map(EVENT_ID_OF_CONDITION), condition).cast("long")


def candidate_facts(classified: DataFrame, weather: DataFrame) -> DataFrame:
    """Usable readings as fact candidates: slot keys, weather event and measures.

    A reading whose hour has no weather row takes the missing-weather class.
    """
    usable = measured(classified.where(F.col("raison").isNull()))
    usable = usable.withColumn("ts", slot_of(F.col("date_heure"))) \
        .withColumn("heure_meteo", floor_time(F.col("date_heure"), 3600))
    w = weather.select(F.col("date_heure").alias("heure_meteo"), "condition_meteo")
    joined = usable.join(w, "heure_meteo", "left")
    cond = F.coalesce(F.col("condition_meteo"), F.lit(MISSING_WEATHER_CONDITION))
    return joined.select(
        "id_lecture", "recu_le", "ts",
        id_temps_of(F.col("ts")).alias("id_temps"),
        "id_lieu",
        event_id_of(cond).alias("id_evenement"),
        "volume_vehicules", "densite_vehicules_km", "vitesse_moyenne_kmh", "vitesse_libre_kmh",
        "indice_congestion", "niveau_service", "longueur_bouchon_km", "temps_parcours_min",
        "temps_reference_min", "delai_supplementaire_min",
        F.coalesce(F.col("flag_incident"), F.lit(False)).alias("flag_incident"),
    )


def first_received(candidates: DataFrame) -> DataFrame:
    """One candidate per (slot, place): the earliest received, then lowest id.

    A grouped ``min_by`` with partial aggregation: no window, no sort of a
    place's whole history, whatever the skew of a busy segment.
    """
    value_cols = [c for c in candidates.columns if c not in ("id_temps", "id_lieu")]
    g = candidates.groupBy("id_temps", "id_lieu").agg(
        F.min_by(F.struct(*value_cols), F.struct("recu_le", "id_lecture")).alias("r"))
    return g.select("id_temps", "id_lieu", "r.*")


def fact_rows(chosen: DataFrame, batch_id: str, id_base: int, place_bound: int,
              rules: CityRules = DEFAULT_RULES) -> DataFrame:
    """Warehouse fact rows at their stored precision.

    ``id_fait`` = ``id_base`` + 1 + slot number x ``place_bound`` + ``id_lieu``:
    unique per (slot, place), above every stored id, and a pure function of
    the row, so a recomputed partition yields the same ids.

    A measure too large for its column fails the load, as a database would,
    and is never stored as a null.
    """
    since = epoch_micros(F.col("ts")) - epoch_micros(ntz(rules.calendar_start))
    slot_no = F.floor(since / F.lit(rules.slot_minutes * 60 * 1_000_000)).cast("long")
    return chosen.select(
        (F.lit(id_base + 1) + slot_no * F.lit(place_bound) + F.col("id_lieu")).cast("long").alias("id_fait"),
        "id_temps", "id_lieu",
        F.lit(UNKNOWN_VEHICLE_ID).cast("long").alias("id_vehicule"),
        "id_evenement",
        F.lit(None).cast("long").alias("id_trajet"),
        F.lit(SIMULATION_SENSOR_ID).cast("long").alias("id_capteur"),
        F.col("volume_vehicules").cast("int").alias("volume_vehicules"),
        F.col("volume_vehicules").cast("decimal(10,2)").alias("volume_pce"),
        F.col("densite_vehicules_km").cast("decimal(10,3)").alias("densite_vehicules_km"),
        F.col("vitesse_moyenne_kmh").cast("decimal(8,2)").alias("vitesse_moyenne_kmh"),
        F.col("vitesse_libre_kmh").cast("decimal(8,2)").alias("vitesse_libre_kmh"),
        F.col("indice_congestion").cast("decimal(8,4)").alias("indice_congestion"),
        "niveau_service",
        F.col("longueur_bouchon_km").cast("decimal(8,3)").alias("longueur_bouchon_km"),
        F.col("temps_parcours_min").cast("decimal(8,2)").alias("temps_parcours_min"),
        F.col("temps_reference_min").cast("decimal(8,2)").alias("temps_reference_min"),
        F.col("delai_supplementaire_min").cast("decimal(8,2)").alias("delai_supplementaire_min"),
        "flag_incident",
        F.lit(False).alias("flag_donnee_manquante"),
        F.lit(batch_id).alias("batch_id"),
        "ts",
    )


def not_yet_stored(chosen: DataFrame, stored: DataFrame, slot_range: tuple | None = None) -> DataFrame:
    """Candidates whose (slot, place) has no stored fact of the load's vehicle
    class and sensor. Stored facts are read only within the batch's range of
    slot keys (given, or measured on the candidates), which prunes row groups:
    files of a weekly-partitioned fact each cover a short time. Its buckets are
    not used, as they follow ``ts``, which can be missing or wrong."""
    if slot_range is None:
        b = chosen.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
        slot_range = (b["lo"], b["hi"])
    lo, hi = slot_range
    if lo is None:
        return chosen.limit(0)
    cond = (F.col("id_vehicule") == UNKNOWN_VEHICLE_ID) & (F.col("id_capteur") == SIMULATION_SENSOR_ID) \
        & F.col("id_temps").between(int(lo.strftime("%Y%m%d%H%M")), int(hi.strftime("%Y%m%d%H%M")))
    s = stored.where(cond).select("id_temps", "id_lieu")
    return chosen.join(s, ["id_temps", "id_lieu"], "left_anti")


def new_facts(classified: DataFrame, weather: DataFrame, stored: DataFrame, place_bound: int,
              batch_id: str, slot_range: tuple | None = None, rules: CityRules = DEFAULT_RULES) -> DataFrame:
    """New fact rows of a batch of classified readings; ``place_bound``
    exceeds every place id (it spaces the fact ids of one slot)."""
    chosen = not_yet_stored(first_received(candidate_facts(classified, weather)), stored, slot_range)
    ids = stored.agg(F.coalesce(F.max("id_fait"), F.lit(0)).alias("m")).first()["m"]
    return fact_rows(chosen, batch_id, int(ids), int(place_bound), rules)


def with_load_time(facts: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    return facts.withColumn("date_chargement", ntz(loaded_at))
