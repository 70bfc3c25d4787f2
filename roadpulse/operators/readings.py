"""Readings of the traffic feed: de-duplication, place resolution, derived
measures and the quarantine of unusable readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.calendar import is_calendar_slot
from roadpulse.functions.literals import floor_time
from roadpulse.functions.measures import with_reading_measures
from roadpulse.functions.roads import free_flow_speed
from roadpulse.operators.places import current_places
from roadpulse.rules import DEFAULT_RULES, CityRules

MEASURE_COLUMNS = (
    "vitesse_libre_kmh", "indice_congestion", "vitesse_moyenne_kmh", "densite_vehicules_km",
    "temps_reference_min", "temps_parcours_min", "delai_supplementaire_min", "longueur_bouchon_km",
    "niveau_service",
)


# Feed columns that measures, and that reasons for rejection, are worked out from.
MEASURED_FROM = ("id_lecture", "code_segment", "volume_vehicules", "indice_congestion", "vitesse_moyenne_kmh")
JUDGED_BY = (*MEASURED_FROM, "date_heure")


def distinct_readings(readings: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``id_lecture``. Re-sent readings repeat whole rows, so a
    distinct removes them: a hash aggregation on the row with map-side
    de-duplication, where de-duplicating on the id alone would keep an arbitrary
    row per id with a sort-based aggregation. ``columns``, the id among them, are
    all that is read and shuffled."""
    return (readings.select(*columns) if columns else readings).distinct()


def slot_of(date_heure) -> F.Column:
    """The reading's slot: its time truncated to the minute."""
    return floor_time(date_heure, 60)


def has_measure():
    return F.coalesce((F.col("indice_congestion") > 0) | (F.col("vitesse_moyenne_kmh") > 0), F.lit(False))


def reading_places(places: DataFrame) -> DataFrame:
    """Place of each segment code for readings: id, length and free speed."""
    cur = current_places(places)
    return cur.select(
        "code_segment", "id_lieu",
        F.col("longueur_km").cast("double").alias("km"),
        free_flow_speed(F.col("type_route")).alias("free"),
    )


def with_place(readings: DataFrame, places: DataFrame) -> DataFrame:
    """Readings left-joined to their place by exact segment code."""
    return readings.join(reading_places(places), "code_segment", "left")


def measured(readings_with_place: DataFrame) -> DataFrame:
    """Readings that have a place and a usable index or speed, with measures."""
    r = readings_with_place.where(F.col("id_lieu").isNotNull() & has_measure())
    return with_reading_measures(r, "indice_congestion", "vitesse_moyenne_kmh", "volume_vehicules", "km", "free")


def reading_measures_frame(readings: DataFrame, places: DataFrame) -> DataFrame:
    """Derived measures of each distinct resolvable reading."""
    r = with_place(distinct_readings(readings, MEASURED_FROM), places)
    return measured(r).select("id_lecture", "id_lieu", *MEASURE_COLUMNS)


def reject_reason(rules: CityRules = DEFAULT_RULES) -> F.Column:
    """First failing check of a reading joined to its place, or null."""
    return (
        F.when(~F.coalesce(is_calendar_slot(F.col("date_heure"), rules), F.lit(False)), "temps")
        .when(F.col("id_lieu").isNull(), "lieu")
        .when(~has_measure(), "mesure")
        .when(F.col("volume_vehicules").isNull() | (F.col("volume_vehicules") < 0), "volume")
    )


def judged(readings: DataFrame, places: DataFrame, rules: CityRules = DEFAULT_RULES) -> DataFrame:
    """Readings with their place and ``raison`` (null when usable); re-sent
    ones stay repeated."""
    return with_place(readings, places).withColumn("raison", reject_reason(rules))


def classify(readings: DataFrame, places: DataFrame, rules: CityRules = DEFAULT_RULES) -> DataFrame:
    """Distinct readings with their place and ``raison`` (null when usable)."""
    return judged(distinct_readings(readings), places, rules)


def rejects_frame(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("raison").isNotNull()).select("id_lecture", "code_segment", "date_heure", "raison")


def slot_range(readings: DataFrame, rules: CityRules = DEFAULT_RULES) -> tuple:
    """First and last calendar slot among the readings: one pass over one
    column of the feed, used to prune stored facts before comparing keys."""
    time = F.col("date_heure")
    r = readings.select(time).where(is_calendar_slot(time, rules)) \
        .agg(slot_of(F.min(time)).alias("lo"), slot_of(F.max(time)).alias("hi")).first()
    return r["lo"], r["hi"]
