"""What repeated or missed loads left in the warehouse: the repair of places and
facts that were stored twice, and a daily comparison of the feed with the fact."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.calendar import id_temps_of, slot_of_id_temps
from roadpulse.operators.readings import JUDGED_BY, judged, slot_of
from roadpulse.plans.loads import DEFAULT_AS_OF, READING_REJECTS_SQL, places_with_new_segments
from roadpulse.plans.quality import NATURAL_KEY
from roadpulse.plans.sqlparts import CALENDAR_CTE, CURRENT_PLACES_CTE, SEGMENTS_CTE
from roadpulse.plans.storage import write_weekly
from roadpulse.rules import SIMULATION_SENSOR_ID, UNKNOWN_VEHICLE_ID
from roadpulse.session import warehouse_dir
from roadpulse.sources import tables


def merged_places(places: DataFrame) -> DataFrame:
    """(id_lieu, id_garde) of active places whose segment code another active
    place with a higher id has too; ``id_garde`` is the highest."""
    active = places.where("est_actif").select("id_lieu", "code_segment")
    highest = active.groupBy("code_segment").agg(F.max("id_lieu").alias("id_garde"))
    return active.join(highest, "code_segment").where("id_lieu < id_garde") \
        .groupBy("id_lieu").agg(F.max("id_garde").alias("id_garde"))


def judged_facts(fact: DataFrame, merged: DataFrame) -> DataFrame:
    """Facts with ``id_lieu`` moved to the surviving place, ``id_lieu_avant`` as
    stored, and ``id_fait_conserve``, the first loaded fact with the same key.

    A fact with a null in its key, or with a key of its own, survives. Only keys
    stored more than once are joined back to the facts.
    """
    moved = fact.withColumnRenamed("id_lieu", "id_lieu_avant") \
        .join(merged.withColumnRenamed("id_lieu", "id_lieu_avant"), "id_lieu_avant", "left") \
        .withColumn("id_lieu", F.coalesce("id_garde", "id_lieu_avant")).drop("id_garde")
    loaded = F.struct(F.col("date_chargement").isNull(), "date_chargement", "id_fait")
    repeated = moved.groupBy(*NATURAL_KEY).agg(F.count("*").alias("nb"), F.min(loaded).alias("premier")) \
        .where("nb > 1").select(*NATURAL_KEY, F.col("premier.id_fait").alias("id_premier"))
    return moved.join(repeated, list(NATURAL_KEY), "left") \
        .withColumn("id_fait_conserve", F.coalesce("id_premier", "id_fait")).drop("id_premier")


def repair_reloads(fact: DataFrame, places: DataFrame, target: str) -> DataFrame:
    """Write the repaired fact, the place dimension with merged places inactive,
    and the dropped facts in quarantine, each to its folder under ``target``."""
    merged = merged_places(places)
    judged = judged_facts(fact, merged)
    survives = F.col("id_fait").eqNullSafe(F.col("id_fait_conserve"))
    write_weekly(judged.where(survives).select(fact.columns), os.path.join(target, "fait_embouteillage"))
    judged.where(~survives).write.parquet(os.path.join(target, "quarantaine"))
    places.join(merged, "id_lieu", "left").withColumn("est_actif", F.col("est_actif") & F.col("id_garde").isNull()) \
        .select(places.columns).write.parquet(os.path.join(target, "dim_lieu"))
    return judged.select("id_fait", "id_lieu_avant", "id_lieu", "id_fait_conserve")


def fact_reload_repair(spark: SparkSession, root: str) -> DataFrame:
    """Repair a copy of the warehouse; one row a stored fact with what became of it."""
    target = os.path.join(warehouse_dir(spark), "reparation", uuid.uuid4().hex)
    return repair_reloads(tables.fait_embouteillage(spark, root), tables.dim_lieu(spark, root), target)


def reconciled_days(readings: DataFrame, fact: DataFrame) -> DataFrame:
    """Per day, the (slot, place) pairs of usable readings and of stored facts of
    the same vehicle class and sensor. Both sides meet in one grouping, which
    also takes re-sent readings together, so ``readings`` may hold them.
    ``readings``: the result of :func:`judged`."""
    feed = readings.where("raison is null").select(id_temps_of(slot_of(F.col("date_heure"))).alias("id_temps"), "id_lieu")
    stored = fact.where((F.col("id_vehicule") == UNKNOWN_VEHICLE_ID) & (F.col("id_capteur") == SIMULATION_SENSOR_ID)) \
        .select("id_temps", "id_lieu")
    pairs = feed.withColumn("flux", F.lit(True)).unionByName(stored.withColumn("flux", F.lit(False))) \
        .groupBy("id_temps", "id_lieu").agg(F.bool_or("flux").alias("lu"), F.bool_or(~F.col("flux")).alias("charge")) \
        .withColumn("jour", F.to_date(slot_of_id_temps("id_temps"))).where("jour is not null")
    days = pairs.groupBy("jour").agg(
        F.count_if("lu").alias("nb_flux"), F.count_if("charge").alias("nb_entrepot"),
        F.count_if(F.col("lu") & F.col("charge")).alias("nb_communs"))
    return days.select(
        "*", (F.col("nb_flux") - F.col("nb_communs")).alias("nb_manquants"),
        (F.col("nb_entrepot") - F.col("nb_communs")).alias("nb_sans_source"),
        F.when(F.col("nb_flux") > 0, F.col("nb_communs") / F.col("nb_flux")).alias("taux_charge"))


def feed_warehouse_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Readings that never reached the fact, and facts without a reading, by day."""
    readings = tables.traffic_readings(spark, root).select(*JUDGED_BY)
    return reconciled_days(judged(readings, places_with_new_segments(spark, root, DEFAULT_AS_OF)), tables.fait_embouteillage(spark, root))


# --- expected-result SQL (DuckDB) ----------------------------------------------

FACT_RELOAD_REPAIR_SQL = """
WITH p AS (
  SELECT id_lieu, max(id_lieu) OVER (PARTITION BY code_segment) AS garde
  FROM dim_lieu WHERE est_actif AND code_segment IS NOT NULL
),
m AS (SELECT id_lieu, max(garde) AS garde FROM p WHERE id_lieu < garde GROUP BY id_lieu),
f AS (
  SELECT f.id_fait, f.id_lieu AS id_lieu_avant, coalesce(m.garde, f.id_lieu) AS id_lieu, f.id_temps, f.id_vehicule,
         f.id_capteur, f.date_chargement
  FROM fait_embouteillage f LEFT JOIN m ON f.id_lieu = m.id_lieu
)
SELECT id_fait, id_lieu_avant, id_lieu,
       CASE WHEN id_temps IS NULL OR id_lieu IS NULL OR id_vehicule IS NULL OR id_capteur IS NULL THEN id_fait
            ELSE first_value(id_fait) OVER (PARTITION BY id_temps, id_lieu, id_vehicule, id_capteur
                                            ORDER BY date_chargement NULLS LAST, id_fait) END AS id_fait_conserve
FROM f
"""

FEED_WAREHOUSE_RECONCILIATION_SQL = f"""
WITH {SEGMENTS_CTE}, {CURRENT_PLACES_CTE}, {CALENDAR_CTE},
flux AS (
  SELECT DISTINCT CAST(strftime(d.date_heure, '%Y%m%d%H%M') AS BIGINT) AS id_temps, c.id_lieu
  FROM traffic_readings d JOIN cur c ON d.code_segment = c.code_segment
  WHERE d.id_lecture NOT IN (SELECT id_lecture FROM ({READING_REJECTS_SQL}))
),
entrepot AS (
  SELECT DISTINCT id_temps, id_lieu FROM fait_embouteillage
  WHERE id_vehicule = 10 AND id_capteur = 3 AND id_temps IN (SELECT id_temps FROM cal)
),
j AS (
  SELECT coalesce(a.id_temps, b.id_temps) AS id_temps, a.id_temps IS NOT NULL AS lu, b.id_temps IS NOT NULL AS charge
  FROM flux a FULL JOIN entrepot b ON a.id_temps = b.id_temps AND a.id_lieu = b.id_lieu
),
g AS (
  SELECT c.date_complete AS jour, count(*) FILTER (WHERE lu) AS nb_flux, count(*) FILTER (WHERE charge) AS nb_entrepot,
         count(*) FILTER (WHERE lu AND charge) AS nb_communs
  FROM j JOIN cal c ON j.id_temps = c.id_temps GROUP BY c.date_complete
)
SELECT *, nb_flux - nb_communs AS nb_manquants, nb_entrepot - nb_communs AS nb_sans_source,
       CASE WHEN nb_flux > 0 THEN nb_communs / nb_flux END AS taux_charge
FROM g
"""
