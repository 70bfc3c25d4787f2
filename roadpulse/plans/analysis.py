"""Modelling-layer views and analyses of the fact: staged and enriched facts,
speed and travel-time distributions, rain and peak effects, holiday and
season profiles, incident hot spots, passenger-car equivalents, and the
incremental refresh of the hourly mart."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions.measures import congestion_label, is_saturated
from roadpulse.operators.star import (
    count_where,
    event_attribute,
    is_seeded_event,
    mean_parts,
    mean_unrounded,
    per_place,
    place_join,
    vehicle_pce,
    with_calendar,
)
from roadpulse.operators.episodes import jam_episodes as episodes
from roadpulse.operators.episodes import refresh_episodes
from roadpulse.plans.marts import MART_HOURLY_SQL, mart_hourly_frame
from roadpulse.plans.sqlparts import CALENDAR_CTE, EVENTS_CTE, mean_double
from roadpulse.rules import DRY_EVENT_IDS, RAIN_EVENT_IDS
from roadpulse.session import warehouse_dir
from roadpulse.sources import tables

STAGED_COLUMNS = (
    "id_fait", "id_temps", "id_lieu", "id_vehicule", "id_evenement", "id_capteur", "volume_vehicules",
    "vitesse_moyenne_kmh", "vitesse_libre_kmh", "indice_congestion", "niveau_service",
    "delai_supplementaire_min", "longueur_bouchon_km", "flag_incident", "ts",
)
STAGED_FILTER = "indice_congestion > 0 AND vitesse_moyenne_kmh >= 0 AND volume_vehicules >= 0"


def staged_facts_frame(fact: DataFrame) -> DataFrame:
    """Facts passing the basic sanity filters (a null fails), 15 columns."""
    return fact.where(STAGED_FILTER).select(*STAGED_COLUMNS)


ENRICHED_CALENDAR = ("date_complete", "nom_jour", "heure", "tranche_horaire", "est_heure_pointe", "est_weekend",
                     "saison_cameroun")
ENRICHED_PLACE = ("nom_segment", "quartier", "arrondissement", "axe_principal", "type_route", "est_axe_critique")


def enriched_facts_frame(fact: DataFrame, places: DataFrame) -> DataFrame:
    """Facts of active places widened with calendar, place and event
    attributes and a word label for congestion."""
    f = fact.where(is_seeded_event(F.col("id_evenement")))
    f = with_calendar(f, ENRICHED_CALENDAR)
    f = place_join(f, places, ENRICHED_PLACE, active_only=True)
    ev = F.col("id_evenement")
    return f.select(
        "id_fait", "ts", *ENRICHED_CALENDAR, *ENRICHED_PLACE,
        event_attribute(ev, "sous_type").alias("condition_meteo"),
        event_attribute(ev, "impact_trafic").alias("impact_trafic"),
        "volume_vehicules", "vitesse_moyenne_kmh", "vitesse_libre_kmh", "indice_congestion", "niveau_service",
        "delai_supplementaire_min", "longueur_bouchon_km", "flag_incident",
        congestion_label(F.col("indice_congestion")).alias("libelle_congestion"),
    )


def _value_counts_per_road(fact: DataFrame, places: DataFrame, column: str) -> DataFrame:
    """(axe_principal, value, c): how many facts of each road of active places
    carry each value. Facts are first counted per (place, value) on the map
    side, so the place join and the road merge see distinct values only."""
    pre = per_place(fact.select("id_lieu", column), places, (column,), ("axe_principal",),
                    [F.count(F.lit(1)).alias("c")], active_only=True)
    return pre.groupBy("axe_principal", column).agg(F.sum("c").alias("c"))


def _rank_quantiles(counts: DataFrame, column: str, quantiles: dict[str, tuple[int, int]]) -> DataFrame:
    """Per road: the count of values and, for each named quantile q = a/b,
    the value at rank ceil(q * n) of the sorted values (exact).

    A running count over the road's distinct values, ordered by value: one
    window partition per road whose size is its number of distinct values,
    however many facts the road has."""
    vals = counts.where(F.col(column).isNotNull())
    upto = Window.partitionBy("axe_principal").orderBy(column).rowsBetween(Window.unboundedPreceding, 0)
    vals = vals.withColumn("cum", F.sum("c").over(upto)) \
        .withColumn("n", F.sum("c").over(Window.partitionBy("axe_principal")))
    picks = []
    for name, (a, b) in quantiles.items():
        rank = F.call_function("div", F.col("n") * a + (b - 1), F.lit(b))
        picks.append(F.min(F.when(F.col("cum") >= rank, F.col(column))).cast("double").alias(name))
    return vals.groupBy("axe_principal").agg(*picks)


def approx_speed_percentiles_frame(fact: DataFrame, places: DataFrame) -> DataFrame:
    """Median, 85th and 95th percentile speeds per road of active places.

    The quantiles are exact ranks (ceil(q * n)) computed from per-value
    counts, which is within any approximation tolerance and needs no sketch."""
    counts = _value_counts_per_road(fact, places, "vitesse_moyenne_kmh")
    n = counts.groupBy("axe_principal").agg(F.sum("c").cast("bigint").alias("nb_mesures"))
    q = _rank_quantiles(counts, "vitesse_moyenne_kmh", {"p50": (50, 100), "p85": (85, 100), "p95": (95, 100)})
    return n.join(q, "axe_principal", "left").select("axe_principal", "nb_mesures", "p50", "p85", "p95")


def travel_time_reliability_frame(fact: DataFrame, places: DataFrame) -> DataFrame:
    """Mean and 95th percentile travel time per road, and the buffer index."""
    counts = _value_counts_per_road(fact, places, "temps_parcours_min")
    totals = counts.groupBy("axe_principal").agg(
        F.sum("c").cast("bigint").alias("nb_mesures"),
        F.sum(F.col("temps_parcours_min") * F.col("c")).alias("s"),
        F.sum(F.when(F.col("temps_parcours_min").isNotNull(), F.col("c"))).alias("k"))
    q = _rank_quantiles(counts, "temps_parcours_min", {"p95": (95, 100)})
    j = totals.join(q, "axe_principal", "left")
    mean = F.when(F.col("k") > 0, F.col("s").cast("double") / F.col("k").cast("double"))
    return j.select("axe_principal", "nb_mesures", mean.alias("temps_moyen"), "p95",
                    F.when(mean != 0, (F.col("p95") - mean) / mean).alias("indice_tampon"))


def rain_uplift_by_road_frame(fact: DataFrame, places: DataFrame) -> DataFrame:
    """Mean congestion under rain against dry weather per road and district."""
    f = fact.where(F.col("id_evenement").isin(*RAIN_EVENT_IDS, *DRY_EVENT_IDS)) \
        .withColumn("pluie", F.col("id_evenement").isin(*RAIN_EVENT_IDS))
    pre = per_place(f, places, ("pluie",), ("axe_principal", "quartier"),
                    [*mean_parts("indice_congestion")], active_only=True)
    g = pre.groupBy("axe_principal", "quartier").agg(
        F.sum(F.when(F.col("pluie"), F.col("indice_congestion__n"))).alias("nb_pluie"),
        F.sum(F.when(F.col("pluie"), F.col("indice_congestion__s"))).alias("s_pluie"),
        F.sum(F.when(~F.col("pluie"), F.col("indice_congestion__n"))).alias("nb_sec"),
        F.sum(F.when(~F.col("pluie"), F.col("indice_congestion__s"))).alias("s_sec"),
    ).where((F.col("nb_pluie") > 0) & (F.col("nb_sec") > 0))
    ip = F.col("s_pluie").cast("double") / F.col("nb_pluie")
    isec = F.col("s_sec").cast("double") / F.col("nb_sec")
    return g.select("axe_principal", "quartier", F.col("nb_pluie").cast("bigint").alias("nb_pluie"),
                    F.col("nb_sec").cast("bigint").alias("nb_sec"), ip.alias("indice_pluie"),
                    isec.alias("indice_sec"), (F.lit(100.0) * (ip / isec - 1)).alias("hausse_pct"))


def district_peak_ratio_frame(fact: DataFrame, places: DataFrame) -> DataFrame:
    """Weekday peak against off-peak mean congestion per district."""
    f = with_calendar(fact.select("id_temps", "id_lieu", "indice_congestion"), ("est_weekend", "est_heure_pointe"))
    f = f.where(~F.col("est_weekend"))
    pre = per_place(f, places, ("est_heure_pointe",), ("quartier",), [*mean_parts("indice_congestion")],
                    active_only=True)
    g = pre.groupBy("quartier").agg(
        F.sum(F.when(F.col("est_heure_pointe"), F.col("indice_congestion__n"))).alias("nb_pointe"),
        F.sum(F.when(F.col("est_heure_pointe"), F.col("indice_congestion__s"))).alias("s_pointe"),
        F.sum(F.when(~F.col("est_heure_pointe"), F.col("indice_congestion__n"))).alias("nb_creux"),
        F.sum(F.when(~F.col("est_heure_pointe"), F.col("indice_congestion__s"))).alias("s_creux"),
    ).where((F.col("nb_pointe") > 0) & (F.col("nb_creux") > 0))
    ip = F.col("s_pointe").cast("double") / F.col("nb_pointe")
    ic = F.col("s_creux").cast("double") / F.col("nb_creux")
    return g.select("quartier", F.col("nb_pointe").cast("bigint").alias("nb_pointe"), ip.alias("indice_pointe"),
                    F.col("nb_creux").cast("bigint").alias("nb_creux"), ic.alias("indice_creux"),
                    (ip / ic).alias("ratio"))


def holiday_effect_frame(fact: DataFrame) -> DataFrame:
    """Weekday facts by holiday flag and day band: mean index, speed, volume."""
    f = with_calendar(fact.select("id_temps", "indice_congestion", "vitesse_moyenne_kmh", "volume_vehicules"),
                      ("est_weekend", "est_jour_ferie_cm", "tranche_horaire")).where(~F.col("est_weekend"))
    g = f.groupBy("est_jour_ferie_cm", "tranche_horaire").agg(
        F.count(F.lit(1)).alias("nb_mesures"), *mean_parts("indice_congestion"),
        *mean_parts("vitesse_moyenne_kmh"), *mean_parts("volume_vehicules"))
    return g.select("est_jour_ferie_cm", "tranche_horaire", "nb_mesures",
                    mean_unrounded("indice_congestion").alias("indice_moyen"),
                    mean_unrounded("vitesse_moyenne_kmh").alias("vitesse_moyenne"),
                    mean_unrounded("volume_vehicules").alias("volume_moyen"))


def season_band_profile_frame(fact: DataFrame) -> DataFrame:
    """Congestion, speed and saturated share by season and day band."""
    f = with_calendar(fact.select("id_temps", "indice_congestion", "vitesse_moyenne_kmh", "niveau_service"),
                      ("saison_cameroun", "tranche_horaire"))
    g = f.groupBy("saison_cameroun", "tranche_horaire").agg(
        F.count(F.lit(1)).alias("nb_mesures"), *mean_parts("indice_congestion"),
        *mean_parts("vitesse_moyenne_kmh"), count_where(is_saturated(F.col("niveau_service"))).alias("nef"))
    return g.select("saison_cameroun", "tranche_horaire", "nb_mesures",
                    mean_unrounded("indice_congestion").alias("indice_moyen"),
                    mean_unrounded("vitesse_moyenne_kmh").alias("vitesse_moyenne"),
                    (F.lit(100.0) * F.col("nef") / F.col("nb_mesures")).alias("part_sature_pct"))


def incident_hotspots_monthly_frame(fact: DataFrame, places: DataFrame, top: int = 10) -> DataFrame:
    """Each month's roads with the most incidents (rank <= ``top``, ties kept)."""
    f = with_calendar(fact.select("id_temps", "id_lieu", "flag_incident"), ("annee", "mois"))
    pre = per_place(f, places, ("annee", "mois"), ("axe_principal", "quartier"),
                    [count_where(F.col("flag_incident")).alias("inc"), F.count(F.lit(1)).alias("n")],
                    active_only=False)
    g = pre.groupBy("annee", "mois", "axe_principal", "quartier").agg(
        F.sum("inc").cast("bigint").alias("nb_incidents"), F.sum("n").cast("bigint").alias("nb_mesures"))
    # One window partition per month, sized by the number of roads.
    w = Window.partitionBy("annee", "mois").orderBy(F.desc("nb_incidents"))
    r = g.withColumn("rang", F.rank().over(w).cast("int"))
    return r.where((F.col("rang") <= top) & (F.col("nb_incidents") > 0)).select(
        F.col("annee").cast("int").alias("annee"), F.col("mois").cast("int").alias("mois"),
        "axe_principal", "quartier", "nb_incidents", "nb_mesures", "rang")


def pce_weighted_volume_frame(fact: DataFrame, places: DataFrame) -> DataFrame:
    """Monthly volume per district in passenger-car equivalents."""
    f = fact.select("id_temps", "id_lieu", "id_vehicule", "volume_vehicules") \
        .withColumn("pce", vehicle_pce(F.col("id_vehicule"))).where(F.col("pce").isNotNull())
    f = with_calendar(f, ("annee", "mois"))
    f = f.withColumn("uvp", F.col("volume_vehicules").cast("decimal(12,0)") * F.col("pce"))
    pre = per_place(f, places, ("annee", "mois"), ("quartier",),
                    [F.count(F.lit(1)).alias("n"), F.sum("volume_vehicules").alias("vol"),
                     F.sum("uvp").alias("uvp")], active_only=True)
    g = pre.groupBy("annee", "mois", "quartier").agg(
        F.sum("n").cast("bigint").alias("nb_mesures"), F.sum("vol").cast("bigint").alias("volume_total"),
        F.sum("uvp").cast("decimal(22,2)").alias("volume_uvp"))
    return g.select(F.col("annee").cast("int").alias("annee"), F.col("mois").cast("int").alias("mois"),
                    "quartier", "nb_mesures", "volume_total", "volume_uvp")


# --- incremental hourly mart -----------------------------------------------------

def touched_dates(fact: DataFrame, batch_id: str) -> DataFrame:
    """Dates of the calendar slots of a batch's facts."""
    b = fact.where(F.col("batch_id") == F.lit(batch_id)).select("id_temps")
    return with_calendar(b, ("date_complete",)).select("date_complete").distinct()


def hourly_mart_for_dates(fact: DataFrame, places: DataFrame, dates: DataFrame) -> DataFrame:
    """Hourly mart rows of the given dates, over all facts of those dates.

    The date list is small (the days one batch touches), so facts are
    filtered by a semi-join on their slot date before aggregating.
    """
    f = with_calendar(fact, ("date_complete",)).join(dates, "date_complete", "left_semi").drop("date_complete")
    return mart_hourly_frame(f, places)


def latest_batch(fact: DataFrame) -> str | None:
    row = fact.where(F.col("batch_id").isNotNull()).agg(
        F.max_by("batch_id", F.struct("date_chargement", "batch_id")).alias("b")).first()
    return row["b"] if row else None


def update_hourly_mart(spark: SparkSession, fact: DataFrame, places: DataFrame, batch_id: str,
                       mart_path: str) -> DataFrame:
    """Replace the touched dates of a stored hourly mart (partitioned by
    ``date_complete``) with their recomputation; other dates keep their
    files (dynamic partition overwrite). Returns the touched dates' rows as stored."""
    dates = touched_dates(fact, batch_id)
    rows = hourly_mart_for_dates(fact, places, dates)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date_complete").parquet(mart_path)
    stored = spark.read.schema(rows.schema).parquet(mart_path)
    return stored.join(dates, "date_complete", "left_semi").select(rows.columns)


def without_batch(fact: DataFrame, batch_id: str) -> DataFrame:
    """The fact as it was before a batch was loaded."""
    return fact.where(~F.col("batch_id").eqNullSafe(F.lit(batch_id)))


def incremental_hourly_mart_update(spark: SparkSession, root: str, batch_id: str | None = None) -> DataFrame:
    """Store the hourly mart as it was before a batch (by default the most
    recently loaded one), replace the dates that the batch touched, and return
    their stored rows."""
    fact = tables.fait_embouteillage(spark, root)
    places = tables.dim_lieu(spark, root)
    b = batch_id if batch_id is not None else latest_batch(fact)
    b = "" if b is None else b  # without batches no date is touched
    path = os.path.join(stored_hourly_mart_path(spark), uuid.uuid4().hex)
    mart_hourly_frame(without_batch(fact, b), places).write.partitionBy("date_complete").parquet(path)
    return update_hourly_mart(spark, fact, places, b, path)


# --- queries of (spark, root) ------------------------------------------------

def staged_facts(spark: SparkSession, root: str) -> DataFrame:
    return staged_facts_frame(tables.fait_embouteillage(spark, root))


def enriched_facts(spark: SparkSession, root: str) -> DataFrame:
    return enriched_facts_frame(tables.fait_embouteillage(spark, root), tables.dim_lieu(spark, root))


def approx_speed_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_speed_percentiles_frame(tables.fait_embouteillage(spark, root), tables.dim_lieu(spark, root))


def travel_time_reliability(spark: SparkSession, root: str) -> DataFrame:
    return travel_time_reliability_frame(tables.fait_embouteillage(spark, root), tables.dim_lieu(spark, root))


def rain_uplift_by_road(spark: SparkSession, root: str) -> DataFrame:
    return rain_uplift_by_road_frame(tables.fait_embouteillage(spark, root), tables.dim_lieu(spark, root))


def district_peak_ratio(spark: SparkSession, root: str) -> DataFrame:
    return district_peak_ratio_frame(tables.fait_embouteillage(spark, root), tables.dim_lieu(spark, root))


def holiday_effect(spark: SparkSession, root: str) -> DataFrame:
    return holiday_effect_frame(tables.fait_embouteillage(spark, root))


def season_band_profile(spark: SparkSession, root: str) -> DataFrame:
    return season_band_profile_frame(tables.fait_embouteillage(spark, root))


def incident_hotspots_monthly(spark: SparkSession, root: str) -> DataFrame:
    return incident_hotspots_monthly_frame(tables.fait_embouteillage(spark, root), tables.dim_lieu(spark, root))


def pce_weighted_volume(spark: SparkSession, root: str) -> DataFrame:
    return pce_weighted_volume_frame(tables.fait_embouteillage(spark, root), tables.dim_lieu(spark, root))


def stored_hourly_mart_path(spark: SparkSession) -> str:
    return os.path.join(warehouse_dir(spark), "marts_incrementales", "vm_trafic_horaire")



# --- jam episodes ----------------------------------------------------------------

def update_jam_snapshot(spark: SparkSession, snapshot_path: str, all_facts: DataFrame, new_facts: DataFrame,
                        target_path: str) -> DataFrame:
    """Write the episode snapshot after a load to ``target_path`` (a new
    location; the snapshot being read is never overwritten in place)."""
    stored = spark.read.parquet(snapshot_path)
    refresh_episodes(stored, all_facts, new_facts).write.mode("overwrite").parquet(target_path)
    return spark.read.parquet(target_path)


def jam_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive saturated slots per place, from a stored snapshot:
    that of the facts before the latest batch, extended by this batch."""
    fact = tables.fait_embouteillage(spark, root)
    batch = latest_batch(fact)
    folder = os.path.join(warehouse_dir(spark), "episodes_bouchons", uuid.uuid4().hex)
    before, after = os.path.join(folder, "avant"), os.path.join(folder, "apres")
    episodes(fact if batch is None else without_batch(fact, batch)).write.parquet(before)
    if batch is None:
        return spark.read.parquet(before)
    return update_jam_snapshot(spark, before, fact, fact.where(F.col("batch_id") == F.lit(batch)), after)


# --- expected-result SQL (DuckDB) ----------------------------------------------

STAGED_FACTS_SQL = """
SELECT id_fait, id_temps, id_lieu, id_vehicule, id_evenement, id_capteur, volume_vehicules, vitesse_moyenne_kmh,
       vitesse_libre_kmh, indice_congestion, niveau_service, delai_supplementaire_min, longueur_bouchon_km,
       flag_incident, ts
FROM fait_embouteillage
WHERE indice_congestion > 0 AND vitesse_moyenne_kmh >= 0 AND volume_vehicules >= 0
"""

ENRICHED_FACTS_SQL = f"""
WITH {CALENDAR_CTE}, {EVENTS_CTE}
SELECT f.id_fait, f.ts, c.date_complete, c.nom_jour, CAST(c.heure AS SMALLINT) AS heure, c.tranche_horaire,
       c.est_heure_pointe, c.est_weekend, c.saison_cameroun, l.nom_segment, l.quartier, l.arrondissement,
       l.axe_principal, l.type_route, l.est_axe_critique, ev.condition_meteo, ev.impact_trafic,
       f.volume_vehicules, f.vitesse_moyenne_kmh, f.vitesse_libre_kmh, f.indice_congestion, f.niveau_service,
       f.delai_supplementaire_min, f.longueur_bouchon_km, f.flag_incident,
       CASE WHEN f.indice_congestion >= 4.0 THEN 'Bloqué' WHEN f.indice_congestion >= 2.5 THEN 'Saturé'
            WHEN f.indice_congestion >= 2.0 THEN 'Instable' WHEN f.indice_congestion >= 1.43 THEN 'Chargé'
            WHEN f.indice_congestion >= 1.11 THEN 'Bon' ELSE 'Fluide' END AS libelle_congestion
FROM fait_embouteillage f JOIN cal c ON f.id_temps = c.id_temps
JOIN dim_lieu l ON f.id_lieu = l.id_lieu AND l.est_actif
JOIN ev ON f.id_evenement = ev.id_evenement
"""

HOLIDAY_EFFECT_SQL = f"""
WITH {CALENDAR_CTE}
SELECT c.est_jour_ferie_cm, c.tranche_horaire, count(*) AS nb_mesures,
       {mean_double('f.indice_congestion')} AS indice_moyen,
       {mean_double('f.vitesse_moyenne_kmh')} AS vitesse_moyenne,
       {mean_double('f.volume_vehicules')} AS volume_moyen
FROM fait_embouteillage f JOIN cal c ON f.id_temps = c.id_temps
WHERE NOT c.est_weekend
GROUP BY c.est_jour_ferie_cm, c.tranche_horaire
"""

SEASON_BAND_PROFILE_SQL = f"""
WITH {CALENDAR_CTE}
SELECT c.saison_cameroun, c.tranche_horaire, count(*) AS nb_mesures,
       {mean_double('f.indice_congestion')} AS indice_moyen,
       {mean_double('f.vitesse_moyenne_kmh')} AS vitesse_moyenne,
       100.0 * count(*) FILTER (WHERE f.niveau_service IN ('E', 'F')) / count(*) AS part_sature_pct
FROM fait_embouteillage f JOIN cal c ON f.id_temps = c.id_temps
GROUP BY c.saison_cameroun, c.tranche_horaire
"""

DISTRICT_PEAK_RATIO_SQL = f"""
WITH {CALENDAR_CTE},
g AS (
  SELECT l.quartier,
         count(f.indice_congestion) FILTER (WHERE c.est_heure_pointe) AS nb_pointe,
         CAST(sum(f.indice_congestion) FILTER (WHERE c.est_heure_pointe) AS DOUBLE) AS s_pointe,
         count(f.indice_congestion) FILTER (WHERE NOT c.est_heure_pointe) AS nb_creux,
         CAST(sum(f.indice_congestion) FILTER (WHERE NOT c.est_heure_pointe) AS DOUBLE) AS s_creux
  FROM fait_embouteillage f JOIN cal c ON f.id_temps = c.id_temps
  JOIN dim_lieu l ON f.id_lieu = l.id_lieu AND l.est_actif
  WHERE NOT c.est_weekend GROUP BY l.quartier
)
SELECT quartier, nb_pointe, s_pointe / nb_pointe AS indice_pointe, nb_creux, s_creux / nb_creux AS indice_creux,
       (s_pointe / nb_pointe) / (s_creux / nb_creux) AS ratio
FROM g WHERE nb_pointe > 0 AND nb_creux > 0
"""

RAIN_UPLIFT_BY_ROAD_SQL = """
WITH g AS (
  SELECT l.axe_principal, l.quartier,
         count(f.indice_congestion) FILTER (WHERE f.id_evenement IN (4, 5, 6)) AS nb_pluie,
         CAST(sum(f.indice_congestion) FILTER (WHERE f.id_evenement IN (4, 5, 6)) AS DOUBLE) AS s_pluie,
         count(f.indice_congestion) FILTER (WHERE f.id_evenement IN (2, 3)) AS nb_sec,
         CAST(sum(f.indice_congestion) FILTER (WHERE f.id_evenement IN (2, 3)) AS DOUBLE) AS s_sec
  FROM fait_embouteillage f JOIN dim_lieu l ON f.id_lieu = l.id_lieu AND l.est_actif
  GROUP BY l.axe_principal, l.quartier
)
SELECT axe_principal, quartier, nb_pluie, nb_sec, s_pluie / nb_pluie AS indice_pluie, s_sec / nb_sec AS indice_sec,
       100.0 * ((s_pluie / nb_pluie) / (s_sec / nb_sec) - 1) AS hausse_pct
FROM g WHERE nb_pluie > 0 AND nb_sec > 0
"""

INCIDENT_HOTSPOTS_MONTHLY_SQL = f"""
WITH {CALENDAR_CTE},
g AS (
  SELECT c.annee, c.mois, l.axe_principal, l.quartier,
         count(*) FILTER (WHERE f.flag_incident) AS nb_incidents, count(*) AS nb_mesures
  FROM fait_embouteillage f JOIN cal c ON f.id_temps = c.id_temps JOIN dim_lieu l ON f.id_lieu = l.id_lieu
  GROUP BY c.annee, c.mois, l.axe_principal, l.quartier
),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY annee, mois ORDER BY nb_incidents DESC) AS INTEGER) AS rang FROM g)
SELECT * FROM r WHERE rang <= 10 AND nb_incidents > 0
"""

PCE_WEIGHTED_VOLUME_SQL = f"""
WITH {CALENDAR_CTE},
v AS (SELECT * FROM (VALUES (1, 0.50), (2, 0.50), (3, 1.00), (4, 1.00), (5, 1.00), (6, 2.00), (7, 2.50),
                            (8, 2.00), (9, 3.50), (10, 1.00)) AS t(id_vehicule, pce))
SELECT c.annee, c.mois, l.quartier, count(*) AS nb_mesures, CAST(sum(f.volume_vehicules) AS BIGINT) AS volume_total,
       CAST(sum(f.volume_vehicules * CAST(v.pce AS DECIMAL(4,2))) AS DECIMAL(22,2)) AS volume_uvp
FROM fait_embouteillage f JOIN cal c ON f.id_temps = c.id_temps
JOIN dim_lieu l ON f.id_lieu = l.id_lieu AND l.est_actif JOIN v ON f.id_vehicule = v.id_vehicule
GROUP BY c.annee, c.mois, l.quartier
"""

JAM_EPISODES_SQL = f"""
WITH {CALENDAR_CTE},
s AS (
  SELECT f.id_lieu, c.date_heure AS slot, max(f.indice_congestion) AS imax,
         count(*) FILTER (WHERE f.flag_incident) AS inc
  FROM fait_embouteillage f JOIN cal c ON f.id_temps = c.id_temps
  GROUP BY f.id_lieu, c.date_heure HAVING max(f.indice_congestion) >= 2.5
),
g AS (SELECT *, epoch_us(slot) // 300000000 - row_number() OVER (PARTITION BY id_lieu ORDER BY slot) AS island FROM s)
SELECT id_lieu, min(slot) AS debut, max(slot) + INTERVAL 5 MINUTE AS fin, count(*) AS nb_creneaux,
       max(imax) AS indice_max, CAST(sum(inc) AS BIGINT) AS nb_incidents
FROM g GROUP BY id_lieu, island
"""

INCREMENTAL_HOURLY_MART_UPDATE_SQL = f"""
WITH x AS ({MART_HOURLY_SQL}),
b AS (SELECT arg_max(batch_id, (date_chargement, batch_id)) AS batch FROM fait_embouteillage
      WHERE batch_id IS NOT NULL),
touched AS (
  SELECT DISTINCT CAST(try_strptime(CAST(id_temps AS VARCHAR), '%Y%m%d%H%M') AS DATE) AS d
  FROM fait_embouteillage
  WHERE batch_id = (SELECT batch FROM b) AND id_temps BETWEEN 202201010000 AND 202612312355 AND id_temps % 5 = 0
    AND try_strptime(CAST(id_temps AS VARCHAR), '%Y%m%d%H%M') IS NOT NULL
)
SELECT * FROM x WHERE date_complete IN (SELECT d FROM touched)
"""

APPROX_SPEED_PERCENTILES_SQL = """
WITH v AS (SELECT l.axe_principal, CAST(f.vitesse_moyenne_kmh AS DOUBLE) AS x
           FROM fait_embouteillage f JOIN dim_lieu l ON f.id_lieu = l.id_lieu AND l.est_actif),
r AS (SELECT *, row_number() OVER (PARTITION BY axe_principal ORDER BY x) AS rk,
             count(*) OVER (PARTITION BY axe_principal) AS n FROM v)
SELECT axe_principal, any_value(n) AS nb_mesures,
       max(x) FILTER (WHERE rk = (50 * n + 99) // 100) AS p50,
       max(x) FILTER (WHERE rk = (85 * n + 99) // 100) AS p85,
       max(x) FILTER (WHERE rk = (95 * n + 99) // 100) AS p95
FROM r GROUP BY axe_principal
"""

TRAVEL_TIME_RELIABILITY_SQL = """
WITH v AS (SELECT l.axe_principal, f.temps_parcours_min AS t
           FROM fait_embouteillage f JOIN dim_lieu l ON f.id_lieu = l.id_lieu AND l.est_actif),
r AS (SELECT *, row_number() OVER (PARTITION BY axe_principal ORDER BY t) AS rk,
             count(*) OVER (PARTITION BY axe_principal) AS n FROM v),
g AS (SELECT axe_principal, any_value(n) AS nb_mesures, CAST(sum(t) AS DOUBLE) / count(t) AS temps_moyen,
             CAST(max(t) FILTER (WHERE rk = (95 * n + 99) // 100) AS DOUBLE) AS p95
      FROM r GROUP BY axe_principal)
SELECT *, CASE WHEN temps_moyen <> 0 THEN (p95 - temps_moyen) / temps_moyen END AS indice_tampon FROM g
"""
