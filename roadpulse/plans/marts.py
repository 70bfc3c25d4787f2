"""The marts: precomputed aggregates of the fact that the dashboard and the
analysts read, and the job that refreshes them.

Each mart has a frame function (``*_frame``) over DataFrames and a query of
``(spark, root)`` reading the warehouse tables of ``root``. Every aggregate is
a hash aggregation with partial (map-side) aggregation, so a busy segment or
road never concentrates its rows in one task before the final merge.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.calendar import calendar_columns, slot_of_id_temps
from roadpulse.functions.literals import floor_time
from roadpulse.functions.numeric import percent_rounded
from roadpulse.functions.measures import is_saturated
from roadpulse.operators.star import (
    count_where,
    event_attribute,
    in_units,
    mean_of_units,
    mean_parts,
    mean_rounded,
    mean_unrounded,
    merge_parts,
    per_place,
    place_join,
    with_calendar,
)
from roadpulse.plans.sqlparts import CALENDAR_CTE, EVENTS_CTE, mean_double, mean_round, pct_round
from roadpulse.rules import WEATHER_EVENT_IDS
from roadpulse.session import warehouse_dir
from roadpulse.sources import tables

HOURLY_CALENDAR = (
    "date_complete", "annee", "mois", "nom_mois", "jour_semaine", "nom_jour", "heure",
    "tranche_horaire", "est_heure_pointe", "est_weekend",
)
HOURLY_PLACE = ("quartier", "axe_principal", "arrondissement", "est_axe_critique")
HOURLY_MEANS = ("vitesse_moyenne_kmh", "indice_congestion", "longueur_bouchon_km", "delai_supplementaire_min")


def mart_hourly_frame(fact: DataFrame, places: DataFrame) -> DataFrame:
    """Hourly mart by calendar hour, district, road, borough and critical flag,
    over facts of active places.

    Facts are first reduced per (place, hour, service level) -- the hour key
    is plain integer arithmetic on ``id_temps`` -- so the place join and the
    calendar attributes work on aggregates, and the dominant service level
    is picked from per-level counts (ties to the smallest text).
    """
    slot = slot_of_id_temps("id_temps")
    f = fact.select("id_lieu", slot.alias("slot"), "vitesse_moyenne_kmh", "indice_congestion",
                    "volume_vehicules", "longueur_bouchon_km", "delai_supplementaire_min", "niveau_service",
                    "flag_incident").where(F.col("slot").isNotNull())
    f = f.withColumn("h", floor_time(F.col("slot"), 3600))
    pre = per_place(
        f, places, ("h", "niveau_service"), HOURLY_PLACE,
        [
            F.count(F.lit(1)).alias("n"),
            *mean_parts("vitesse_moyenne_kmh"),
            *mean_parts("indice_congestion"),
            F.max("indice_congestion").alias("imax"),
            F.sum("volume_vehicules").alias("vol"),
            *mean_parts("longueur_bouchon_km"),
            *mean_parts("delai_supplementaire_min"),
            count_where(F.col("flag_incident")).alias("inc"),
        ],
        active_only=True,
    )
    # Dealt by the final keys, both groupings below run without another shuffle.
    keys = ["h", *HOURLY_PLACE]
    pre = in_units(pre, HOURLY_MEANS).repartition(*keys)
    per_level = pre.groupBy(*keys, "niveau_service").agg(
        F.sum("n").alias("n"),
        *merge_parts("vitesse_moyenne_kmh"), *merge_parts("indice_congestion"), F.max("imax").alias("imax"),
        F.sum("vol").alias("vol"), *merge_parts("longueur_bouchon_km"),
        *merge_parts("delai_supplementaire_min"), F.sum("inc").alias("inc"),
    )
    # The most frequent non-null level, ties to the smallest: the minimum of
    # (-count, level) over the levels of the group.
    level_rank = F.when(F.col("niveau_service").isNotNull(), F.struct((-F.col("n")).alias("c"), "niveau_service"))
    g = per_level.groupBy(*keys).agg(
        F.sum("n").alias("nb_mesures"),
        *merge_parts("vitesse_moyenne_kmh"), *merge_parts("indice_congestion"),
        F.max("imax").alias("indice_cong_max"), F.sum("vol").alias("volume_total"),
        *merge_parts("longueur_bouchon_km"), *merge_parts("delai_supplementaire_min"),
        F.sum("inc").alias("nb_incidents"),
        F.min(level_rank).alias("dominant"),
    )
    cal = calendar_columns("h", HOURLY_CALENDAR)
    return g.select(
        cal["date_complete"].alias("date_complete"),
        cal["annee"].cast("int").alias("annee"), cal["mois"].cast("int").alias("mois"),
        cal["nom_mois"].alias("nom_mois"),
        cal["jour_semaine"].cast("int").alias("jour_semaine"), cal["nom_jour"].alias("nom_jour"),
        cal["heure"].cast("int").alias("heure"), cal["tranche_horaire"].alias("tranche_horaire"),
        cal["est_heure_pointe"].alias("est_heure_pointe"), cal["est_weekend"].alias("est_weekend"),
        *HOURLY_PLACE,
        F.col("nb_mesures").cast("bigint").alias("nb_mesures"),
        mean_of_units("vitesse_moyenne_kmh").alias("vitesse_moy_kmh"),
        mean_of_units("indice_congestion").alias("indice_cong_moy"),
        F.col("indice_cong_max").cast("decimal(8,4)").alias("indice_cong_max"),
        F.col("volume_total").cast("bigint").alias("volume_total"),
        mean_of_units("longueur_bouchon_km").alias("longueur_bouchon_moy"),
        mean_of_units("delai_supplementaire_min").alias("delai_moy_min"),
        F.col("dominant.niveau_service").alias("niveau_service_dominant"),
        F.col("nb_incidents").cast("bigint").alias("nb_incidents"),
    )


def mart_roads_frame(fact: DataFrame, places: DataFrame) -> DataFrame:
    """Per road, district and borough of active places."""
    keys = ("axe_principal", "quartier", "arrondissement")
    pre = per_place(
        fact, places, (), keys,
        [
            F.count(F.lit(1)).alias("n"),
            *mean_parts("indice_congestion"),
            *mean_parts("vitesse_moyenne_kmh"),
            F.sum("delai_supplementaire_min").alias("delai"),
            *mean_parts("longueur_bouchon_km"),
            count_where(F.col("niveau_service") == "F").alias("nf"),
            count_where(is_saturated(F.col("niveau_service"))).alias("nef"),
        ],
        active_only=True,
    )
    g = pre.groupBy(*keys).agg(
        F.sum("n").alias("nb_observations"),
        *merge_parts("indice_congestion"),
        *merge_parts("vitesse_moyenne_kmh"),
        F.sum("delai").alias("delai_total_cumule_min"),
        *merge_parts("longueur_bouchon_km"),
        F.sum("nf").alias("heures_bloquees"),
        F.sum("nef").alias("nb_satures"),
    )
    return g.select(
        *keys, "nb_observations",
        mean_unrounded("indice_congestion").alias("indice_cong_moyen"),
        mean_unrounded("vitesse_moyenne_kmh").alias("vitesse_moyenne"),
        F.col("delai_total_cumule_min").cast("decimal(18,2)").alias("delai_total_cumule_min"),
        mean_unrounded("longueur_bouchon_km").alias("longueur_bouchon_moy"),
        "heures_bloquees",
        percent_rounded(F.col("nb_satures"), F.col("nb_observations"), 2).alias("pct_temps_sature"),
        # Exact parts kept so that reports can round once from exact values.
        F.col("indice_congestion__s").alias("somme_indice"),
        F.col("indice_congestion__n").alias("nb_indice"),
        F.col("vitesse_moyenne_kmh__s").alias("somme_vitesse"),
        F.col("vitesse_moyenne_kmh__n").alias("nb_vitesse"),
    )


MART_ROADS_COLUMNS = (
    "axe_principal", "quartier", "arrondissement", "nb_observations", "indice_cong_moyen",
    "vitesse_moyenne", "delai_total_cumule_min", "longueur_bouchon_moy", "heures_bloquees",
    "pct_temps_sature",
)


def mart_weather_frame(fact: DataFrame) -> DataFrame:
    """Per weather event (ids 2-7): count and unrounded mean measures."""
    f = fact.select("id_evenement", "indice_congestion", "vitesse_moyenne_kmh",
                    "delai_supplementaire_min", "longueur_bouchon_km")
    f = f.where(F.col("id_evenement").isin(*WEATHER_EVENT_IDS))
    g = f.groupBy("id_evenement").agg(
        F.count(F.lit(1)).alias("nb_observations"),
        *mean_parts("indice_congestion"),
        *mean_parts("vitesse_moyenne_kmh"),
        *mean_parts("delai_supplementaire_min"),
        *mean_parts("longueur_bouchon_km"),
    )
    ev = F.col("id_evenement")
    return g.select(
        event_attribute(ev, "sous_type").alias("condition_meteo"),
        event_attribute(ev, "impact_trafic").alias("impact_trafic"),
        event_attribute(ev, "coefficient_impact").alias("coefficient_impact"),
        "nb_observations",
        mean_unrounded("indice_congestion").alias("indice_cong_moyen"),
        mean_unrounded("vitesse_moyenne_kmh").alias("vitesse_moy"),
        mean_unrounded("delai_supplementaire_min").alias("delai_moy_min"),
        mean_unrounded("longueur_bouchon_km").alias("longueur_bouchon_moy"),
        # Exact parts for one-step rounding in the dashboard view.
        F.col("indice_congestion__s").alias("somme_indice"),
        F.col("indice_congestion__n").alias("nb_indice"),
        F.col("vitesse_moyenne_kmh__s").alias("somme_vitesse"),
        F.col("vitesse_moyenne_kmh__n").alias("nb_vitesse"),
        F.col("delai_supplementaire_min__s").alias("somme_delai"),
        F.col("delai_supplementaire_min__n").alias("nb_delai"),
    )


MART_WEATHER_COLUMNS = (
    "condition_meteo", "impact_trafic", "coefficient_impact", "nb_observations",
    "indice_cong_moyen", "vitesse_moy", "delai_moy_min", "longueur_bouchon_moy",
)


def mart_week_profile_frame(fact: DataFrame) -> DataFrame:
    """Per weekday and hour: mean congestion and speed, volume and count."""
    f = fact.select("id_temps", "indice_congestion", "vitesse_moyenne_kmh", "volume_vehicules")
    f = with_calendar(f, ("nom_jour", "jour_semaine", "heure"))
    g = f.groupBy("nom_jour", "jour_semaine", "heure").agg(
        *mean_parts("indice_congestion"),
        *mean_parts("vitesse_moyenne_kmh"),
        F.sum("volume_vehicules").alias("volume_total"),
        F.count(F.lit(1)).alias("nb_mesures"),
    )
    return g.select(
        "nom_jour",
        F.col("jour_semaine").cast("int").alias("jour_semaine"),
        F.col("heure").cast("int").alias("heure"),
        mean_unrounded("indice_congestion").alias("indice_cong_moyen"),
        mean_unrounded("vitesse_moyenne_kmh").alias("vitesse_moy"),
        F.col("volume_total").cast("bigint").alias("volume_total"),
        "nb_mesures",
        F.col("indice_congestion__s").alias("somme_indice"),
        F.col("indice_congestion__n").alias("nb_indice"),
        F.col("vitesse_moyenne_kmh__s").alias("somme_vitesse"),
        F.col("vitesse_moyenne_kmh__n").alias("nb_vitesse"),
    )


MART_WEEK_COLUMNS = (
    "nom_jour", "jour_semaine", "heure", "indice_cong_moyen", "vitesse_moy", "volume_total", "nb_mesures",
)


def road_summary_frame(fact: DataFrame, places: DataFrame) -> DataFrame:
    """Per road, district, borough and road type of active places, rounded."""
    keys = ("axe_principal", "quartier", "arrondissement", "type_route")
    pre = per_place(
        fact, places, (), keys,
        [
            F.count(F.lit(1)).alias("n"),
            *mean_parts("indice_congestion"),
            F.max("indice_congestion").alias("imax"),
            *mean_parts("vitesse_moyenne_kmh"),
            *mean_parts("delai_supplementaire_min"),
            F.sum("volume_vehicules").alias("vol"),
            count_where(F.col("flag_incident")).alias("inc"),
            count_where(is_saturated(F.col("niveau_service"))).alias("nef"),
        ],
        active_only=True,
    )
    g = pre.groupBy(*keys).agg(
        F.sum("n").alias("nb_mesures"),
        *merge_parts("indice_congestion"),
        F.max("imax").alias("imax"),
        *merge_parts("vitesse_moyenne_kmh"),
        *merge_parts("delai_supplementaire_min"),
        F.sum("vol").alias("volume_total"),
        F.sum("inc").alias("nb_incidents"),
        F.sum("nef").alias("nb_satures"),
    )
    return g.select(
        *keys, "nb_mesures",
        mean_rounded("indice_congestion", 3).alias("congestion_moyenne"),
        F.round(F.col("imax"), 3).cast("double").alias("congestion_max"),
        mean_rounded("vitesse_moyenne_kmh", 1).alias("vitesse_moyenne"),
        mean_rounded("delai_supplementaire_min", 2).alias("delai_moyen_min"),
        F.col("volume_total").cast("bigint").alias("volume_total"),
        F.col("nb_incidents").cast("bigint").alias("nb_incidents"),
        percent_rounded(F.col("nb_satures"), F.col("nb_mesures"), 2).alias("pct_temps_sature"),
    )


# --- queries of (spark, root) ------------------------------------------------

def mart_hourly(spark: SparkSession, root: str) -> DataFrame:
    return mart_hourly_frame(tables.fait_embouteillage(spark, root), tables.dim_lieu(spark, root))


def mart_roads(spark: SparkSession, root: str) -> DataFrame:
    df = mart_roads_frame(tables.fait_embouteillage(spark, root), tables.dim_lieu(spark, root))
    return df.select(*MART_ROADS_COLUMNS)


def mart_weather(spark: SparkSession, root: str) -> DataFrame:
    return mart_weather_frame(tables.fait_embouteillage(spark, root)).select(*MART_WEATHER_COLUMNS)


def mart_week_profile(spark: SparkSession, root: str) -> DataFrame:
    return mart_week_profile_frame(tables.fait_embouteillage(spark, root)).select(*MART_WEEK_COLUMNS)


def road_summary(spark: SparkSession, root: str) -> DataFrame:
    return road_summary_frame(tables.fait_embouteillage(spark, root), tables.dim_lieu(spark, root))


# --- refresh -----------------------------------------------------------------

MART_TABLES = ("vm_trafic_horaire", "vm_axes_critiques", "vm_impact_meteo", "vm_profil_semaine",
               "agg_axes_critiques")


def mart_frames(fact: DataFrame, places: DataFrame) -> dict[str, DataFrame]:
    """All marts of a fact and place dimension, by stored table name."""
    return {
        "vm_trafic_horaire": mart_hourly_frame(fact, places),
        "vm_axes_critiques": mart_roads_frame(fact, places),
        "vm_impact_meteo": mart_weather_frame(fact),
        "vm_profil_semaine": mart_week_profile_frame(fact),
        "agg_axes_critiques": road_summary_frame(fact, places),
    }


def refresh_marts(spark: SparkSession, fact: DataFrame, places: DataFrame, mart_root: str,
                  refreshed_at: dt.datetime | None = None) -> DataFrame:
    """Recompute every mart in full and switch readers to the new copies.

    Each refresh writes a new versioned folder ``<mart_root>/v=<stamp>/<table>``
    and then adds that version to the list ``<mart_root>/complete``. The list
    only grows: readers of :func:`read_mart` take its newest version, and find
    complete marts before, during and after a refresh, also after one that
    failed. Returns one row per table with its row count and path.
    """
    stamp = (refreshed_at or dt.datetime.now()).strftime("%Y%m%d%H%M%S%f")
    version_root = os.path.join(mart_root, f"v={stamp}")
    for name, frame in mart_frames(fact, places).items():
        frame.write.mode("overwrite").parquet(os.path.join(version_root, name))
    spark.createDataFrame([(stamp,)], "version string").coalesce(1).write.mode("append").parquet(
        os.path.join(mart_root, "complete"))
    counts = None
    for name in MART_TABLES:
        c = spark.read.parquet(os.path.join(version_root, name)).agg(F.count(F.lit(1)).alias("nb_lignes")) \
            .select(F.lit(name).alias("table_name"), "nb_lignes",
                    F.lit(os.path.join(version_root, name)).alias("chemin"),
                    F.lit(stamp).alias("version"))
        counts = c if counts is None else counts.unionByName(c)
    return counts


def current_mart_version(spark: SparkSession, mart_root: str) -> str:
    versions = spark.read.schema("version string").parquet(os.path.join(mart_root, "complete"))
    return versions.agg(F.max("version")).first()[0]


def read_mart(spark: SparkSession, mart_root: str, name: str) -> DataFrame:
    """The current copy of a stored mart."""
    return spark.read.parquet(os.path.join(mart_root, f"v={current_mart_version(spark, mart_root)}", name))


def mart_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh all marts from the warehouse of ``root`` into the job's
    warehouse folder; one row per refreshed table."""
    fact = tables.fait_embouteillage(spark, root)
    places = tables.dim_lieu(spark, root)
    return refresh_marts(spark, fact, places, os.path.join(warehouse_dir(spark), "marts"))



# --- expected-result SQL (DuckDB) of each mart --------------------------------

MART_ROADS_SQL = f"""
SELECT l.axe_principal, l.quartier, l.arrondissement, count(*) AS nb_observations,
       {mean_double('f.indice_congestion')} AS indice_cong_moyen,
       {mean_double('f.vitesse_moyenne_kmh')} AS vitesse_moyenne,
       CAST(sum(f.delai_supplementaire_min) AS DECIMAL(18,2)) AS delai_total_cumule_min,
       {mean_double('f.longueur_bouchon_km')} AS longueur_bouchon_moy,
       count(*) FILTER (WHERE f.niveau_service = 'F') AS heures_bloquees,
       {pct_round("count(*) FILTER (WHERE f.niveau_service IN ('E', 'F'))", 'count(*)', 2)} AS pct_temps_sature
FROM fait_embouteillage f JOIN dim_lieu l ON f.id_lieu = l.id_lieu AND l.est_actif
GROUP BY l.axe_principal, l.quartier, l.arrondissement
"""

MART_WEATHER_SQL = f"""
WITH {EVENTS_CTE}
SELECT ev.condition_meteo, ev.impact_trafic, CAST(ev.coefficient_impact AS DECIMAL(4,2)) AS coefficient_impact,
       count(*) AS nb_observations,
       {mean_double('f.indice_congestion')} AS indice_cong_moyen,
       {mean_double('f.vitesse_moyenne_kmh')} AS vitesse_moy,
       {mean_double('f.delai_supplementaire_min')} AS delai_moy_min,
       {mean_double('f.longueur_bouchon_km')} AS longueur_bouchon_moy
FROM fait_embouteillage f JOIN ev ON f.id_evenement = ev.id_evenement
WHERE f.id_evenement BETWEEN 2 AND 7
GROUP BY ev.condition_meteo, ev.impact_trafic, ev.coefficient_impact
"""

MART_WEEK_PROFILE_SQL = f"""
WITH {CALENDAR_CTE}
SELECT c.nom_jour, c.jour_semaine, c.heure,
       {mean_double('f.indice_congestion')} AS indice_cong_moyen,
       {mean_double('f.vitesse_moyenne_kmh')} AS vitesse_moy,
       CAST(sum(f.volume_vehicules) AS BIGINT) AS volume_total, count(*) AS nb_mesures
FROM fait_embouteillage f JOIN cal c ON f.id_temps = c.id_temps
GROUP BY c.nom_jour, c.jour_semaine, c.heure
"""

ROAD_SUMMARY_SQL = f"""
SELECT l.axe_principal, l.quartier, l.arrondissement, l.type_route, count(*) AS nb_mesures,
       {mean_round('f.indice_congestion', 4, 3)} AS congestion_moyenne,
       CAST(round(max(f.indice_congestion), 3) AS DOUBLE) AS congestion_max,
       {mean_round('f.vitesse_moyenne_kmh', 2, 1)} AS vitesse_moyenne,
       {mean_round('f.delai_supplementaire_min', 2, 2)} AS delai_moyen_min,
       CAST(sum(f.volume_vehicules) AS BIGINT) AS volume_total,
       count(*) FILTER (WHERE f.flag_incident) AS nb_incidents,
       {pct_round("count(*) FILTER (WHERE f.niveau_service IN ('E', 'F'))", 'count(*)', 2)} AS pct_temps_sature
FROM fait_embouteillage f JOIN dim_lieu l ON f.id_lieu = l.id_lieu AND l.est_actif
GROUP BY l.axe_principal, l.quartier, l.arrondissement, l.type_route
"""

MART_HOURLY_SQL = f"""
WITH {CALENDAR_CTE},
j AS (
  SELECT c.date_complete, c.annee, c.mois, c.nom_mois, c.jour_semaine, c.nom_jour, c.heure, c.tranche_horaire,
         c.est_heure_pointe, c.est_weekend, l.quartier, l.axe_principal, l.arrondissement, l.est_axe_critique, f.*
  FROM fait_embouteillage f JOIN cal c ON f.id_temps = c.id_temps
  JOIN dim_lieu l ON f.id_lieu = l.id_lieu AND l.est_actif
),
modes AS (
  SELECT date_complete, heure, quartier, axe_principal, arrondissement, est_axe_critique, niveau_service,
         row_number() OVER (PARTITION BY date_complete, heure, quartier, axe_principal, arrondissement,
                            est_axe_critique ORDER BY count(*) DESC, niveau_service) AS r
  FROM j WHERE niveau_service IS NOT NULL
  GROUP BY date_complete, heure, quartier, axe_principal, arrondissement, est_axe_critique, niveau_service
)
SELECT j.date_complete, j.annee, j.mois, j.nom_mois, j.jour_semaine, j.nom_jour, j.heure, j.tranche_horaire,
       j.est_heure_pointe, j.est_weekend, j.quartier, j.axe_principal, j.arrondissement, j.est_axe_critique,
       count(*) AS nb_mesures,
       {mean_double('j.vitesse_moyenne_kmh')} AS vitesse_moy_kmh,
       {mean_double('j.indice_congestion')} AS indice_cong_moy,
       max(j.indice_congestion) AS indice_cong_max,
       CAST(sum(j.volume_vehicules) AS BIGINT) AS volume_total,
       {mean_double('j.longueur_bouchon_km')} AS longueur_bouchon_moy,
       {mean_double('j.delai_supplementaire_min')} AS delai_moy_min,
       any_value(m.niveau_service) AS niveau_service_dominant,
       count(*) FILTER (WHERE j.flag_incident) AS nb_incidents
FROM j LEFT JOIN modes m ON m.r = 1 AND j.date_complete = m.date_complete AND j.heure = m.heure
  AND j.quartier = m.quartier AND j.axe_principal = m.axe_principal AND j.arrondissement = m.arrondissement
  AND j.est_axe_critique = m.est_axe_critique
GROUP BY ALL
"""
