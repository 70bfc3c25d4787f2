"""Result sets of the congestion dashboard: headline figures, trends, the map
layer, weather and weekly views, road rankings, the heatmap grid and the
district filter, plus their export as JSON records."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions.measures import service_level
from roadpulse.functions.numeric import exact_mean_rounded, exact_ratio_rounded
from roadpulse.operators.star import (
    count_where,
    mean_parts,
    mean_rounded,
    merge_parts,
    per_place,
    place_join,
    with_calendar,
)
from roadpulse.operators.ordering import positions
from roadpulse.plans.marts import mart_roads_frame, mart_weather_frame, mart_week_profile_frame
from roadpulse.plans.sqlparts import CALENDAR_CTE, EVENTS_CTE, mean_round, pct_round
from roadpulse.rules import DAY_NAMES
from roadpulse.sources import tables


def global_kpis_frame(fact: DataFrame) -> DataFrame:
    """One row of headline figures over all facts."""
    g = fact.agg(
        F.count(F.lit(1)).alias("total_mesures"),
        *mean_parts("indice_congestion"),
        *mean_parts("vitesse_moyenne_kmh"),
        F.sum("volume_vehicules").alias("volume_total"),
        count_where(F.col("flag_incident")).alias("total_incidents"),
        count_where(F.col("niveau_service") == "F").alias("heures_bloquees"),
    )
    return g.select(
        "total_mesures",
        mean_rounded("indice_congestion", 3).alias("congestion_moyenne"),
        mean_rounded("vitesse_moyenne_kmh", 1).alias("vitesse_moyenne"),
        F.col("volume_total").cast("bigint").alias("volume_total"),
        "total_incidents",
        "heures_bloquees",
    )


def monthly_trend_frame(fact: DataFrame) -> DataFrame:
    f = with_calendar(fact.select("id_temps", "indice_congestion", "vitesse_moyenne_kmh", "volume_vehicules"),
                      ("annee", "mois", "nom_mois"))
    g = f.groupBy("annee", "mois", "nom_mois").agg(
        *mean_parts("indice_congestion"),
        *mean_parts("vitesse_moyenne_kmh"),
        F.sum("volume_vehicules").alias("volume_total"),
    )
    return g.select(
        F.col("annee").cast("int").alias("annee"),
        F.col("mois").cast("int").alias("mois"),
        "nom_mois",
        mean_rounded("indice_congestion", 3).alias("congestion_moy"),
        mean_rounded("vitesse_moyenne_kmh", 1).alias("vitesse_moy"),
        F.col("volume_total").cast("bigint").alias("volume_total"),
    ).orderBy("annee", "mois")


MAP_KEYS = ("nom_segment", "quartier", "arrondissement", "axe_principal", "type_route",
            "latitude_centre", "longitude_centre")


def map_points_frame(fact: DataFrame, places: DataFrame, keep_coordinates: bool = False) -> DataFrame:
    """One point per located place (any activity), most congested first
    (``keep_coordinates`` keeps the unrounded centre used in the order)."""
    located = places.where(F.col("latitude_centre").isNotNull() & F.col("longitude_centre").isNotNull())
    pre = per_place(fact, located, (), MAP_KEYS,
                    [*mean_parts("indice_congestion"), *mean_parts("vitesse_moyenne_kmh"),
                     F.count(F.lit(1)).alias("n")], active_only=False)
    g = pre.groupBy(*MAP_KEYS).agg(
        *merge_parts("indice_congestion"),
        *merge_parts("vitesse_moyenne_kmh"),
        F.sum("n").alias("nb_mesures"),
    )
    out = g.select(
        "nom_segment", "quartier", "arrondissement", "axe_principal", "type_route",
        F.round("latitude_centre", 6).cast("double").alias("lat"),
        F.round("longitude_centre", 6).cast("double").alias("lon"),
        mean_rounded("indice_congestion", 3).alias("congestion_moy"),
        mean_rounded("vitesse_moyenne_kmh", 1).alias("vitesse_moy"),
        F.col("nb_mesures").cast("bigint").alias("nb_mesures"),
        "latitude_centre", "longitude_centre",
    )
    out = out.orderBy(F.desc("congestion_moy"), *[F.asc(c) for c in MAP_KEYS])
    return out if keep_coordinates else out.drop("latitude_centre", "longitude_centre")


def weather_impact_frame(fact: DataFrame) -> DataFrame:
    m = mart_weather_frame(fact)
    out = m.select(
        "condition_meteo", "impact_trafic",
        exact_mean_rounded(F.col("somme_indice"), F.col("nb_indice"), 4, 3).alias("indice_cong_moyen"),
        exact_mean_rounded(F.col("somme_vitesse"), F.col("nb_vitesse"), 2, 1).alias("vitesse_moy"),
        "nb_observations",
        exact_mean_rounded(F.col("somme_delai"), F.col("nb_delai"), 2, 2).alias("delai_moy_min"),
    )
    return out.orderBy(F.desc("indice_cong_moyen"), "condition_meteo")


def _rounded_week(m: DataFrame) -> DataFrame:
    return m.select(
        "nom_jour", "jour_semaine", "heure",
        exact_mean_rounded(F.col("somme_indice"), F.col("nb_indice"), 4, 3).alias("indice_cong_moyen"),
        exact_mean_rounded(F.col("somme_vitesse"), F.col("nb_vitesse"), 2, 1).alias("vitesse_moy"),
        "volume_total",
    ).orderBy("jour_semaine", "heure")


def week_profile_frame(fact: DataFrame) -> DataFrame:
    return _rounded_week(mart_week_profile_frame(fact))


def week_profile_for_district_frame(fact: DataFrame, places: DataFrame, quartier: str | None) -> DataFrame:
    """The weekly profile of one district (exact match), or of the whole city
    when ``quartier`` is empty or missing."""
    if not quartier:
        return week_profile_frame(fact)
    f = fact.select("id_temps", "id_lieu", "indice_congestion", "vitesse_moyenne_kmh", "volume_vehicules")
    district = places.where(F.col("quartier") == F.lit(quartier))
    f = place_join(f, district, ("quartier",), active_only=False)
    return _rounded_week(mart_week_profile_frame(f))


def _rounded_roads(m: DataFrame) -> DataFrame:
    return m.select(
        "axe_principal", "quartier", "arrondissement",
        exact_mean_rounded(F.col("somme_indice"), F.col("nb_indice"), 4, 3).alias("indice_cong_moyen"),
        exact_mean_rounded(F.col("somme_vitesse"), F.col("nb_vitesse"), 2, 1).alias("vitesse_moyenne"),
        "nb_observations",
        F.round("delai_total_cumule_min", 0).cast("double").alias("delai_total"),
        "pct_temps_sature",
    )


def top_roads_frame(fact: DataFrame, places: DataFrame, k: int = 10, quartier: str | None = None,
                    with_share: bool = True) -> DataFrame:
    """The ``k`` most congested roads of the roads mart, optionally of one
    district; ties broken by road, district and borough."""
    m = mart_roads_frame(fact, places)
    if quartier:
        m = m.where(F.col("quartier") == F.lit(quartier))
    out = _rounded_roads(m).orderBy(F.desc("indice_cong_moyen"), "axe_principal", "quartier",
                                    "arrondissement").limit(k)
    return out if with_share else out.drop("pct_temps_sature")


def road_leaderboard_frame(top: DataFrame) -> DataFrame:
    """Position, percent of the leader and service level of the top roads.

    The input is the (at most ``k``-row) top list, so the global windows here
    run over k rows only.
    """
    order = [F.desc("indice_cong_moyen"), "axe_principal", "quartier", "arrondissement"]
    w = Window.orderBy(*order)
    units = F.round(F.col("indice_cong_moyen") * 1000).cast("long")
    max_units = F.max(units).over(Window.partitionBy())
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        "axe_principal", "quartier", "indice_cong_moyen",
        exact_ratio_rounded(units * 100, max_units, 0).cast("int").alias("pct_du_max"),
        service_level(F.col("indice_cong_moyen")).alias("niveau_service"),
    ).orderBy("position")


def heatmap_pivot_frame(profile: DataFrame) -> DataFrame:
    """Seven-by-24 grid of the weekly profile's mean congestion; 1.0 fills
    days and hours without data. One aggregation with a conditional column
    per hour (no pivot pass), then a join from the seven days."""
    spark = profile.sparkSession
    days = spark.createDataFrame(list(enumerate(DAY_NAMES)), "jour_semaine int, nom_jour string")
    grid = profile.groupBy("jour_semaine").agg(
        *[F.max(F.when(F.col("heure") == h, F.col("indice_cong_moyen"))).alias(f"c{h}") for h in range(24)])
    out = days.join(grid, "jour_semaine", "left")
    return out.select(
        "jour_semaine", "nom_jour",
        *[F.coalesce(F.col(f"c{h}").cast("double"), F.lit(1.0)).alias(f"h{h}") for h in range(24)],
    ).orderBy("jour_semaine")


def active_districts_frame(places: DataFrame) -> DataFrame:
    return places.where(F.col("est_actif")).select("quartier").distinct().orderBy("quartier")


# --- queries of (spark, root) ------------------------------------------------

def global_kpis(spark: SparkSession, root: str) -> DataFrame:
    return global_kpis_frame(tables.fait_embouteillage(spark, root))


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return monthly_trend_frame(tables.fait_embouteillage(spark, root))


def map_points(spark: SparkSession, root: str) -> DataFrame:
    return map_points_frame(tables.fait_embouteillage(spark, root), tables.dim_lieu(spark, root))


def weather_impact(spark: SparkSession, root: str) -> DataFrame:
    return weather_impact_frame(tables.fait_embouteillage(spark, root))


def week_profile(spark: SparkSession, root: str) -> DataFrame:
    return week_profile_frame(tables.fait_embouteillage(spark, root))


def week_profile_for_district(spark: SparkSession, root: str, quartier: str | None = None) -> DataFrame:
    return week_profile_for_district_frame(tables.fait_embouteillage(spark, root),
                                           tables.dim_lieu(spark, root), quartier)


def top_roads(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return top_roads_frame(tables.fait_embouteillage(spark, root), tables.dim_lieu(spark, root), k)


def top_roads_in_district(spark: SparkSession, root: str, quartier: str | None = None, k: int = 10) -> DataFrame:
    return top_roads_frame(tables.fait_embouteillage(spark, root), tables.dim_lieu(spark, root), k,
                           quartier=quartier, with_share=False)


def road_leaderboard(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return road_leaderboard_frame(top_roads(spark, root, k))


def heatmap_pivot(spark: SparkSession, root: str, quartier: str | None = None) -> DataFrame:
    return heatmap_pivot_frame(week_profile_for_district(spark, root, quartier))


def active_districts(spark: SparkSession, root: str) -> DataFrame:
    return active_districts_frame(tables.dim_lieu(spark, root))


# --- JSON export ---------------------------------------------------------------

DASHBOARD_ENDPOINTS = ("global_kpis", "top_roads", "weather_impact", "week_profile", "monthly_trend",
                       "map_points", "active_districts")


def _endpoint_orders(fact: DataFrame, places: DataFrame) -> dict[str, tuple[DataFrame, list, list[str]]]:
    """Each endpoint's rows with the total order they are served in and the
    columns that only serve that order."""
    roads = ["axe_principal", "quartier", "arrondissement"]
    return {
        "global_kpis": (global_kpis_frame(fact), [F.col("total_mesures")], []),
        "top_roads": (top_roads_frame(fact, places), [F.desc("indice_cong_moyen"), *roads], []),
        "weather_impact": (weather_impact_frame(fact), [F.desc("indice_cong_moyen"), F.col("condition_meteo")], []),
        "week_profile": (week_profile_frame(fact), [F.col("jour_semaine"), F.col("heure")], []),
        "monthly_trend": (monthly_trend_frame(fact), [F.col("annee"), F.col("mois")], []),
        "map_points": (map_points_frame(fact, places, keep_coordinates=True),
                       [F.desc("congestion_moy"), *[F.col(c) for c in MAP_KEYS]],
                       ["latitude_centre", "longitude_centre"]),
        "active_districts": (active_districts_frame(places), [F.col("quartier")], []),
    }


def json_records(name: str, rows: DataFrame, order: list, hidden: list[str]) -> DataFrame:
    """Rows of a result as JSON objects with their 1-based position in the
    result's total order (distributed numbering, no single-task sort)."""
    ranked = positions(rows, [], order)
    shown = [c for c in rows.columns if c not in hidden]
    record = F.to_json(F.struct(*[F.col(c) for c in shown]), {"ignoreNullFields": "false"})
    return ranked.select(F.lit(name).alias("endpoint"), F.col("position").cast("int").alias("position"),
                         record.alias("record"))


def dashboard_json_export_frames(spark: SparkSession, root: str) -> DataFrame:
    out = None
    endpoints = _endpoint_orders(tables.fait_embouteillage(spark, root), tables.dim_lieu(spark, root))
    for name, (rows, order, hidden) in endpoints.items():
        part = json_records(name, rows, order, hidden)
        out = part if out is None else out.unionByName(part)
    return out


def dashboard_json_export(spark: SparkSession, root: str) -> DataFrame:
    """All dashboard endpoints as (endpoint, position, record) rows."""
    return dashboard_json_export_frames(spark, root)


def write_dashboard_json(fact: DataFrame, places: DataFrame, target: str) -> None:
    """Write one folder of JSON lines per endpoint under ``target``, in the
    order they are served in."""
    for name, (rows, order, hidden) in _endpoint_orders(fact, places).items():
        rows.orderBy(*order).drop(*hidden).write.mode("overwrite").json(os.path.join(target, name), ignoreNullFields=False)


# --- expected-result SQL (DuckDB) of each result set --------------------------

GLOBAL_KPIS_SQL = f"""
SELECT count(*) AS total_mesures, {mean_round('indice_congestion', 4, 3)} AS congestion_moyenne,
       {mean_round('vitesse_moyenne_kmh', 2, 1)} AS vitesse_moyenne,
       CAST(sum(volume_vehicules) AS BIGINT) AS volume_total,
       count(*) FILTER (WHERE flag_incident) AS total_incidents,
       count(*) FILTER (WHERE niveau_service = 'F') AS heures_bloquees
FROM fait_embouteillage
"""

MONTHLY_TREND_SQL = f"""
WITH {CALENDAR_CTE}
SELECT c.annee, c.mois, c.nom_mois, {mean_round('f.indice_congestion', 4, 3)} AS congestion_moy,
       {mean_round('f.vitesse_moyenne_kmh', 2, 1)} AS vitesse_moy,
       CAST(sum(f.volume_vehicules) AS BIGINT) AS volume_total
FROM fait_embouteillage f JOIN cal c ON f.id_temps = c.id_temps
GROUP BY c.annee, c.mois, c.nom_mois ORDER BY c.annee, c.mois
"""

MAP_POINTS_SQL = f"""
SELECT l.nom_segment, l.quartier, l.arrondissement, l.axe_principal, l.type_route,
       CAST(round(l.latitude_centre, 6) AS DOUBLE) AS lat, CAST(round(l.longitude_centre, 6) AS DOUBLE) AS lon,
       {mean_round('f.indice_congestion', 4, 3)} AS congestion_moy,
       {mean_round('f.vitesse_moyenne_kmh', 2, 1)} AS vitesse_moy, count(*) AS nb_mesures
FROM fait_embouteillage f JOIN dim_lieu l ON f.id_lieu = l.id_lieu
WHERE l.latitude_centre IS NOT NULL AND l.longitude_centre IS NOT NULL
GROUP BY l.nom_segment, l.quartier, l.arrondissement, l.axe_principal, l.type_route, l.latitude_centre,
         l.longitude_centre
ORDER BY congestion_moy DESC, l.nom_segment, l.quartier, l.arrondissement, l.axe_principal, l.type_route,
         l.latitude_centre, l.longitude_centre
"""

WEATHER_IMPACT_SQL = f"""
WITH {EVENTS_CTE}
SELECT ev.condition_meteo, ev.impact_trafic, {mean_round('f.indice_congestion', 4, 3)} AS indice_cong_moyen,
       {mean_round('f.vitesse_moyenne_kmh', 2, 1)} AS vitesse_moy, count(*) AS nb_observations,
       {mean_round('f.delai_supplementaire_min', 2, 2)} AS delai_moy_min
FROM fait_embouteillage f JOIN ev ON f.id_evenement = ev.id_evenement
WHERE f.id_evenement BETWEEN 2 AND 7
GROUP BY ev.condition_meteo, ev.impact_trafic ORDER BY indice_cong_moyen DESC, ev.condition_meteo
"""

WEEK_PROFILE_SQL = f"""
WITH {CALENDAR_CTE}
SELECT c.nom_jour, c.jour_semaine, c.heure, {mean_round('f.indice_congestion', 4, 3)} AS indice_cong_moyen,
       {mean_round('f.vitesse_moyenne_kmh', 2, 1)} AS vitesse_moy,
       CAST(sum(f.volume_vehicules) AS BIGINT) AS volume_total
FROM fait_embouteillage f JOIN cal c ON f.id_temps = c.id_temps
GROUP BY c.nom_jour, c.jour_semaine, c.heure ORDER BY c.jour_semaine, c.heure
"""

TOP_ROADS_SQL = f"""
SELECT l.axe_principal, l.quartier, l.arrondissement, {mean_round('f.indice_congestion', 4, 3)} AS indice_cong_moyen,
       {mean_round('f.vitesse_moyenne_kmh', 2, 1)} AS vitesse_moyenne, count(*) AS nb_observations,
       CAST(round(sum(f.delai_supplementaire_min), 0) AS DOUBLE) AS delai_total,
       {pct_round("count(*) FILTER (WHERE f.niveau_service IN ('E', 'F'))", 'count(*)', 2)} AS pct_temps_sature
FROM fait_embouteillage f JOIN dim_lieu l ON f.id_lieu = l.id_lieu AND l.est_actif
GROUP BY l.axe_principal, l.quartier, l.arrondissement
ORDER BY indice_cong_moyen DESC, l.axe_principal, l.quartier, l.arrondissement LIMIT 10
"""

ACTIVE_DISTRICTS_SQL = """
SELECT DISTINCT quartier FROM dim_lieu WHERE est_actif ORDER BY quartier
"""

TOP_ROADS_IN_DISTRICT_SQL = f"""
SELECT l.axe_principal, l.quartier, l.arrondissement, {mean_round('f.indice_congestion', 4, 3)} AS indice_cong_moyen,
       {mean_round('f.vitesse_moyenne_kmh', 2, 1)} AS vitesse_moyenne, count(*) AS nb_observations,
       CAST(round(sum(f.delai_supplementaire_min), 0) AS DOUBLE) AS delai_total
FROM fait_embouteillage f JOIN dim_lieu l ON f.id_lieu = l.id_lieu AND l.est_actif
GROUP BY l.axe_principal, l.quartier, l.arrondissement
ORDER BY indice_cong_moyen DESC, l.axe_principal, l.quartier, l.arrondissement LIMIT 10
"""

ROAD_LEADERBOARD_SQL = f"""
WITH t AS ({TOP_ROADS_SQL})
SELECT CAST(row_number() OVER (ORDER BY indice_cong_moyen DESC, axe_principal, quartier, arrondissement)
            AS INTEGER) AS position,
       axe_principal, quartier, indice_cong_moyen,
       CAST(floor(100.0 * CAST(indice_cong_moyen AS DECIMAL(18,3)) / max(CAST(indice_cong_moyen AS DECIMAL(18,3)))
            OVER () + 0.5) AS INTEGER) AS pct_du_max,
       CASE WHEN indice_cong_moyen < 1.11 THEN 'A' WHEN indice_cong_moyen < 1.43 THEN 'B'
            WHEN indice_cong_moyen < 2.0 THEN 'C' WHEN indice_cong_moyen < 2.5 THEN 'D'
            WHEN indice_cong_moyen < 4.0 THEN 'E' ELSE 'F' END AS niveau_service
FROM t ORDER BY position
"""

HEATMAP_PIVOT_SQL = f"""
WITH p AS ({WEEK_PROFILE_SQL}),
d AS (SELECT * FROM (VALUES (0, 'Lundi'), (1, 'Mardi'), (2, 'Mercredi'), (3, 'Jeudi'), (4, 'Vendredi'),
                            (5, 'Samedi'), (6, 'Dimanche')) AS t(jour_semaine, nom_jour))
SELECT d.jour_semaine, d.nom_jour,
       {", ".join(f"coalesce(max(p.indice_cong_moyen) FILTER (WHERE p.heure = {h}), 1.0) AS h{h}" for h in range(24))}
FROM d LEFT JOIN p ON d.jour_semaine = p.jour_semaine
GROUP BY d.jour_semaine, d.nom_jour ORDER BY d.jour_semaine
"""
