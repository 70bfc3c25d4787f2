"""Analyst queries: roll-up over time, drill-down over places, slice and dice
on rain, a day-by-hour cube, and monthly ranking and trend of roads.

Roll-ups and cubes first aggregate at their finest grouping (sums, counts,
minima and maxima compose), so the grouping-set expansion multiplies the
number of groups, not the number of facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions.measures import is_saturated
from roadpulse.operators.star import (
    count_where,
    event_attribute,
    mean_parts,
    mean_rounded,
    merge_parts,
    per_place,
    with_calendar,
)
from roadpulse.plans.sqlparts import CALENDAR_CTE, EVENTS_CTE, mean_round
from roadpulse.rules import CITY, RAIN_EVENT_IDS
from roadpulse.sources import tables

TIME_LEVELS = ("annee", "mois", "jour_mois", "heure", "minute")


def _int(c: str) -> Column:
    return F.col(c).cast("int").alias(c)


def rollup_time_frame(fact: DataFrame, limit: int | None = 100) -> DataFrame:
    """ROLLUP over year, month, day, hour and minute with a level bitmask."""
    f = with_calendar(fact.select("id_temps", "indice_congestion", "vitesse_moyenne_kmh",
                                  "volume_vehicules", "delai_supplementaire_min"), TIME_LEVELS)
    fine = f.groupBy(*TIME_LEVELS).agg(
        F.count(F.lit(1)).alias("n"),
        *mean_parts("indice_congestion"),
        F.min("vitesse_moyenne_kmh").alias("vmin"),
        *mean_parts("vitesse_moyenne_kmh"),
        F.max("indice_congestion").alias("imax"),
        F.sum("volume_vehicules").alias("vol"),
        *mean_parts("delai_supplementaire_min"),
    )
    merged = [
        F.sum("n").alias("nb_mesures"),
        *merge_parts("indice_congestion"),
        F.min("vmin").alias("vmin"),
        *merge_parts("vitesse_moyenne_kmh"),
        F.max("imax").alias("imax"),
        F.sum("vol").alias("volume_total"),
        *merge_parts("delai_supplementaire_min"),
    ]
    # The five non-empty levels of the roll-up, then the grand total as a
    # global aggregate, which has its row (count 0) even with no facts.
    sets = [list(TIME_LEVELS[:i]) for i in range(len(TIME_LEVELS), 0, -1)]
    levels = fine.groupingSets(sets, *TIME_LEVELS).agg(F.grouping_id().alias("niveau"), *merged)
    total = fine.agg(*merged).select(*[F.lit(None).cast("int").alias(c) for c in TIME_LEVELS],
                                     F.lit(2 ** len(TIME_LEVELS) - 1).alias("niveau"), "*")
    g = levels.unionByName(total.select(*levels.columns))
    out = g.select(
        *[_int(c) for c in TIME_LEVELS],
        F.col("niveau").cast("int").alias("niveau"),
        F.coalesce(F.col("nb_mesures"), F.lit(0)).cast("bigint").alias("nb_mesures"),
        mean_rounded("indice_congestion", 3).alias("congestion_moyenne"),
        F.round("vmin", 1).cast("double").alias("vitesse_min_kmh"),
        mean_rounded("vitesse_moyenne_kmh", 1).alias("vitesse_moy_kmh"),
        F.round("imax", 3).cast("double").alias("congestion_max"),
        F.col("volume_total").cast("bigint").alias("volume_total"),
        mean_rounded("delai_supplementaire_min", 2).alias("delai_moy_min"),
    )
    out = out.orderBy(F.desc("niveau"), *[F.asc(c) for c in TIME_LEVELS])
    return out.limit(limit) if limit is not None else out


GEO_LEVELS = ("arrondissement", "quartier", "axe_principal", "nom_segment")


def drilldown_geo_frame(fact: DataFrame, places: DataFrame, limit: int | None = 50) -> DataFrame:
    """ROLLUP over borough, district, road and segment name with a level label."""
    pre = per_place(
        fact, places, (), GEO_LEVELS,
        [
            F.count(F.lit(1)).alias("n"),
            *mean_parts("indice_congestion"),
            *mean_parts("vitesse_moyenne_kmh"),
            *mean_parts("delai_supplementaire_min"),
            F.sum("volume_vehicules").alias("vol"),
            count_where(is_saturated(F.col("niveau_service"))).alias("nef"),
        ],
        active_only=False,
    )
    fine = pre.groupBy(*GEO_LEVELS).agg(
        F.sum("n").alias("n"), *merge_parts("indice_congestion"), *merge_parts("vitesse_moyenne_kmh"),
        *merge_parts("delai_supplementaire_min"), F.sum("vol").alias("vol"), F.sum("nef").alias("nef"),
    )
    g = fine.rollup(*GEO_LEVELS).agg(
        F.grouping("arrondissement").alias("g_a"), F.grouping("quartier").alias("g_q"),
        F.grouping("axe_principal").alias("g_x"), F.grouping("nom_segment").alias("g_s"),
        F.sum("n").alias("nb_mesures"), *merge_parts("indice_congestion"),
        *merge_parts("vitesse_moyenne_kmh"), *merge_parts("delai_supplementaire_min"),
        F.sum("vol").alias("volume_total"), F.sum("nef").alias("heures_saturees"),
    )
    label = (F.when(F.col("g_a") == 1, "Niveau VILLE")
             .when(F.col("g_q") == 1, "Niveau ARRONDISSEMENT")
             .when(F.col("g_x") == 1, "Niveau QUARTIER")
             .when(F.col("g_s") == 1, "Niveau AXE")
             .otherwise("Niveau SEGMENT"))
    out = g.select(
        F.lit(CITY).alias("ville"), *GEO_LEVELS, label.alias("niveau_drill"),
        F.col("nb_mesures").cast("bigint").alias("nb_mesures"),
        mean_rounded("indice_congestion", 3).alias("congestion_moyenne"),
        mean_rounded("vitesse_moyenne_kmh", 1).alias("vitesse_moy_kmh"),
        mean_rounded("delai_supplementaire_min", 2).alias("delai_moy_min"),
        F.col("volume_total").cast("bigint").alias("volume_total"),
        F.col("heures_saturees").cast("bigint").alias("heures_saturees"),
    ).orderBy(F.asc_nulls_last("arrondissement"), F.asc_nulls_last("quartier"),
              F.asc_nulls_last("axe_principal"), F.desc("congestion_moyenne"),
              F.asc_nulls_last("nom_segment"))
    return out.limit(limit) if limit is not None else out


def _rain(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("id_evenement").isin(*RAIN_EVENT_IDS))


def slice_rain_frame(fact: DataFrame) -> DataFrame:
    """Rain and storm facts by condition, day band and weekend."""
    f = with_calendar(_rain(fact.select("id_temps", "id_evenement", "indice_congestion", "vitesse_moyenne_kmh",
                                        "delai_supplementaire_min", "longueur_bouchon_km", "volume_vehicules")),
                      ("tranche_horaire", "est_weekend"))
    g = f.groupBy("id_evenement", "tranche_horaire", "est_weekend").agg(
        F.count(F.lit(1)).alias("nb_mesures"),
        *mean_parts("indice_congestion"), *mean_parts("vitesse_moyenne_kmh"),
        *mean_parts("delai_supplementaire_min"), *mean_parts("longueur_bouchon_km"),
        F.sum("volume_vehicules").alias("volume_total"),
    )
    ev = F.col("id_evenement")
    keys = ("condition_meteo", "impact_trafic", "tranche_horaire", "est_weekend")
    return g.select(
        event_attribute(ev, "sous_type").alias("condition_meteo"),
        event_attribute(ev, "impact_trafic").alias("impact_trafic"),
        "tranche_horaire", "est_weekend", "nb_mesures",
        mean_rounded("indice_congestion", 3).alias("congestion_moyenne"),
        mean_rounded("vitesse_moyenne_kmh", 1).alias("vitesse_moy_kmh"),
        mean_rounded("delai_supplementaire_min", 2).alias("delai_moy_min"),
        mean_rounded("longueur_bouchon_km", 3).alias("longueur_bouchon_moy"),
        F.col("volume_total").cast("bigint").alias("volume_total"),
    ).orderBy(F.desc("congestion_moyenne"), *keys)


def dice_rain_weekday_frame(fact: DataFrame, places: DataFrame, weekday: int = 4,
                            limit: int | None = 20) -> DataFrame:
    """One weekday, rain and critical roads: the most congested combinations."""
    f = with_calendar(_rain(fact.select("id_temps", "id_lieu", "id_evenement", "indice_congestion",
                                        "vitesse_moyenne_kmh", "delai_supplementaire_min", "volume_vehicules",
                                        "flag_incident")),
                      ("jour_semaine", "nom_jour", "tranche_horaire"))
    f = f.where(F.col("jour_semaine") == weekday)
    critical = places.where(F.col("est_axe_critique"))
    pre = per_place(
        f, critical, ("nom_jour", "tranche_horaire", "id_evenement"), ("quartier", "axe_principal"),
        [
            F.count(F.lit(1)).alias("n"), *mean_parts("indice_congestion"),
            F.max("indice_congestion").alias("imax"), *mean_parts("vitesse_moyenne_kmh"),
            *mean_parts("delai_supplementaire_min"), F.sum("volume_vehicules").alias("vol"),
            count_where(F.col("flag_incident")).alias("inc"),
        ],
        active_only=False,
    )
    pre = pre.withColumn("condition_meteo", event_attribute(F.col("id_evenement"), "sous_type"))
    keys = ("nom_jour", "tranche_horaire", "condition_meteo", "quartier", "axe_principal")
    g = pre.groupBy(*keys).agg(
        F.sum("n").alias("nb_mesures"), *merge_parts("indice_congestion"), F.max("imax").alias("imax"),
        *merge_parts("vitesse_moyenne_kmh"), *merge_parts("delai_supplementaire_min"),
        F.sum("vol").alias("nb_vehicules_total"), F.sum("inc").alias("nb_incidents"),
    )
    out = g.select(
        *keys, F.col("nb_mesures").cast("bigint").alias("nb_mesures"),
        mean_rounded("indice_congestion", 3).alias("congestion_moyenne"),
        F.round("imax", 3).cast("double").alias("congestion_max"),
        mean_rounded("vitesse_moyenne_kmh", 1).alias("vitesse_moy_kmh"),
        mean_rounded("delai_supplementaire_min", 2).alias("delai_moy_min"),
        F.col("nb_vehicules_total").cast("bigint").alias("nb_vehicules_total"),
        F.col("nb_incidents").cast("bigint").alias("nb_incidents"),
    ).orderBy(F.desc("congestion_moyenne"), *keys)
    return out.limit(limit) if limit is not None else out


CUBE_KEYS = ("nom_jour", "jour_semaine", "heure", "condition_meteo")


def cube_day_hour_weather_frame(fact: DataFrame, limit: int | None = 50,
                                level: str | None = "Jour x Heure") -> DataFrame:
    """CUBE over day name, weekday, hour and weather condition, labelled by
    level; only the requested level is computed (its grouping sets are
    asked for directly instead of expanding all sixteen)."""
    f = with_calendar(fact.select("id_temps", "id_evenement", "indice_congestion", "vitesse_moyenne_kmh",
                                  "volume_vehicules"), ("nom_jour", "jour_semaine", "heure"))
    f = f.where(F.col("id_evenement").between(1, 15))
    fine = f.groupBy("nom_jour", "jour_semaine", "heure", "id_evenement").agg(
        F.count(F.lit(1)).alias("n"), *mean_parts("indice_congestion"),
        *mean_parts("vitesse_moyenne_kmh"), F.sum("volume_vehicules").alias("vol"),
    ).withColumn("condition_meteo", event_attribute(F.col("id_evenement"), "sous_type")).drop("id_evenement")
    aggs = [F.sum("n").alias("nb_mesures"), *merge_parts("indice_congestion"),
            *merge_parts("vitesse_moyenne_kmh"), F.sum("vol").alias("volume_total")]
    sets = {
        # The label ignores the weekday, so this level is two grouping sets.
        "Jour x Heure": [["nom_jour", "jour_semaine", "heure"], ["nom_jour", "heure"]],
    }
    flags = [F.grouping("nom_jour").alias("g_j"), F.grouping("heure").alias("g_h")]
    if level in sets:
        g = fine.groupingSets(sets[level], "nom_jour", "jour_semaine", "heure").agg(
            *aggs, *flags, F.lit(1).alias("g_c")).withColumn("condition_meteo", F.lit(None).cast("string"))
    else:
        g = fine.cube(*CUBE_KEYS).agg(*aggs, *flags, F.grouping("condition_meteo").alias("g_c"))
    label = (F.when((F.col("g_j") == 1) & (F.col("g_h") == 1) & (F.col("g_c") == 1), "TOTAL GLOBAL")
             .when((F.col("g_h") == 1) & (F.col("g_c") == 1), "Total par JOUR")
             .when((F.col("g_j") == 1) & (F.col("g_c") == 1), "Total par HEURE")
             .when(F.col("g_c") == 1, "Jour x Heure")
             .otherwise("Jour x Heure x Meteo"))
    out = g.select(
        "nom_jour", F.col("jour_semaine").cast("int").alias("jour_semaine"),
        F.col("heure").cast("int").alias("heure"), "condition_meteo",
        label.alias("dimension_active"),
        F.col("nb_mesures").cast("bigint").alias("nb_mesures"),
        mean_rounded("indice_congestion", 3).alias("congestion_moyenne"),
        mean_rounded("vitesse_moyenne_kmh", 1).alias("vitesse_moy_kmh"),
        F.col("volume_total").cast("bigint").alias("volume_total"),
    )
    if level is not None:
        out = out.where(F.col("dimension_active") == level)
    out = out.orderBy(F.asc_nulls_last("jour_semaine"), F.asc_nulls_last("heure"), F.asc_nulls_last("nom_jour"))
    return out.limit(limit) if limit is not None else out


MONTH_KEYS = ("annee", "mois", "nom_mois", "quartier", "axe_principal")


def monthly_roads(fact: DataFrame, places: DataFrame) -> DataFrame:
    """Monthly mean congestion (rounded), speed and volume per district and road."""
    f = with_calendar(fact.select("id_temps", "id_lieu", "indice_congestion", "vitesse_moyenne_kmh",
                                  "volume_vehicules"), ("annee", "mois", "nom_mois"))
    pre = per_place(
        f, places, ("annee", "mois", "nom_mois"), ("quartier", "axe_principal"),
        [*mean_parts("indice_congestion"), *mean_parts("vitesse_moyenne_kmh"),
         F.sum("volume_vehicules").alias("vol")],
        active_only=False,
    )
    g = pre.groupBy(*MONTH_KEYS).agg(
        *merge_parts("indice_congestion"), *merge_parts("vitesse_moyenne_kmh"), F.sum("vol").alias("vol"))
    return g.select(
        F.col("annee").cast("int").alias("annee"), F.col("mois").cast("int").alias("mois"),
        "nom_mois", "quartier", "axe_principal",
        mean_rounded("indice_congestion", 3).alias("congestion_moy"),
        mean_rounded("vitesse_moyenne_kmh", 1).alias("vitesse_moy"),
        F.col("vol").cast("bigint").alias("volume_total"),
    )


def _with_rank(m: DataFrame) -> DataFrame:
    # Ranking within a month: one window partition per month, whose size is
    # bounded by the number of roads, not by the facts.
    w = Window.partitionBy("annee", "mois").orderBy(F.desc("congestion_moy"))
    return m.withColumn("rang_du_mois", F.rank().over(w).cast("int"))


def monthly_rank_frame(fact: DataFrame, places: DataFrame, limit: int | None = 50) -> DataFrame:
    out = _with_rank(monthly_roads(fact, places)).orderBy(
        "annee", "mois", "rang_du_mois", "quartier", "axe_principal")
    return out.limit(limit) if limit is not None else out


def monthly_change_frame(fact: DataFrame, places: DataFrame, limit: int | None = 50) -> DataFrame:
    m = _with_rank(monthly_roads(fact, places))
    # Previous month present per road: one window partition per road, sized
    # by the number of months.
    w = Window.partitionBy("quartier", "axe_principal").orderBy("annee", "mois")
    prev = F.lag("congestion_moy", 1).over(w)
    m = m.withColumn("congestion_mois_precedent", prev)
    trend = (F.when(F.col("congestion_moy") > F.col("congestion_mois_precedent"), "DETERIORATION")
             .when(F.col("congestion_moy") < F.col("congestion_mois_precedent"), "AMELIORATION")
             .otherwise("STABLE"))
    out = m.select(
        "annee", "mois", "nom_mois", "quartier", "axe_principal", "congestion_moy", "vitesse_moy",
        "volume_total", "congestion_mois_precedent",
        F.round(F.col("congestion_moy") - F.col("congestion_mois_precedent"), 3).alias("variation"),
        trend.alias("tendance"), "rang_du_mois",
    ).orderBy("annee", "mois", "rang_du_mois", "quartier", "axe_principal").drop("rang_du_mois")
    return out.limit(limit) if limit is not None else out


# --- queries of (spark, root) ------------------------------------------------

def rollup_time(spark: SparkSession, root: str, limit: int | None = 100) -> DataFrame:
    return rollup_time_frame(tables.fait_embouteillage(spark, root), limit)


def drilldown_geo(spark: SparkSession, root: str, limit: int | None = 50) -> DataFrame:
    return drilldown_geo_frame(tables.fait_embouteillage(spark, root), tables.dim_lieu(spark, root), limit)


def slice_rain(spark: SparkSession, root: str) -> DataFrame:
    return slice_rain_frame(tables.fait_embouteillage(spark, root))


def dice_rain_weekday(spark: SparkSession, root: str, weekday: int = 4, limit: int | None = 20) -> DataFrame:
    return dice_rain_weekday_frame(tables.fait_embouteillage(spark, root), tables.dim_lieu(spark, root),
                                   weekday, limit)


def cube_day_hour_weather(spark: SparkSession, root: str, limit: int | None = 50) -> DataFrame:
    return cube_day_hour_weather_frame(tables.fait_embouteillage(spark, root), limit)


def monthly_rank(spark: SparkSession, root: str, limit: int | None = 50) -> DataFrame:
    return monthly_rank_frame(tables.fait_embouteillage(spark, root), tables.dim_lieu(spark, root), limit)


def monthly_change(spark: SparkSession, root: str, limit: int | None = 50) -> DataFrame:
    return monthly_change_frame(tables.fait_embouteillage(spark, root), tables.dim_lieu(spark, root), limit)



# --- expected-result SQL (DuckDB) ----------------------------------------------

ROLLUP_TIME_SQL = f"""
WITH {CALENDAR_CTE}
SELECT c.annee, c.mois, c.jour_mois, c.heure, c.minute,
       CAST(grouping(c.annee, c.mois, c.jour_mois, c.heure, c.minute) AS INTEGER) AS niveau,
       count(*) AS nb_mesures, {mean_round('f.indice_congestion', 4, 3)} AS congestion_moyenne,
       CAST(round(min(f.vitesse_moyenne_kmh), 1) AS DOUBLE) AS vitesse_min_kmh,
       {mean_round('f.vitesse_moyenne_kmh', 2, 1)} AS vitesse_moy_kmh,
       CAST(round(max(f.indice_congestion), 3) AS DOUBLE) AS congestion_max,
       CAST(sum(f.volume_vehicules) AS BIGINT) AS volume_total,
       {mean_round('f.delai_supplementaire_min', 2, 2)} AS delai_moy_min
FROM fait_embouteillage f JOIN cal c ON f.id_temps = c.id_temps
GROUP BY ROLLUP (c.annee, c.mois, c.jour_mois, c.heure, c.minute)
ORDER BY niveau DESC, c.annee, c.mois, c.jour_mois, c.heure, c.minute LIMIT 100
"""

SLICE_RAIN_SQL = f"""
WITH {CALENDAR_CTE}, {EVENTS_CTE}
SELECT ev.condition_meteo, ev.impact_trafic, c.tranche_horaire, c.est_weekend, count(*) AS nb_mesures,
       {mean_round('f.indice_congestion', 4, 3)} AS congestion_moyenne,
       {mean_round('f.vitesse_moyenne_kmh', 2, 1)} AS vitesse_moy_kmh,
       {mean_round('f.delai_supplementaire_min', 2, 2)} AS delai_moy_min,
       {mean_round('f.longueur_bouchon_km', 3, 3)} AS longueur_bouchon_moy,
       CAST(sum(f.volume_vehicules) AS BIGINT) AS volume_total
FROM fait_embouteillage f JOIN cal c ON f.id_temps = c.id_temps JOIN ev ON f.id_evenement = ev.id_evenement
WHERE f.id_evenement IN (4, 5, 6)
GROUP BY ev.condition_meteo, ev.impact_trafic, c.tranche_horaire, c.est_weekend
ORDER BY congestion_moyenne DESC, ev.condition_meteo, ev.impact_trafic, c.tranche_horaire, c.est_weekend
"""

MONTHLY_RANK_SQL = f"""
WITH {CALENDAR_CTE},
m AS (
  SELECT c.annee, c.mois, c.nom_mois, l.quartier, l.axe_principal,
         {mean_round('f.indice_congestion', 4, 3)} AS congestion_moy,
         {mean_round('f.vitesse_moyenne_kmh', 2, 1)} AS vitesse_moy,
         CAST(sum(f.volume_vehicules) AS BIGINT) AS volume_total
  FROM fait_embouteillage f JOIN cal c ON f.id_temps = c.id_temps JOIN dim_lieu l ON f.id_lieu = l.id_lieu
  GROUP BY c.annee, c.mois, c.nom_mois, l.quartier, l.axe_principal
)
SELECT *, CAST(rank() OVER (PARTITION BY annee, mois ORDER BY congestion_moy DESC) AS INTEGER) AS rang_du_mois
FROM m ORDER BY annee, mois, rang_du_mois, quartier, axe_principal LIMIT 50
"""

DRILLDOWN_GEO_SQL = f"""
SELECT 'Douala' AS ville, l.arrondissement, l.quartier, l.axe_principal, l.nom_segment,
       CASE WHEN grouping(l.arrondissement) = 1 THEN 'Niveau VILLE'
            WHEN grouping(l.quartier) = 1 THEN 'Niveau ARRONDISSEMENT'
            WHEN grouping(l.axe_principal) = 1 THEN 'Niveau QUARTIER'
            WHEN grouping(l.nom_segment) = 1 THEN 'Niveau AXE' ELSE 'Niveau SEGMENT' END AS niveau_drill,
       count(*) AS nb_mesures, {mean_round('f.indice_congestion', 4, 3)} AS congestion_moyenne,
       {mean_round('f.vitesse_moyenne_kmh', 2, 1)} AS vitesse_moy_kmh,
       {mean_round('f.delai_supplementaire_min', 2, 2)} AS delai_moy_min,
       CAST(sum(f.volume_vehicules) AS BIGINT) AS volume_total,
       count(*) FILTER (WHERE f.niveau_service IN ('E', 'F')) AS heures_saturees
FROM fait_embouteillage f JOIN dim_lieu l ON f.id_lieu = l.id_lieu
GROUP BY ROLLUP (l.arrondissement, l.quartier, l.axe_principal, l.nom_segment)
ORDER BY l.arrondissement NULLS LAST, l.quartier NULLS LAST, l.axe_principal NULLS LAST,
         congestion_moyenne DESC, l.nom_segment NULLS LAST LIMIT 50
"""

MONTHLY_CHANGE_SQL = f"""
WITH {CALENDAR_CTE},
m AS (
  SELECT c.annee, c.mois, c.nom_mois, l.quartier, l.axe_principal,
         {mean_round('f.indice_congestion', 4, 3)} AS congestion_moy,
         {mean_round('f.vitesse_moyenne_kmh', 2, 1)} AS vitesse_moy,
         CAST(sum(f.volume_vehicules) AS BIGINT) AS volume_total
  FROM fait_embouteillage f JOIN cal c ON f.id_temps = c.id_temps JOIN dim_lieu l ON f.id_lieu = l.id_lieu
  GROUP BY c.annee, c.mois, c.nom_mois, l.quartier, l.axe_principal
),
r AS (
  SELECT *, rank() OVER (PARTITION BY annee, mois ORDER BY congestion_moy DESC) AS rang_du_mois,
         lag(congestion_moy) OVER (PARTITION BY quartier, axe_principal ORDER BY annee, mois)
           AS congestion_mois_precedent
  FROM m
)
SELECT annee, mois, nom_mois, quartier, axe_principal, congestion_moy, vitesse_moy, volume_total,
       congestion_mois_precedent,
       CAST(round(CAST(congestion_moy AS DECIMAL(18,3)) - CAST(congestion_mois_precedent AS DECIMAL(18,3)), 3)
            AS DOUBLE) AS variation,
       CASE WHEN congestion_moy > congestion_mois_precedent THEN 'DETERIORATION'
            WHEN congestion_moy < congestion_mois_precedent THEN 'AMELIORATION' ELSE 'STABLE' END AS tendance
FROM r ORDER BY annee, mois, rang_du_mois, quartier, axe_principal LIMIT 50
"""

DICE_RAIN_WEEKDAY_SQL = f"""
WITH {CALENDAR_CTE}, {EVENTS_CTE}
SELECT c.nom_jour, c.tranche_horaire, ev.condition_meteo, l.quartier, l.axe_principal, count(*) AS nb_mesures,
       {mean_round('f.indice_congestion', 4, 3)} AS congestion_moyenne,
       CAST(round(max(f.indice_congestion), 3) AS DOUBLE) AS congestion_max,
       {mean_round('f.vitesse_moyenne_kmh', 2, 1)} AS vitesse_moy_kmh,
       {mean_round('f.delai_supplementaire_min', 2, 2)} AS delai_moy_min,
       CAST(sum(f.volume_vehicules) AS BIGINT) AS nb_vehicules_total,
       count(*) FILTER (WHERE f.flag_incident) AS nb_incidents
FROM fait_embouteillage f JOIN cal c ON f.id_temps = c.id_temps JOIN ev ON f.id_evenement = ev.id_evenement
JOIN dim_lieu l ON f.id_lieu = l.id_lieu
WHERE c.jour_semaine = 4 AND f.id_evenement IN (4, 5, 6) AND l.est_axe_critique
GROUP BY c.nom_jour, c.tranche_horaire, ev.condition_meteo, l.quartier, l.axe_principal
ORDER BY congestion_moyenne DESC, c.nom_jour, c.tranche_horaire, ev.condition_meteo, l.quartier, l.axe_principal
LIMIT 20
"""

CUBE_DAY_HOUR_WEATHER_SQL = f"""
WITH {CALENDAR_CTE}, {EVENTS_CTE},
g AS (
  SELECT c.nom_jour, c.jour_semaine, c.heure, ev.condition_meteo,
         CASE WHEN grouping(c.nom_jour) = 1 AND grouping(c.heure) = 1 AND grouping(ev.condition_meteo) = 1
                THEN 'TOTAL GLOBAL'
              WHEN grouping(c.heure) = 1 AND grouping(ev.condition_meteo) = 1 THEN 'Total par JOUR'
              WHEN grouping(c.nom_jour) = 1 AND grouping(ev.condition_meteo) = 1 THEN 'Total par HEURE'
              WHEN grouping(ev.condition_meteo) = 1 THEN 'Jour x Heure'
              ELSE 'Jour x Heure x Meteo' END AS dimension_active,
         count(*) AS nb_mesures, {mean_round('f.indice_congestion', 4, 3)} AS congestion_moyenne,
         {mean_round('f.vitesse_moyenne_kmh', 2, 1)} AS vitesse_moy_kmh,
         CAST(sum(f.volume_vehicules) AS BIGINT) AS volume_total
  FROM fait_embouteillage f JOIN cal c ON f.id_temps = c.id_temps JOIN ev ON f.id_evenement = ev.id_evenement
  GROUP BY CUBE (c.nom_jour, c.jour_semaine, c.heure, ev.condition_meteo)
)
SELECT * FROM g WHERE dimension_active = 'Jour x Heure'
ORDER BY jour_semaine NULLS LAST, heure NULLS LAST, nom_jour LIMIT 50
"""
