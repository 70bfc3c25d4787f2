"""Profiles and monitoring of the inputs: the road network, hourly weather,
usable readings, delivery batches, coverage of the 5-minute grid and the
feed's defects."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions.literals import epoch_micros, ntz
from roadpulse.functions.numeric import percent_rounded
from roadpulse.operators import readings as RD
from roadpulse.operators.segments import road_segments
from roadpulse.operators.weather import weather_hours
from roadpulse.plans.loads import DEFAULT_AS_OF, READING_MEASURES_SQL, WEATHER_HOURS_LOAD_SQL, places_with_new_segments
from roadpulse.plans.sqlparts import SEGMENTS_CTE, critical_sql, pct_round
from roadpulse.rules import DEFAULT_RULES
from roadpulse.sources import tables

SLOTS_PER_DAY = 24 * 60 // DEFAULT_RULES.slot_minutes


def network_profile_frame(segments: DataFrame) -> DataFrame:
    return segments.agg(
        F.count(F.lit(1)).alias("nb_segments"),
        F.count_if(F.col("type_route") == "Voie rapide").alias("nb_voie_rapide"),
        F.count_if(F.col("type_route") == "Avenue principale").alias("nb_avenue_principale"),
        F.count_if(F.col("type_route") == "Rue secondaire").alias("nb_rue_secondaire"),
        F.count_if(F.col("est_axe_critique")).alias("nb_critiques"),
        F.sum(F.col("longueur_km").cast("decimal(38,9)")).alias("km"),
    ).select("nb_segments", "nb_voie_rapide", "nb_avenue_principale", "nb_rue_secondaire", "nb_critiques",
             F.round("km", 1).cast("double").alias("km_total"))


def network_profile(spark: SparkSession, root: str) -> DataFrame:
    """Segment count, counts by main road type, critical count, total km."""
    return network_profile_frame(road_segments(tables.road_edges(spark, root), DEFAULT_AS_OF))


def longest_critical_segments(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` longest critical segments, ties by code."""
    seg = road_segments(tables.road_edges(spark, root), DEFAULT_AS_OF).where(F.col("est_axe_critique"))
    top = seg.orderBy(F.desc("longueur_km"), "code_segment").limit(k)
    w = Window.orderBy(F.desc("longueur_km"), "code_segment")
    return top.select(F.row_number().over(w).cast("int").alias("rang"), "code_segment", "nom_segment",
                      "type_route", "longueur_km").orderBy("rang")


def weather_profile_frame(hours: DataFrame) -> DataFrame:
    total = hours.agg(
        F.count(F.lit(1)).alias("n_total"),
        F.round(F.avg("temperature_c"), 1).alias("temperature_moy"),
        F.round(F.sum("precipitation_mm"), 0).alias("precipitation_totale"),
    )
    by = hours.groupBy("condition_meteo").agg(F.count(F.lit(1)).alias("nb_heures"))
    # The overall figures are one row: joined on a constant key, not a cross join.
    j = by.withColumn("__k", F.lit(1)).join(total.withColumn("__k", F.lit(1)), "__k").drop("__k")
    return j.select("condition_meteo", "nb_heures",
                    percent_rounded(F.col("nb_heures"), F.col("n_total"), 1).alias("part_pct"),
                    "n_total", "temperature_moy", "precipitation_totale")


def weather_profile(spark: SparkSession, root: str) -> DataFrame:
    """Hours per weather condition with their share and the overall figures."""
    return weather_profile_frame(weather_hours(tables.weather_payloads(spark, root)))


def traffic_profile(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Usable readings by service level, with the overall figures."""
    readings = RD.distinct_readings(tables.traffic_readings(spark, root), RD.MEASURED_FROM)
    r = RD.measured(RD.with_place(readings, places_with_new_segments(spark, root, as_of)))
    means = {"volume_moy": ("volume_vehicules", 1), "vitesse_moy": ("vitesse_moyenne_kmh", 1), "indice_moy": ("indice_congestion", 2)}
    # The feed is measured once: levels and overall figures both come from its counts by level and place.
    parts = r.groupBy("niveau_service", "id_lieu").agg(
        F.count(F.lit(1)).alias("nb"), *(F.sum(c).alias(f"somme_{n}") for n, (c, _) in means.items()),
        *(F.count(c).alias(f"nb_{n}") for n, (c, _) in means.items()))
    levels = parts.rollup("niveau_service").agg(
        F.grouping("niveau_service").alias("tous"), F.sum("nb").alias("nb"), F.count_distinct("id_lieu").alias("lieux"),
        *(F.round(F.sum(f"somme_{n}") / F.sum(f"nb_{n}"), digits).alias(f"total_{n}") for n, (_, digits) in means.items()))
    overall = lambda c: F.max(F.when(F.col("tous") == 1, F.col(c))).over(Window.partitionBy())  # one row a level
    return levels.select("*", overall("nb").alias("n_total"), overall("lieux").alias("nb_segments"),
                         *(overall(f"total_{n}").alias(n) for n in means)).where("tous = 0") \
        .select("niveau_service", "nb", percent_rounded(F.col("nb"), F.col("n_total"), 1).alias("part_pct"),
                "n_total", "nb_segments", *means)


def late_readings_report(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery batch: readings, late arrivals and the largest delay."""
    r = RD.distinct_readings(tables.traffic_readings(spark, root), ("id_lecture", "lot_id", "date_heure", "recu_le"))
    late = F.col("recu_le") > F.timestamp_add("HOUR", F.lit(1), F.col("date_heure"))
    g = r.groupBy("lot_id").agg(
        F.count(F.lit(1)).alias("nb_lectures"),
        F.count_if(late).alias("nb_retard"),
        F.max(epoch_micros(F.col("recu_le")) - epoch_micros(F.col("date_heure")))
        .alias("retard_us"),
        F.min("date_heure").alias("premiere_mesure"),
        F.max("date_heure").alias("derniere_mesure"),
    )
    minutes = F.when(F.col("retard_us") >= 0, F.floor(F.col("retard_us") / 60_000_000)) \
        .otherwise(F.ceil(F.col("retard_us") / 60_000_000))
    return g.select("lot_id", "nb_lectures", "nb_retard", minutes.cast("bigint").alias("retard_max_min"),
                    "premiere_mesure", "derniere_mesure")


def reading_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per segment code and day: observed and missing slots of the 288."""
    r = tables.traffic_readings(spark, root).select("code_segment", "date_heure")
    slot = RD.slot_of(F.col("date_heure"))
    r = r.select("code_segment", slot.alias("slot")).where(F.minute("slot") % DEFAULT_RULES.slot_minutes == 0)
    g = r.groupBy("code_segment", F.to_date("slot").alias("jour")).agg(
        F.count_distinct("slot").alias("nb_creneaux_observes"))
    return g.select("code_segment", "jour", "nb_creneaux_observes",
                    (F.lit(SLOTS_PER_DAY) - F.col("nb_creneaux_observes")).cast("bigint").alias("nb_creneaux_manquants"),
                    (F.col("nb_creneaux_observes") / F.lit(float(SLOTS_PER_DAY))).alias("taux_couverture"))


def approx_distinct_segments_daily(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct segment codes per day (HyperLogLog++, relative
    standard deviation ``rsd``): one small sketch per day and partition,
    merged, instead of shuffling every distinct code."""
    r = tables.traffic_readings(spark, root)
    return r.groupBy(F.to_date("date_heure").alias("jour")).agg(
        F.approx_count_distinct("code_segment", rsd).alias("nb_segments"))


QUALITY_CHECKS = (
    "ligne_repetee", "cle_repetee", "code_inconnu", "hors_grille", "hors_calendrier", "volume_nul",
    "volume_negatif", "sans_mesure", "indice_zero", "vitesse_zero", "retard_1h",
)


def readings_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Count of each kind of defect in the reading feed, one row per check."""
    raw = tables.traffic_readings(spark, root)
    places = tables.dim_lieu(spark, root).select("code_segment").distinct().withColumn("__known", F.lit(True))
    total_rows = raw.agg(F.count(F.lit(1)).alias("n"))
    r = RD.distinct_readings(raw)
    slot = RD.slot_of(F.col("date_heure"))
    r = r.join(places, "code_segment", "left")
    per = r.agg(
        F.count(F.lit(1)).alias("distinct_n"),
        F.count_if(F.col("__known").isNull()).alias("code_inconnu"),
        F.count_if((F.second("date_heure") != 0) | (F.minute("date_heure") % 5 != 0)).alias("hors_grille"),
        F.count_if((F.col("date_heure") < ntz(dt.datetime(2022, 1, 1)))
                   | (F.col("date_heure") >= ntz(dt.datetime(2027, 1, 1)))).alias("hors_calendrier"),
        F.count_if(F.col("volume_vehicules").isNull()).alias("volume_nul"),
        F.count_if(F.col("volume_vehicules") < 0).alias("volume_negatif"),
        F.count_if(~RD.has_measure()).alias("sans_mesure"),
        F.count_if(F.col("indice_congestion") == 0).alias("indice_zero"),
        F.count_if(F.col("vitesse_moyenne_kmh") == 0).alias("vitesse_zero"),
        F.count_if(F.col("recu_le") > F.timestamp_add("HOUR", F.lit(1), F.col("date_heure"))).alias("retard_1h"),
    )
    keys = r.groupBy("code_segment", slot.alias("slot")).agg(F.count(F.lit(1)).alias("c")) \
        .agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("cle_repetee"))
    j = per.withColumn("__k", F.lit(1)).join(total_rows.withColumn("__k", F.lit(1)), "__k") \
        .join(keys.withColumn("__k", F.lit(1)), "__k")
    j = j.withColumn("ligne_repetee", F.col("n") - F.col("distinct_n"))
    stack = F.inline(F.array(*[F.struct(F.lit(c).alias("controle"), F.col(c).cast("bigint").alias("nb"))
                               for c in QUALITY_CHECKS]))
    return j.select(stack)



# --- expected-result SQL (DuckDB) ----------------------------------------------

LATE_READINGS_REPORT_SQL = """
WITH r AS (SELECT DISTINCT * FROM traffic_readings)
SELECT lot_id, count(*) AS nb_lectures,
       count(*) FILTER (WHERE recu_le > date_heure + INTERVAL 1 HOUR) AS nb_retard,
       CAST(trunc(max(epoch_us(recu_le) - epoch_us(date_heure)) / 60000000.0) AS BIGINT) AS retard_max_min,
       min(date_heure) AS premiere_mesure, max(date_heure) AS derniere_mesure
FROM r GROUP BY lot_id
"""

READING_COVERAGE_GAPS_SQL = """
WITH s AS (
  SELECT code_segment, date_trunc('minute', date_heure) AS slot FROM traffic_readings
  WHERE minute(date_trunc('minute', date_heure)) % 5 = 0
)
SELECT code_segment, CAST(slot AS DATE) AS jour, count(DISTINCT slot) AS nb_creneaux_observes,
       288 - count(DISTINCT slot) AS nb_creneaux_manquants, count(DISTINCT slot) / 288.0 AS taux_couverture
FROM s GROUP BY code_segment, CAST(slot AS DATE)
"""

READINGS_QUALITY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM traffic_readings),
k AS (SELECT DISTINCT code_segment FROM dim_lieu),
keys AS (SELECT code_segment, date_trunc('minute', date_heure) AS s, count(*) AS c FROM d GROUP BY ALL)
SELECT 'ligne_repetee' AS controle, (SELECT count(*) FROM traffic_readings) - (SELECT count(*) FROM d) AS nb
UNION ALL SELECT 'cle_repetee', coalesce((SELECT sum(c - 1) FROM keys), 0)
UNION ALL SELECT 'code_inconnu', count(*) FROM d WHERE code_segment NOT IN (SELECT code_segment FROM k)
UNION ALL SELECT 'hors_grille', count(*) FROM d WHERE second(date_heure) <> 0 OR minute(date_heure) % 5 <> 0
UNION ALL SELECT 'hors_calendrier', count(*) FROM d
  WHERE date_heure < TIMESTAMP '2022-01-01' OR date_heure >= TIMESTAMP '2027-01-01'
UNION ALL SELECT 'volume_nul', count(*) FROM d WHERE volume_vehicules IS NULL
UNION ALL SELECT 'volume_negatif', count(*) FROM d WHERE volume_vehicules < 0
UNION ALL SELECT 'sans_mesure', count(*) FROM d
  WHERE NOT coalesce(indice_congestion > 0 OR vitesse_moyenne_kmh > 0, FALSE)
UNION ALL SELECT 'indice_zero', count(*) FROM d WHERE indice_congestion = 0
UNION ALL SELECT 'vitesse_zero', count(*) FROM d WHERE vitesse_moyenne_kmh = 0
UNION ALL SELECT 'retard_1h', count(*) FROM d WHERE recu_le > date_heure + INTERVAL 1 HOUR
"""

NETWORK_PROFILE_SQL = f"""
WITH {SEGMENTS_CTE}
SELECT count(*) AS nb_segments, count(*) FILTER (WHERE type_route = 'Voie rapide') AS nb_voie_rapide,
       count(*) FILTER (WHERE type_route = 'Avenue principale') AS nb_avenue_principale,
       count(*) FILTER (WHERE type_route = 'Rue secondaire') AS nb_rue_secondaire,
       count(*) FILTER (WHERE {critical_sql('nom_segment')}) AS nb_critiques,
       CAST(round(sum(CAST(longueur_km AS DECIMAL(38,9))), 1) AS DOUBLE) AS km_total
FROM seg
"""

LONGEST_CRITICAL_SEGMENTS_SQL = f"""
WITH {SEGMENTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY longueur_km DESC, code_segment) AS INTEGER) AS rang, code_segment,
       nom_segment, type_route, longueur_km
FROM seg WHERE {critical_sql('nom_segment')}
ORDER BY longueur_km DESC, code_segment LIMIT 20
"""

TRAFFIC_PROFILE_SQL = f"""
WITH m AS ({READING_MEASURES_SQL}),
r AS (SELECT m.*, d.volume_vehicules FROM m JOIN (SELECT DISTINCT id_lecture, volume_vehicules FROM traffic_readings) d
      ON m.id_lecture = d.id_lecture),
t AS (SELECT count(*) AS n_total, count(DISTINCT id_lieu) AS nb_segments, round(avg(volume_vehicules), 1) AS volume_moy,
             round(avg(vitesse_moyenne_kmh), 1) AS vitesse_moy, round(avg(indice_congestion), 2) AS indice_moy FROM r)
SELECT r.niveau_service, count(*) AS nb, {pct_round('count(*)', 'any_value(t.n_total)', 1)} AS part_pct,
       any_value(t.n_total) AS n_total, any_value(t.nb_segments) AS nb_segments, any_value(t.volume_moy) AS volume_moy,
       any_value(t.vitesse_moy) AS vitesse_moy, any_value(t.indice_moy) AS indice_moy
FROM r, t GROUP BY r.niveau_service
"""

WEATHER_PROFILE_SQL = f"""
WITH h AS ({WEATHER_HOURS_LOAD_SQL}),
t AS (SELECT count(*) AS n_total, round(avg(temperature_c), 1) AS temperature_moy,
             round(sum(precipitation_mm), 0) AS precipitation_totale FROM h)
SELECT h.condition_meteo, count(*) AS nb_heures, {pct_round('count(*)', 'any_value(t.n_total)', 1)} AS part_pct,
       any_value(t.n_total) AS n_total, any_value(t.temperature_moy) AS temperature_moy,
       any_value(t.precipitation_totale) AS precipitation_totale
FROM h, t GROUP BY h.condition_meteo
"""
