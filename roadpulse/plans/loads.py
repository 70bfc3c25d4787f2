"""The daily load: segments, places, calendar, weather hours, reading measures
and quarantine, and the append-only fact load, as queries of ``(spark, root)``
and as jobs that write the warehouse.

A warehouse is a folder of parquet tables:

    segments/, segments_critiques/   road segments and the critical subset
    dim_lieu/, dim_temps/            place and calendar dimensions
    meteo_horaire/                   hourly weather
    quarantaine/                     rejected readings with their reason
    fait_embouteillage/              the fact, partitioned by 7-day bucket
    rapports_chargement/             kept/rejected/total counts per batch
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import facts as FA
from roadpulse.operators import places as PL
from roadpulse.operators import readings as RD
from roadpulse.operators.segments import SEGMENT_COLUMNS, critical_segments, road_segments
from roadpulse.operators.weather import WEATHER_HOUR_COLUMNS, error_responses, weather_hours
from roadpulse.plans.sqlparts import CURRENT_PLACES_CTE, SEGMENTS_CTE, borough_sql, critical_sql, district_sql
from roadpulse.plans.storage import write_weekly
from roadpulse.rules import DEFAULT_RULES, CityRules
from roadpulse.session import warehouse_dir
from roadpulse.sources import tables
from roadpulse.sources.files import path_exists

# Extraction and validity date used when a load is not given one, so that
# results repeat from run to run.
DEFAULT_AS_OF = dt.date(2025, 1, 1)
DEFAULT_BATCH_ID = "LOAD-20250101"
DEFAULT_LOAD_TIME = dt.datetime(2025, 1, 1, 5, 0)


# --- segments ------------------------------------------------------------------

def road_segments_load(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One segment per distinct exported edge."""
    return road_segments(tables.road_edges(spark, root), as_of).select(*SEGMENT_COLUMNS)


def write_road_segments(spark: SparkSession, root: str, warehouse: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Write the segment table and its critical subset; returns the segments."""
    seg = road_segments_load(spark, root, as_of)
    seg.write.mode("overwrite").parquet(os.path.join(warehouse, "segments"))
    stored = spark.read.parquet(os.path.join(warehouse, "segments"))
    critical_segments(stored).write.mode("overwrite").parquet(os.path.join(warehouse, "segments_critiques"))
    return stored


# --- places --------------------------------------------------------------------

PLACE_LOAD_COLUMNS = (
    "id_lieu", "code_segment", "nom_segment", "quartier", "arrondissement", "type_route", "longueur_km",
    "nombre_voies", "est_axe_critique", "est_actif", "version", "date_debut_validite",
)


def place_dimension_load(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Place rows for segment codes the dimension does not hold yet."""
    seg = road_segments(tables.road_edges(spark, root), as_of)
    return PL.new_places(seg, tables.dim_lieu(spark, root), as_of).select(*PLACE_LOAD_COLUMNS)


def append_new_places(spark: SparkSession, segments: DataFrame, dim_path: str,
                      as_of: dt.date = DEFAULT_AS_OF) -> int:
    """Append places for unseen codes to the stored dimension; a rerun on the
    same segments appends nothing. Returns the number of rows appended."""
    existing = spark.read.parquet(dim_path)
    added = PL.new_places(segments, existing, as_of).select(*existing.columns)
    staged = os.path.join(dim_path + "_staging", as_of.strftime("%Y%m%d"))
    added.write.mode("overwrite").parquet(staged)
    staged_df = spark.read.parquet(staged)
    n = staged_df.count()
    if n:
        staged_df.write.mode("append").parquet(dim_path)
    return n


SCD2_COLUMNS = (
    "id_lieu", "code_segment", "nom_segment", "type_route", "nombre_voies", "version", "est_actif",
    "date_debut_validite", "date_fin_validite",
)


def place_dimension_scd2_merge(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Merge today's segments into the place dimension as type-2 history and
    return the rows this wrote, read back from the stored dimension."""
    seg = road_segments(tables.road_edges(spark, root), as_of)
    target = os.path.join(warehouse_dir(spark), "lieux_historises", uuid.uuid4().hex)
    merged = merge_places_scd2(spark, seg, tables.table_path(root, "dim_lieu"), as_of, target)
    written = spark.read.parquet(changes_path(target)).select("id_lieu")
    return merged.join(written, "id_lieu", "left_semi").select(*SCD2_COLUMNS)


def changes_path(target_path: str) -> str:
    """Where a merge written to ``target_path`` lists the rows it closed or added."""
    return target_path.rstrip("/") + "_changements"


def merge_places_scd2(spark: SparkSession, segments: DataFrame, dim_path: str, as_of: dt.date,
                      target_path: str) -> DataFrame:
    """Write the merged dimension to ``target_path`` (a new location; the
    dimension being read is never overwritten in place), and the rows that
    changed beside it."""
    existing = spark.read.parquet(dim_path)
    PL.scd2_changes(segments, existing, as_of).write.mode("overwrite").parquet(changes_path(target_path))
    changes = spark.read.parquet(changes_path(target_path))
    PL.apply_scd2(existing, changes).select(*existing.columns).write.mode("overwrite").parquet(target_path)
    return spark.read.parquet(target_path)


# --- calendar and weather ----------------------------------------------------------

def weather_hours_load(spark: SparkSession, root: str) -> DataFrame:
    """One row per hour of the saved weather responses."""
    return weather_hours(tables.weather_payloads(spark, root)).select(*WEATHER_HOUR_COLUMNS)


def write_weather_hours(spark: SparkSession, root: str, warehouse: str) -> dict:
    """Write the hourly weather table; returns hours written and error bodies skipped."""
    payloads = tables.weather_payloads(spark, root)
    path = os.path.join(warehouse, "meteo_horaire")
    weather_hours(payloads).write.mode("overwrite").parquet(path)
    return {"heures": spark.read.parquet(path).count(), "reponses_en_erreur": error_responses(payloads).count()}


# --- readings ------------------------------------------------------------------

def places_with_new_segments(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The place dimension once the codes of the export that it lacks are in."""
    seg = road_segments(tables.road_edges(spark, root), as_of)
    return PL.places_after_load(tables.dim_lieu(spark, root), seg, as_of)


def reading_measures(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Derived measures of every resolvable reading of the feed."""
    return RD.reading_measures_frame(tables.traffic_readings(spark, root), places_with_new_segments(spark, root, as_of))


def reading_rejects(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Readings the fact load cannot use, with the first failing reason."""
    readings = tables.traffic_readings(spark, root).select(*RD.JUDGED_BY)
    classified = RD.classify(readings, places_with_new_segments(spark, root, as_of))
    return RD.rejects_frame(classified)


def place_id_bound(spark: SparkSession, root: str) -> int:
    """A number above every place id once new places are loaded: the stored
    maximum plus the exported edges (at most one new place each). Both are
    answered from parquet metadata."""
    return PL.max_id(tables.dim_lieu(spark, root), "id_lieu") + tables.road_edges(spark, root).count() + 1


def traffic_fact_load(spark: SparkSession, root: str, batch_id: str = DEFAULT_BATCH_ID,
                      as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """New facts the feed adds to the stored fact table."""
    places = places_with_new_segments(spark, root, as_of)
    readings = tables.traffic_readings(spark, root)
    classified = RD.classify(readings.drop("lot_id"), places)
    weather = weather_hours(tables.weather_payloads(spark, root))
    return FA.new_facts(classified, weather, tables.fait_embouteillage(spark, root), place_id_bound(spark, root),
                        batch_id,
                        RD.slot_range(readings)).select(*FA.FACT_LOAD_COLUMNS)


def load_facts(spark: SparkSession, readings: DataFrame, warehouse: str, batch_id: str,
               loaded_at: dt.datetime, rules: CityRules = DEFAULT_RULES) -> dict:
    """Load a batch of readings into the warehouse fact table.

    Quarantines rejected readings with their reason, appends only facts whose
    (slot, place) is not stored yet, and records kept, rejected and total
    counts. Classified readings are written once to a staging table so every
    count and write reads the same rows (and lineage stays short). A rerun
    on the same input, or after a stop, appends nothing twice.
    """
    places = spark.read.parquet(os.path.join(warehouse, "dim_lieu"))
    weather = spark.read.parquet(os.path.join(warehouse, "meteo_horaire"))
    fact_path = os.path.join(warehouse, "fait_embouteillage")
    staging = os.path.join(warehouse, "_staging", f"batch={batch_id}")
    RD.classify(readings, places, rules).write.mode("overwrite").parquet(staging)
    classified = spark.read.parquet(staging)
    RD.rejects_frame(classified).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
        .parquet(os.path.join(warehouse, "quarantaine", f"batch_id={batch_id}"))
    stored = spark.read.parquet(fact_path) if path_exists(spark, fact_path) else None
    if stored is None:
        from roadpulse.sources.schemas import FAIT_EMBOUTEILLAGE
        stored = spark.createDataFrame([], FAIT_EMBOUTEILLAGE)
    bound = PL.max_id(places, "id_lieu") + 1
    new = FA.with_load_time(
        FA.new_facts(classified, weather, stored, bound, batch_id, RD.slot_range(classified, rules), rules),
        loaded_at)
    new_path = os.path.join(warehouse, "_staging", f"facts={batch_id}")
    new.write.mode("overwrite").parquet(new_path)
    staged = spark.read.parquet(new_path)
    appended = staged.count()
    if appended:
        write_weekly(staged, fact_path, mode="append")
    counts = classified.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("raison").isNull()).alias("gardees"),
        F.count_if(F.col("raison").isNotNull()).alias("rejetees"),
    ).first()
    report = {"batch_id": batch_id, "total": counts["total"], "gardees": counts["gardees"],
              "rejetees": counts["rejetees"], "faits_ajoutes": appended}
    spark.createDataFrame([report]).write.mode("append").parquet(os.path.join(warehouse, "rapports_chargement"))
    return report


# --- expected-result SQL (DuckDB) ----------------------------------------------

def _re(expr: str, places: int) -> str:
    """Round half to even on the scaled double, as the measures are rounded."""
    return f"(round_even(({expr}) * {10 ** places}, 0) / {10 ** places})"


READING_MEASURES_SQL = f"""
WITH {SEGMENTS_CTE}, {CURRENT_PLACES_CTE},
r AS (
  SELECT DISTINCT d.id_lecture, d.volume_vehicules, d.indice_congestion AS i_in, d.vitesse_moyenne_kmh AS s_in,
         c.id_lieu, CAST(c.longueur_km AS DOUBLE) AS km,
         CAST(CASE c.type_route WHEN 'Voie rapide' THEN 70 WHEN 'Avenue principale' THEN 50
              WHEN 'Rue secondaire' THEN 30 WHEN 'Piste' THEN 20 ELSE 40 END AS DOUBLE) AS free
  FROM traffic_readings d JOIN cur c ON d.code_segment = c.code_segment
  WHERE coalesce(d.indice_congestion > 0 OR d.vitesse_moyenne_kmh > 0, FALSE)
),
a AS (SELECT *, {_re("CASE WHEN i_in > 0 THEN i_in ELSE free / s_in END", 4)} AS idx FROM r),
b AS (SELECT *, {_re("greatest(2.0, free / idx)", 2)} AS spd, {_re("km / free * 60", 2)} AS ref FROM a),
c2 AS (SELECT *, {_re("km / spd * 60", 2)} AS trav FROM b)
SELECT id_lecture, id_lieu, free AS vitesse_libre_kmh, idx AS indice_congestion, spd AS vitesse_moyenne_kmh,
       CASE WHEN volume_vehicules IS NOT NULL THEN {_re("volume_vehicules / greatest(km, 0.1)", 3)} END
         AS densite_vehicules_km,
       ref AS temps_reference_min, trav AS temps_parcours_min,
       {_re("greatest(0.0, trav - ref)", 2)} AS delai_supplementaire_min,
       {_re("greatest(0.0, idx - 2) / 2 * km", 3)} AS longueur_bouchon_km,
       CASE WHEN idx < 1.11 THEN 'A' WHEN idx < 1.43 THEN 'B' WHEN idx < 2.0 THEN 'C' WHEN idx < 2.5 THEN 'D'
            WHEN idx < 4.0 THEN 'E' ELSE 'F' END AS niveau_service
FROM c2
"""

SEGMENT_ATTRIBUTES_SQL = f"""
WITH {SEGMENTS_CTE}
SELECT code_segment, nom_segment, type_route, longueur_km, nombre_voies,
       CAST(nombre_voies * CASE type_route WHEN 'Voie rapide' THEN 2000 WHEN 'Avenue principale' THEN 1500
            WHEN 'Rue secondaire' THEN 800 WHEN 'Piste' THEN 400 ELSE 800 END AS INTEGER) AS capacite_vehicules_h,
       {critical_sql('nom_segment')} AS est_axe_critique
FROM seg
"""

_HOURLY_JSON_TYPE = ('{"time":["VARCHAR"],"temperature_2m":["DOUBLE"],"precipitation":["DOUBLE"],"rain":["DOUBLE"],'
                     '"relative_humidity_2m":["DOUBLE"],"windspeed_10m":["DOUBLE"],"weathercode":["DOUBLE"],'
                     '"visibility":["DOUBLE"],"cloudcover":["DOUBLE"]}')

WEATHER_HOURS_LOAD_SQL = f"""
WITH p AS (
  SELECT id_reponse, recu_le, from_json(json_extract(payload, '$.hourly'), '{_HOURLY_JSON_TYPE}') AS h
  FROM weather_payloads WHERE json_extract(payload, '$.hourly') IS NOT NULL
),
e AS (
  SELECT id_reponse, recu_le, unnest(h.time) AS t, unnest(h.temperature_2m) AS temperature_c,
         unnest(h.precipitation) AS precipitation_mm, unnest(h.rain) AS pluie_mm,
         unnest(h.relative_humidity_2m) AS humidite, unnest(h.windspeed_10m) AS vent_kmh,
         unnest(h.weathercode) AS code, unnest(h.visibility) AS visibilite_m, unnest(h.cloudcover) AS nuages
  FROM p
),
k AS (
  SELECT *, strptime(t, '%Y-%m-%dT%H:%M') AS date_heure,
         row_number() OVER (PARTITION BY strptime(t, '%Y-%m-%dT%H:%M') ORDER BY recu_le DESC, id_reponse DESC) AS r
  FROM e WHERE t IS NOT NULL
),
w AS (
  SELECT date_heure, temperature_c, precipitation_mm, pluie_mm, CAST(humidite AS INTEGER) AS humidite_pct, vent_kmh,
         CAST(code AS INTEGER) AS code_meteo_wmo, visibilite_m, CAST(nuages AS INTEGER) AS couverture_nuages_pct,
         CASE WHEN coalesce(pluie_mm, 0) > 10 OR coalesce(code, 0) >= 95 THEN 'Orage'
              WHEN coalesce(pluie_mm, 0) > 2.5 THEN 'Pluie forte'
              WHEN coalesce(pluie_mm, 0) > 0.1 THEN 'Pluie legere'
              WHEN coalesce(code, 0) IN (1, 2, 3) THEN 'Nuageux' ELSE 'Ensoleille' END AS condition_meteo
  FROM k WHERE r = 1
)
SELECT *, CASE condition_meteo WHEN 'Orage' THEN 2.0 WHEN 'Pluie forte' THEN 1.6 WHEN 'Pluie legere' THEN 1.2
              ELSE 1.0 END AS coefficient_impact_trafic,
       year(date_heure) AS annee, month(date_heure) AS mois, day(date_heure) AS jour, hour(date_heure) AS heure,
       isodow(date_heure) - 1 AS jour_semaine
FROM w
"""

READING_REJECTS_SQL = f"""
WITH {SEGMENTS_CTE}, {CURRENT_PLACES_CTE},
d AS (SELECT DISTINCT * FROM traffic_readings),
k AS (
  SELECT d.id_lecture, d.code_segment, d.date_heure,
         CASE WHEN NOT (date_trunc('minute', d.date_heure) BETWEEN TIMESTAMP '2022-01-01 00:00:00'
                                                               AND TIMESTAMP '2026-12-31 23:55:00'
                        AND minute(d.date_heure) % 5 = 0) THEN 'temps'
              WHEN c.id_lieu IS NULL THEN 'lieu'
              WHEN NOT coalesce(d.indice_congestion > 0 OR d.vitesse_moyenne_kmh > 0, FALSE) THEN 'mesure'
              WHEN d.volume_vehicules IS NULL OR d.volume_vehicules < 0 THEN 'volume' END AS raison
  FROM d LEFT JOIN cur c ON d.code_segment = c.code_segment
)
SELECT * FROM k WHERE raison IS NOT NULL
"""

PLACE_DIMENSION_LOAD_SQL = f"""
WITH {SEGMENTS_CTE},
base AS (SELECT coalesce(max(id_lieu), 0) AS m FROM dim_lieu),
n AS (SELECT * FROM seg WHERE code_segment NOT IN (SELECT code_segment FROM dim_lieu))
SELECT (SELECT m FROM base) + row_number() OVER (ORDER BY code_segment) AS id_lieu, code_segment, nom_segment,
       {district_sql('nom_segment')} AS quartier, {borough_sql(district_sql('nom_segment'))} AS arrondissement,
       type_route, CAST(round(longueur_km, 3) AS DECIMAL(8,3)) AS longueur_km,
       CAST(nombre_voies AS SMALLINT) AS nombre_voies, {critical_sql('nom_segment')} AS est_axe_critique,
       TRUE AS est_actif, CAST(1 AS SMALLINT) AS version, DATE '2025-01-01' AS date_debut_validite
FROM n
"""

TRAFFIC_FACT_LOAD_SQL = f"""
WITH m AS ({READING_MEASURES_SQL}),
w AS ({WEATHER_HOURS_LOAD_SQL}),
d AS (SELECT DISTINCT * FROM traffic_readings),
ok AS (
  SELECT m.*, d.recu_le, d.volume_vehicules, coalesce(d.flag_incident, FALSE) AS flag_incident,
         date_trunc('minute', d.date_heure) AS ts, date_trunc('hour', d.date_heure) AS h
  FROM m JOIN d ON m.id_lecture = d.id_lecture
  WHERE date_trunc('minute', d.date_heure) BETWEEN TIMESTAMP '2022-01-01 00:00:00' AND TIMESTAMP '2026-12-31 23:55:00'
    AND minute(d.date_heure) % 5 = 0 AND d.volume_vehicules >= 0
),
k AS (
  SELECT ok.*, CAST(strftime(ts, '%Y%m%d%H%M') AS BIGINT) AS id_temps,
         CASE coalesce(w.condition_meteo, 'Nuageux') WHEN 'Ensoleille' THEN 2 WHEN 'Nuageux' THEN 3
              WHEN 'Pluie legere' THEN 4 WHEN 'Pluie forte' THEN 5 WHEN 'Orage' THEN 6 END AS id_evenement
  FROM ok LEFT JOIN w ON ok.h = w.date_heure
),
first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id_temps, id_lieu ORDER BY recu_le, id_lecture) AS r FROM k) WHERE r = 1
),
new AS (
  SELECT * FROM first WHERE (id_temps, id_lieu) NOT IN (
    SELECT (id_temps, id_lieu) FROM fait_embouteillage WHERE id_vehicule = 10 AND id_capteur = 3)
),
ids AS (
  SELECT (SELECT coalesce(max(id_fait), 0) FROM fait_embouteillage) AS base,
         (SELECT coalesce(max(id_lieu), 0) FROM dim_lieu) + (SELECT count(*) FROM road_edges) + 1 AS bound
)
SELECT CAST(ids.base + 1 + (epoch_us(ts) - epoch_us(TIMESTAMP '2022-01-01 00:00:00')) // 300000000 * ids.bound
            + id_lieu AS BIGINT) AS id_fait,
       id_temps, id_lieu, CAST(10 AS BIGINT) AS id_vehicule, CAST(id_evenement AS BIGINT) AS id_evenement,
       CAST(NULL AS BIGINT) AS id_trajet, CAST(3 AS BIGINT) AS id_capteur, volume_vehicules,
       CAST(volume_vehicules AS DECIMAL(10,2)) AS volume_pce,
       CAST(densite_vehicules_km AS DECIMAL(10,3)) AS densite_vehicules_km,
       CAST(vitesse_moyenne_kmh AS DECIMAL(8,2)) AS vitesse_moyenne_kmh,
       CAST(vitesse_libre_kmh AS DECIMAL(8,2)) AS vitesse_libre_kmh,
       CAST(indice_congestion AS DECIMAL(8,4)) AS indice_congestion, niveau_service,
       CAST(longueur_bouchon_km AS DECIMAL(8,3)) AS longueur_bouchon_km,
       CAST(temps_parcours_min AS DECIMAL(8,2)) AS temps_parcours_min,
       CAST(temps_reference_min AS DECIMAL(8,2)) AS temps_reference_min,
       CAST(delai_supplementaire_min AS DECIMAL(8,2)) AS delai_supplementaire_min,
       flag_incident, FALSE AS flag_donnee_manquante, '{DEFAULT_BATCH_ID}' AS batch_id, ts
FROM new, ids
"""

PLACE_DIMENSION_SCD2_MERGE_SQL = f"""
WITH {SEGMENTS_CTE},
cur AS (
  SELECT code_segment, arg_max(id_lieu, id_lieu) AS id_lieu, arg_max(version, id_lieu) AS version,
         arg_max(nom_segment, id_lieu) AS nom, arg_max(type_route, id_lieu) AS typ,
         arg_max(nombre_voies, id_lieu) AS voies
  FROM dim_lieu WHERE est_actif GROUP BY code_segment
),
changed AS (
  SELECT s.*, c.version AS cur_version FROM seg s JOIN cur c ON s.code_segment = c.code_segment
  WHERE s.nom_segment IS DISTINCT FROM c.nom OR s.type_route IS DISTINCT FROM c.typ
     OR CAST(s.nombre_voies AS SMALLINT) IS DISTINCT FROM c.voies
),
fresh AS (SELECT s.*, 0 AS cur_version FROM seg s WHERE s.code_segment NOT IN (SELECT code_segment FROM dim_lieu)),
additions AS (SELECT * FROM changed UNION ALL SELECT * FROM fresh),
base AS (SELECT coalesce(max(id_lieu), 0) AS m FROM dim_lieu)
SELECT l.id_lieu, l.code_segment, l.nom_segment, l.type_route, l.nombre_voies, l.version, FALSE AS est_actif,
       l.date_debut_validite, DATE '2024-12-31' AS date_fin_validite
FROM dim_lieu l WHERE l.est_actif AND l.code_segment IN (SELECT code_segment FROM changed)
UNION ALL
SELECT (SELECT m FROM base) + row_number() OVER (ORDER BY code_segment), code_segment, nom_segment, type_route,
       CAST(nombre_voies AS SMALLINT), CAST(cur_version + 1 AS SMALLINT), TRUE, DATE '2025-01-01', CAST(NULL AS DATE)
FROM additions
"""
