"""Road segments from the exported road graph, and place rows from segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import roads as R
from roadpulse.rules import DEFAULT_RULES, CityRules

SEGMENT_COLUMNS = (
    "code_segment", "nom_segment", "type_route", "longueur_km", "nombre_voies", "capacite_vehicules_h",
    "lat_debut", "lon_debut", "lat_fin", "lon_fin", "lat_centre", "lon_centre", "est_axe_critique",
    "date_extraction",
)


def distinct_edges(edges: DataFrame) -> DataFrame:
    """One row per ``(u, v, key)``; repeated export rows are identical copies."""
    return edges.dropDuplicates(["u", "v", "key"])


def road_segments(edges: DataFrame, as_of: dt.date, rules: CityRules = DEFAULT_RULES) -> DataFrame:
    """One segment per distinct edge: code, name, class, lanes, capacity,
    length, end points, centroid and critical flag."""
    e = distinct_edges(edges)
    rt = R.road_type(F.col("highway"), rules)
    lanes = R.lane_count(F.col("lanes"), rules)
    name = R.segment_name(F.col("name"), rules)
    lat_c, lon_c = R.line_centroid(F.col("geometry"))
    first = F.element_at("geometry", 1)
    last = F.element_at("geometry", -1)
    seg = e.select(
        R.segment_code(F.col("u"), F.col("v"), F.col("key")).alias("code_segment"),
        name.alias("nom_segment"),
        rt.alias("type_route"),
        (F.col("length") / 1000).alias("longueur_km"),
        lanes.alias("nombre_voies"),
        first["lat"].alias("lat_debut"), first["lon"].alias("lon_debut"),
        last["lat"].alias("lat_fin"), last["lon"].alias("lon_fin"),
        lat_c.alias("lat_centre"), lon_c.alias("lon_centre"),
        F.lit(as_of).cast("date").alias("date_extraction"),
        "u", "v", "length",
    )
    return seg.select(
        "code_segment", "nom_segment", "type_route", "longueur_km", "nombre_voies",
        R.road_capacity(F.col("type_route"), F.col("nombre_voies"), rules).alias("capacite_vehicules_h"),
        "lat_debut", "lon_debut", "lat_fin", "lon_fin", "lat_centre", "lon_centre",
        R.is_critical(F.col("nom_segment"), rules).alias("est_axe_critique"),
        "date_extraction",
    )


def critical_segments(segments: DataFrame) -> DataFrame:
    return segments.where(F.col("est_axe_critique"))


def place_rows(segments: DataFrame, as_of: dt.date, rules: CityRules = DEFAULT_RULES) -> DataFrame:
    """Place-dimension attributes of segments (without surrogate ids):
    district and borough from the name, constant geography, version 1 active
    from ``as_of``, coordinates and length at their stored precision. A value too
    large for its column fails the load and is never stored as a null."""
    district = R.district_of(F.col("nom_segment"), rules)
    return segments.select(
        "code_segment", "nom_segment",
        F.col("nom_segment").alias("axe_principal"),
        district.alias("quartier"),
        R.borough_of(district, rules).alias("arrondissement"),
        F.lit(rules.city).alias("commune"), F.lit(rules.region).alias("region"),
        F.lit(rules.country).alias("pays"),
        F.col("lat_debut").cast("decimal(10,7)").alias("latitude_debut"),
        F.col("lon_debut").cast("decimal(10,7)").alias("longitude_debut"),
        F.col("lat_fin").cast("decimal(10,7)").alias("latitude_fin"),
        F.col("lon_fin").cast("decimal(10,7)").alias("longitude_fin"),
        F.col("lat_centre").cast("decimal(10,7)").alias("latitude_centre"),
        F.col("lon_centre").cast("decimal(10,7)").alias("longitude_centre"),
        F.round(F.col("longueur_km"), 3).cast("decimal(8,3)").alias("longueur_km"),
        F.col("nombre_voies").cast("smallint").alias("nombre_voies"),
        "type_route",
        F.col("capacite_vehicules_h").cast("int").alias("capacite_vehicules_h"),
        F.lit(False).alias("a_feux_circulation"), F.lit(False).alias("a_rond_point"),
        F.lit(False).alias("est_pont"),
        "est_axe_critique",
        F.lit(None).cast("string").alias("zone_type"),
        F.lit(as_of).cast("date").alias("date_debut_validite"),
        F.lit(None).cast("date").alias("date_fin_validite"),
        F.lit(True).alias("est_actif"),
        F.lit(1).cast("smallint").alias("version"),
        F.lit("OpenStreetMap").alias("source_donnee"),
        F.lit(as_of).cast("timestamp_ntz").alias("date_chargement"),
    )
