"""Areas of frequent jams on the map, by density clustering."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators.graph import connected_components
from roadpulse.rules import SATURATION_INDEX
from roadpulse.session import checkpoint_dir
from roadpulse.sources import tables

EARTH_KM = 6371.0
NEAR_KM = 0.5
LEAST_SHARE = 0.01  # of all saturated facts that a central place has around it


def _distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two points in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2.0))
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def near_points(points: DataFrame, near_km: float = NEAR_KM) -> DataFrame:
    """(a, b, km): pairs of points (id, lat, lon, nb) at most ``near_km`` apart,
    each with itself too.

    Points lie in cubes of this width inside the globe, so a near point is in the
    same or a neighbouring cube, at the poles and the date line as elsewhere.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    cell = [F.floor(axis * (EARTH_KM / near_km)) for axis in axes]
    around = F.sequence(F.lit(-1), F.lit(1))
    a = points.select(F.struct("id", "lat", "lon", "nb").alias("a"), *(c.alias(k) for c, k in zip(cell, "xyz")))
    b = points.select(F.struct("id", "lat", "lon", "nb").alias("b"), *(c.alias(k) for c, k in zip(cell, "xyz")))
    for k in "xyz":
        b = b.withColumn("step", F.explode(around)).withColumn(k, F.col(k) + F.col("step")).drop("step")
    km = _distance_km(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon"))
    return a.join(b, ["x", "y", "z"]).select("a", "b", km.alias("km")).where(F.col("km") <= near_km)


def jam_areas(jams: DataFrame, near_km: float = NEAR_KM, least_share: float = LEAST_SHARE) -> DataFrame:
    """(id_lieu, zone, est_centrale, nb_satures) of the places in an area, from
    (id_lieu, lat, lon, nb_satures).

    Places at the same point are compared as one, so versions of a place don't
    multiply pairs.
    """
    checkpoint_dir(jams.sparkSession)
    jams = jams.checkpoint()
    points = jams.groupBy("lat", "lon").agg(F.min("id_lieu").alias("id"), F.sum("nb_satures").alias("nb"))
    least = (jams.agg(F.sum("nb_satures")).first()[0] or 0) * least_share
    pairs = near_points(points, near_km).checkpoint()
    central = pairs.groupBy("a.id").agg(F.sum("b.nb").alias("around")).where(F.col("around") >= math.ceil(round(least, 6))) \
        .select("id").checkpoint()
    # For each point the nearest central one, itself if it is central.
    nearest = pairs.join(central, F.col("b.id") == F.col("id")).groupBy(F.col("a.id").alias("point")) \
        .agg(F.min(F.struct("km", F.col("b.id").alias("id"))).alias("to"), F.max(F.col("a.id") == F.col("b.id")).alias("est_centrale"))
    links = pairs.select(F.col("a.id").alias("src"), F.col("b.id").alias("dst")) \
        .join(central.select(F.col("id").alias("src")), "src").join(central.select(F.col("id").alias("dst")), "dst")
    areas = connected_components(links).select(F.col("noeud").alias("central"), F.col("composante").alias("zone"))
    owner = F.when(F.col("est_centrale"), F.col("point")).otherwise(F.col("to.id"))
    found = nearest.withColumn("central", owner).join(areas, "central").select(F.col("point").alias("id"), "zone", "est_centrale")
    return jams.join(points.select("lat", "lon", "id"), ["lat", "lon"]).join(found, "id") \
        .select("id_lieu", "zone", "est_centrale", "nb_satures")


def jam_hotspot_areas(spark: SparkSession, root: str) -> DataFrame:
    """Areas of the located places that had saturated facts."""
    jams = tables.fait_embouteillage(spark, root).where(F.col("indice_congestion") >= SATURATION_INDEX) \
        .groupBy("id_lieu").agg(F.count("*").alias("nb_satures"))
    places = tables.dim_lieu(spark, root).select(
        "id_lieu", F.col("latitude_centre").cast("double").alias("lat"), F.col("longitude_centre").cast("double").alias("lon")).dropna()
    return jam_areas(places.join(jams, "id_lieu"))
