"""Roads sorted into types by how congested they are through the week."""

from __future__ import annotations

import os
import uuid

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.plans.patterns import mean_index_by_road
from roadpulse.session import checkpoint_dir, warehouse_dir
from roadpulse.sources import tables

WEEK_HOURS = 168
TYPES = 4
UNITS = 10**9  # profiles are whole numbers of these parts, so that their sums don't depend on the order of rows


def week_profiles(means: DataFrame) -> DataFrame:
    """(axe_principal, profil) from (axe_principal, heure_semaine, indice_moyen).
    Hours without a mean count as free-flowing, with an index of 1."""
    known = means.groupBy("axe_principal").agg(F.map_from_entries(F.collect_list(F.struct(
        "heure_semaine", F.round(F.col("indice_moyen") * UNITS).cast("bigint")))).alias("connu"))
    return known.select("axe_principal", F.transform(
        F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1)),
        lambda hour: F.coalesce(F.try_element_at("connu", hour), F.lit(UNITS).cast("bigint"))).alias("profil"))


def nearest(centres: np.ndarray) -> Column:
    """The number of the centre nearest to ``profil``, the smaller one of equals,
    and the squared distance."""
    @F.pandas_udf("type int, distance double")
    def find(profiles: pd.Series) -> pd.DataFrame:
        values = np.array(profiles.tolist(), float).reshape(-1, WEEK_HOURS) / UNITS
        apart = np.stack([((values - c) ** 2).sum(axis=1) for c in centres], axis=1)
        return pd.DataFrame({"type": apart.argmin(axis=1).astype("int32"), "distance": apart.min(axis=1)})

    return find("profil")


def _farthest(profiles: DataFrame, centres: np.ndarray) -> tuple[float, np.ndarray]:
    far = profiles.select(nearest(centres).alias("n"), "profil").agg(F.max(F.struct("n.distance", "profil")).alias("m")).first().m
    return far.distance, np.array(far.profil) / UNITS


def _means(profiles: DataFrame, centres: np.ndarray) -> np.ndarray:
    """The mean profile of those nearest to each centre. A centre that is nearest
    to none moves to the profile farthest from all centres."""
    sums = profiles.select(nearest(centres).alias("n"), "profil").select("n.type", F.posexplode("profil").alias("heure", "valeur")) \
        .groupBy("type", "heure").agg(F.sum(F.col("valeur").cast("decimal(38,0)")).alias("somme"), F.count("*").alias("n")).collect()
    means = np.full_like(centres, np.nan)
    for row in sums:
        means[row.type, row.heure] = int(row.somme) / (row.n * UNITS)
    unused = np.flatnonzero(np.isnan(means[:, 0]))
    if len(unused):
        means = centres.copy()
        means[unused[0]] = _farthest(profiles, centres)[1]
    return means


def type_profiles(profiles: DataFrame, types: int = TYPES) -> np.ndarray:
    """Mean profile of each type, the most congested first; fewer than ``types``
    only where there are fewer different profiles.

    Starts from the most congested profile and those farthest from all before,
    and moves each centre to the mean of its profiles until none moves. Only the
    few centres leave the cluster. ``profiles`` is read once a round.
    """
    first = profiles.agg(F.max(F.struct(
        F.aggregate("profil", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("somme"), "profil")).alias("m")).first().m
    if first is None:
        return np.zeros((0, WEEK_HOURS))
    centres = np.array([first.profil]) / UNITS
    while len(centres) < types:
        distance, profile = _farthest(profiles, centres)
        if not distance:
            break
        centres = np.vstack([centres, profile])
    seen = set()
    while centres.tobytes() not in seen:
        seen.add(centres.tobytes())
        centres = _means(profiles, centres)
    return np.array(sorted(centres.tolist(), key=lambda c: (-sum(c), c)))


def road_week_types(spark: SparkSession, root: str) -> DataFrame:
    """Each road with its type and how far its week is from the type's mean week.
    The mean weeks are stored for reports."""
    checkpoint_dir(spark)
    means = mean_index_by_road(
        tables.fait_embouteillage(spark, root), tables.dim_lieu(spark, root),
        {"heure_semaine": (F.col("jour_semaine") * 24 + F.col("heure")).cast("int")}, ("jour_semaine", "heure"))
    profiles = week_profiles(means).checkpoint()
    centres = type_profiles(profiles)
    rows = [(t, hour, float(value)) for t, centre in enumerate(centres, 1) for hour, value in enumerate(centre)]
    spark.createDataFrame(rows, "type int, heure_semaine int, indice_moyen double").coalesce(1) \
        .write.parquet(os.path.join(warehouse_dir(spark), "types_de_semaine", uuid.uuid4().hex))
    return profiles.select("axe_principal", nearest(centres).alias("n")) \
        .select("axe_principal", (F.col("n.type") + 1).alias("type"), "n.distance")
