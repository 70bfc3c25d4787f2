"""Lasting shifts of congestion, unusual readings and roads jammed together."""

from __future__ import annotations

import math
import os
import uuid

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import readings as RD
from roadpulse.operators.star import mean_parts, mean_unrounded, merge_parts, per_place, with_calendar
from roadpulse.plans.loads import places_with_new_segments
from roadpulse.rules import SATURATION_INDEX
from roadpulse.session import checkpoint_dir, warehouse_dir
from roadpulse.sources import tables


def part_of_day(hour: Column) -> Column:
    """Morning peak, day, evening peak or night, as 0 to 3."""
    return F.when(hour.between(6, 8), 0).when(hour.between(9, 16), 1).when(hour.between(17, 19), 2).otherwise(3)


def mean_index_by_road(fact: DataFrame, places: DataFrame, keys: dict[str, Column], calendar: tuple[str, ...]) -> DataFrame:
    """Mean congestion index of each road of active places by ``keys``, columns
    made from calendar attributes."""
    f = with_calendar(fact, calendar).withColumns(keys)
    parts = per_place(f, places, list(keys), ["axe_principal"], mean_parts("indice_congestion"), active_only=True)
    return parts.groupBy("axe_principal", *keys).agg(*merge_parts("indice_congestion")) \
        .select("axe_principal", *keys, mean_unrounded("indice_congestion").alias("indice_moyen"))


# --- lasting shifts ----------------------------------------------------------------

LEAST_WEEKS = 4
CUT_COST = 3.0


def stretches(values: np.ndarray) -> list[int]:
    """Where the series is cut, as starts of its stretches.

    The cuts make the squared differences from each stretch's mean, plus a cost
    for each cut, as small as possible. The cost follows the series' own week to
    week noise, so only lasting shifts are worth a cut. All cuttings are compared
    by dynamic programming over the end of the last stretch.
    """
    n = len(values)
    if n < 2 * LEAST_WEEKS or (values == values[0]).all():
        return [0]
    cost = CUT_COST * (np.diff(values) ** 2).mean() / 2 * math.log(n)
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (centred, centred ** 2))
    best, start = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = -cost  # the first stretch needs no cut
    for end in range(LEAST_WEEKS, n + 1):
        begin = np.arange(end - LEAST_WEEKS + 1)
        apart = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        total = best[begin] + apart + cost
        start[end] = total.argmin()
        best[end] = total[start[end]]
    cuts = [start[n]]
    while cuts[-1]:
        cuts.append(start[cuts[-1]])
    return [int(c) for c in reversed(cuts)]


def _road_stretches(weeks: pd.DataFrame) -> pd.DataFrame:
    weeks = weeks.sort_values("semaine")
    values = weeks["indice_moyen"].to_numpy()
    starts = stretches(values)
    ends = [*starts[1:], len(values)]
    means = [values[a:b].mean() for a, b in zip(starts, ends)]
    return pd.DataFrame({
        "axe_principal": weeks["axe_principal"].iloc[0], "debut": weeks["semaine"].iloc[starts].to_numpy(),
        "fin": weeks["semaine"].iloc[[b - 1 for b in ends]].to_numpy(), "nb_semaines": np.subtract(ends, starts),
        "indice_moyen": means, "variation": [None, *np.diff(means)]})


def congestion_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Each road's weekly mean congestion cut into stretches where it is level.
    A road is one group with at most one row a week."""
    weeks = mean_index_by_road(
        tables.fait_embouteillage(spark, root), tables.dim_lieu(spark, root),
        {"semaine": F.date_trunc("WEEK", "date_complete").cast("date")}, ("date_complete",))
    return weeks.groupBy("axe_principal").applyInPandas(
        _road_stretches, "axe_principal string, debut date, fin date, nb_semaines int, indice_moyen double, variation double")


# --- unusual readings -----------------------------------------------------------------

FAR, LEAST_READINGS = 10, 20


def far_readings(readings: DataFrame) -> DataFrame:
    """Readings far from the median of their segment at that time of day.

    ``readings``: id_lecture, code_segment, date_heure, indice_congestion. How
    far is usual is measured by the median distance from the median, which the
    faults themselves don't move. Read three times.
    """
    group = ["code_segment", "weekend", "partie"]
    r = readings.withColumn("weekend", F.weekday("date_heure") >= 5).withColumn("partie", part_of_day(F.hour("date_heure")))
    middle = r.groupBy(*group).agg(F.median("indice_congestion").alias("mediane"), F.count("*").alias("n")).where(F.col("n") >= LEAST_READINGS)
    apart = r.join(middle, group).withColumn("ecart", F.abs(F.col("indice_congestion") - F.col("mediane")))
    usual = apart.groupBy(*group).agg(F.median("ecart").alias("ecart_median")).where("ecart_median > 0")
    return apart.join(usual, group).where(F.round("ecart", 6) > F.round(F.col("ecart_median") * FAR, 6)) \
        .select("id_lecture", "code_segment", "date_heure", "indice_congestion", "mediane", "ecart_median")


def unusual_readings(spark: SparkSession, root: str) -> DataFrame:
    """Usable readings of the feed that look like sensor faults, kept for review."""
    feed = tables.traffic_readings(spark, root).select(*RD.JUDGED_BY)
    usable = RD.measured(RD.classify(feed, places_with_new_segments(spark, root)).where("raison is null"))
    checkpoint_dir(spark)
    path = os.path.join(warehouse_dir(spark), "lectures_inhabituelles", uuid.uuid4().hex)
    far_readings(usable.select("id_lecture", "code_segment", "date_heure", "indice_congestion").checkpoint()).write.parquet(path)
    return spark.read.parquet(path)


# --- roads jammed together --------------------------------------------------------------

LEAST_SHARE = 0.005


def sets_jammed_together(jams: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Sets of roads jammed in the same windows, from (fenetre, axe_principal).

    Frequent sets are found by parallel FP-growth. ``lift`` says how much more
    often the roads are jammed together than if they were jammed independently.
    """
    windows = jams.groupBy("fenetre").agg(F.collect_set("axe_principal").alias("items")).select("items").checkpoint()
    n = windows.count()
    least = max(2, math.ceil(round(least_share * n, 6)))
    sets = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(n, 1))).fit(windows).freqItemsets \
        .where(F.col("freq") >= least).select(F.array_sort("items").alias("routes"), F.col("freq").alias("nb_plages")).checkpoint()
    alone = sets.where(F.size("routes") == 1).select(F.col("routes")[0].alias("route"), (F.col("nb_plages") / F.lit(n)).alias("part"))
    expected = sets.select("routes", F.explode("routes").alias("route")).join(alone, "route") \
        .groupBy("routes").agg(F.product("part").alias("attendue"))
    return sets.join(expected, "routes").select(
        "routes", F.size("routes").alias("taille"), "nb_plages", (F.col("nb_plages") / F.lit(n) / F.col("attendue")).alias("lift"))


def roads_jammed_together(spark: SparkSession, root: str) -> DataFrame:
    """Sets of roads that are often jammed in the same part of the same day."""
    checkpoint_dir(spark)
    means = mean_index_by_road(
        tables.fait_embouteillage(spark, root), tables.dim_lieu(spark, root),
        {"fenetre": F.struct("date_complete", part_of_day(F.col("heure")).alias("partie"))}, ("date_complete", "heure"))
    return sets_jammed_together(means.where(F.col("indice_moyen") >= SATURATION_INDEX).select("fenetre", "axe_principal"))
