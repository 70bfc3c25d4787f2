"""Speed percentiles at every level of time, from mergeable summaries.

A KLL sketch keeps a small sample of an hour's speeds, weighted so that any
percentile of them is known within a fraction of a percent of the ranks.
Sketches merge, so the percentiles of a day, a month or all years come from the
stored hours, and a new batch only adds the sketches of its own facts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators.star import with_calendar
from roadpulse.session import warehouse_dir
from roadpulse.sources import tables

LEVELS = ("annee", "mois", "jour_mois", "heure")
SHARES = {"p50": 0.5, "p85": 0.85, "p95": 0.95}
KEPT_VALUES = 2000  # rank error about 0.3%; hours with fewer speeds are exact


def add_speed_summaries(fact: DataFrame, path: str) -> None:
    """Append the hourly summaries of a batch of facts to those stored in ``path``."""
    speed = F.col("vitesse_moyenne_kmh").cast("double")
    with_calendar(fact, LEVELS).where(speed.isNotNull()).groupBy(*LEVELS) \
        .agg(F.count(speed).alias("nb_mesures"), F.kll_sketch_agg_double(speed, KEPT_VALUES).alias("vitesses")) \
        .write.mode("append").parquet(path)


def speed_percentiles(summaries: DataFrame) -> DataFrame:
    """Percentiles for hours, days, months, years and the whole period, from
    stored summaries alone; an hour can have one of each batch."""
    merged = summaries.rollup(*LEVELS).agg(
        F.sum("nb_mesures").alias("nb_mesures"), F.kll_merge_agg_double("vitesses", KEPT_VALUES).alias("vitesses")).where("nb_mesures > 0")
    return merged.select(*(F.col(c).cast("int").alias(c) for c in LEVELS), "nb_mesures", *(
        F.kll_sketch_get_quantile_double("vitesses", F.lit(share)).alias(name) for name, share in SHARES.items()))


def speed_percentile_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Store the hourly speed summaries of all facts and answer every level from them."""
    path = os.path.join(warehouse_dir(spark), "resumes_vitesse", uuid.uuid4().hex)
    add_speed_summaries(tables.fait_embouteillage(spark, root), path)
    return speed_percentiles(spark.read.parquet(path))
