"""Stream monitors of the reading feed: hourly per-segment counts and
saturation alerts per quarter-hour, both under the feed's lateness rule."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import readings as RD
from roadpulse.plans.loads import DEFAULT_AS_OF, READING_MEASURES_SQL, places_with_new_segments
from roadpulse.rules import SATURATION_INDEX
from roadpulse.session import warehouse_dir
from roadpulse.streaming.feed import WindowedFeedJob, feed_stream, run_until_caught_up


def _workdir(spark: SparkSession, name: str) -> str:
    return os.path.join(warehouse_dir(spark), "flux", name, uuid.uuid4().hex)


def hourly_rows(kept: DataFrame) -> DataFrame:
    return kept.select("code_segment", "date_heure", F.col("volume_vehicules").alias("volume"),
                       F.when(F.col("indice_congestion") > 0, F.col("indice_congestion")).alias("indice"),
                       F.col("flag_incident").alias("incident"))


def hourly_job(spark: SparkSession, workdir: str) -> WindowedFeedJob:
    return WindowedFeedJob(spark, workdir, 60, hourly_rows)


def hourly_result(job: WindowedFeedJob) -> DataFrame:
    r = job.result()
    return r.select("code_segment", F.col("debut").alias("heure_debut"),
                    F.col("nb_lectures").cast("bigint").alias("nb_lectures"),
                    F.when(F.col("vol_n") > 0, F.col("vol_s")).cast("bigint").alias("volume_total"),
                    F.when(F.col("idx_n") > 0, F.col("idx_s") / F.col("idx_n")).alias("indice_moyen"),
                    F.col("nb_incidents").cast("bigint").alias("nb_incidents"))


def streaming_segment_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Run the hourly monitor over the feed of ``root`` until caught up and
    return its final per-(segment, hour) rows."""
    work = _workdir(spark, "horaire")
    job = hourly_job(spark, work)
    run_until_caught_up(feed_stream(spark, root, "traffic_readings.parquet"), job,
                        os.path.join(work, "checkpoint"))
    return hourly_result(job)


def alert_job(spark: SparkSession, workdir: str, places: DataFrame) -> WindowedFeedJob:
    def rows(kept: DataFrame) -> DataFrame:
        m = RD.measured(RD.with_place(kept.select(
            "id_lecture", "code_segment", "date_heure", "volume_vehicules", "indice_congestion",
            "vitesse_moyenne_kmh", "flag_incident"), places))
        return m.select("code_segment", "date_heure", F.col("volume_vehicules").alias("volume"),
                        F.col("indice_congestion").alias("indice"), F.col("flag_incident").alias("incident"))

    return WindowedFeedJob(spark, workdir, 15, rows)


def alert_result(job: WindowedFeedJob) -> DataFrame:
    r = job.result().where(F.col("idx_n") > 0)
    mean = F.col("idx_s") / F.col("idx_n")
    return r.where(mean >= SATURATION_INDEX).select(
        "code_segment", "debut", F.timestamp_add("MINUTE", F.lit(15), F.col("debut")).alias("fin"),
        F.col("nb_lectures").cast("bigint").alias("nb_lectures"), mean.alias("indice_moyen"))


def streaming_saturation_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Run the saturation monitor over the feed of ``root`` until caught up
    and return every alert raised."""
    work = _workdir(spark, "alertes")
    places = places_with_new_segments(spark, root, DEFAULT_AS_OF).cache()
    job = alert_job(spark, work, places)
    run_until_caught_up(feed_stream(spark, root, "traffic_readings.parquet"), job,
                        os.path.join(work, "checkpoint"))
    return alert_result(job)


# --- expected-result SQL (DuckDB): the final result after the whole feed ------

KEPT_READINGS_CTE = """kept AS (
  SELECT DISTINCT ON (id_lecture) * FROM (
    SELECT *, max(date_heure) OVER (ORDER BY recu_le RANGE BETWEEN UNBOUNDED PRECEDING
                                    AND INTERVAL 1 MICROSECOND PRECEDING) AS filigrane
    FROM traffic_readings WHERE date_heure <= recu_le)
  WHERE filigrane IS NULL OR date_heure >= filigrane - INTERVAL 2 HOUR
)"""

STREAMING_SEGMENT_HOURLY_SQL = f"""
WITH {KEPT_READINGS_CTE}
SELECT code_segment, date_trunc('hour', date_heure) AS heure_debut, count(*) AS nb_lectures,
       CAST(sum(volume_vehicules) AS BIGINT) AS volume_total,
       avg(indice_congestion) FILTER (WHERE indice_congestion > 0) AS indice_moyen,
       count(*) FILTER (WHERE flag_incident) AS nb_incidents
FROM kept GROUP BY code_segment, date_trunc('hour', date_heure)
"""

STREAMING_SATURATION_ALERTS_SQL = f"""
WITH {KEPT_READINGS_CTE}, m AS ({READING_MEASURES_SQL}),
x AS (SELECT kept.code_segment, time_bucket(INTERVAL 15 MINUTE, kept.date_heure) AS debut, m.indice_congestion
      FROM kept JOIN m ON kept.id_lecture = m.id_lecture)
SELECT code_segment, debut, debut + INTERVAL 15 MINUTE AS fin, count(*) AS nb_lectures,
       avg(indice_congestion) AS indice_moyen
FROM x GROUP BY code_segment, debut HAVING avg(indice_congestion) >= 2.5
"""
