"""Time-partitioned storage of the fact: 7-day buckets aligned on the Unix
epoch (so they start on Thursdays at midnight), compaction of aged buckets,
bucket listings and the slot-time backfill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.calendar import slot_of_id_temps
from roadpulse.functions.literals import floor_time
from roadpulse.rules import DEFAULT_RULES, CityRules

BUCKET_DAYS = 7
_BUCKET_MICROS = BUCKET_DAYS * 86_400 * 1_000_000


def bucket_start(ts: Column, days: int = BUCKET_DAYS) -> Column:
    """Start of the epoch-aligned bucket holding ``ts`` (null for null)."""
    return floor_time(ts, days * 86_400)


def bucket_name(start: Column) -> Column:
    return F.concat(F.lit("bucket_"), F.date_format(start, "yyyyMMdd"))


def partition_ranges(fact: DataFrame, days: int = BUCKET_DAYS) -> DataFrame:
    """Each bucket holding facts with its name, start, end and fact count."""
    b = fact.where(F.col("ts").isNotNull()).select(bucket_start(F.col("ts"), days).alias("bucket_debut"))
    g = b.groupBy("bucket_debut").agg(F.count(F.lit(1)).alias("nb_faits"))
    return g.select(
        bucket_name(F.col("bucket_debut")).alias("nom"),
        "bucket_debut",
        F.timestamp_add("DAY", F.lit(days), F.col("bucket_debut")).alias("bucket_fin"),
        "nb_faits",
    ).orderBy("bucket_debut")


def backfilled_ts(fact: DataFrame, rules: CityRules = DEFAULT_RULES) -> DataFrame:
    """Facts with ``ts`` set to the time of their ``id_temps`` slot where that
    is a calendar slot; ``ts_avant`` and ``modifie`` record the change."""
    slot = slot_of_id_temps("id_temps", rules)
    new_ts = F.coalesce(slot, F.col("ts"))
    return fact.withColumn("ts_avant", F.col("ts")).withColumn("ts", new_ts) \
        .withColumn("modifie", ~F.col("ts").eqNullSafe(F.col("ts_avant")))
