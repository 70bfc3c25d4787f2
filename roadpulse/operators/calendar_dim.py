"""The calendar dimension: one row per 5-minute slot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.literals import ntz
from roadpulse.functions.calendar import CALENDAR_COLUMNS, calendar_columns, time_category
from roadpulse.rules import DEFAULT_RULES, CityRules


def calendar_dimension(spark: SparkSession, rules: CityRules = DEFAULT_RULES,
                       created_at=None) -> DataFrame:
    """Every slot from the first to the last calendar slot, both included,
    with all calendar attributes. Built from ``spark.range`` so the slots are
    generated in parallel, never on the driver."""
    step = rules.slot_minutes * 60
    n = int((rules.calendar_end - rules.calendar_start).total_seconds() // step) + 1
    first = ntz(rules.calendar_start)
    ts = F.timestamp_add("SECOND", F.col("id") * step, first)
    cal = calendar_columns("slot")
    out = spark.range(n).select(ts.alias("slot")).select(*[cal[c].alias(c) for c in CALENDAR_COLUMNS])
    stamp = ntz(created_at) if created_at is not None else F.lit(None).cast("timestamp_ntz")
    return out.withColumn("date_creation", stamp)


def calendar_enriched(calendar: DataFrame) -> DataFrame:
    """The calendar for analysts: without week number and creation time,
    with the peak/off-peak by weekday/weekend category of each slot."""
    out = calendar.drop("semaine_annee", "date_creation")
    return out.withColumn("categorie_temporelle", time_category(F.col("est_heure_pointe"), F.col("est_weekend")))
