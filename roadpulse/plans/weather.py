"""Weather without gaps, for analyses that need every hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators.weather import filled_hours
from roadpulse.plans.loads import weather_hours_load

LIMIT_HOURS = 3


def weather_gap_fill(spark: SparkSession, root: str, limit: int = LIMIT_HOURS) -> DataFrame:
    """Condition, rain and temperature of every hour, and the hour each was taken from."""
    return filled_hours(weather_hours_load(spark, root), limit)
