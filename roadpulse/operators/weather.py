"""Hourly weather from saved API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.literals import epoch_micros, from_epoch_micros
from roadpulse.functions.measures import weather_coefficient, weather_condition
from roadpulse.rules import MISSING_RAIN_MM, MISSING_TEMPERATURE_C, MISSING_WEATHER_CONDITION
from roadpulse.sources.schemas import WEATHER_BODY

HOURLY_FIELDS = (
    ("temperature_2m", "temperature_c", "double"),
    ("precipitation", "precipitation_mm", "double"),
    ("rain", "pluie_mm", "double"),
    ("relative_humidity_2m", "humidite_pct", "int"),
    ("windspeed_10m", "vent_kmh", "double"),
    ("weathercode", "code_meteo_wmo", "int"),
    ("visibility", "visibilite_m", "double"),
    ("cloudcover", "couverture_nuages_pct", "int"),
)

WEATHER_HOUR_COLUMNS = (
    "date_heure", "temperature_c", "precipitation_mm", "pluie_mm", "humidite_pct", "vent_kmh",
    "code_meteo_wmo", "visibilite_m", "couverture_nuages_pct", "condition_meteo",
    "coefficient_impact_trafic", "annee", "mois", "jour", "heure", "jour_semaine",
)


def parsed_payloads(payloads: DataFrame) -> DataFrame:
    """Responses with their JSON body parsed; ``hourly`` is null for an error body."""
    return payloads.select("id_reponse", "recu_le", F.from_json("payload", WEATHER_BODY).alias("body"))


def error_responses(payloads: DataFrame) -> DataFrame:
    """Responses without an hourly object (error bodies or unreadable JSON)."""
    return parsed_payloads(payloads).where(F.col("body.hourly").isNull()).select("id_reponse", "recu_le")


def weather_hours(payloads: DataFrame) -> DataFrame:
    """One row per hour: element i of the parallel hourly arrays, the latest
    response (then highest id) winning where responses overlap, with the
    condition class, its traffic coefficient and calendar parts."""
    p = parsed_payloads(payloads).where(F.col("body.hourly").isNotNull())
    h = F.col("body.hourly")
    zipped = F.arrays_zip(h["time"].alias("time"), *[h[src].alias(src) for src, _, _ in HOURLY_FIELDS])
    rows = p.select("id_reponse", "recu_le", F.explode(zipped).alias("e"))
    rows = rows.select(
        "id_reponse", "recu_le",
        F.to_timestamp_ntz(F.col("e.time"), F.lit("yyyy-MM-dd'T'HH:mm")).alias("date_heure"),
        *[F.col(f"e.{src}").cast(t).alias(dst) for src, dst, t in HOURLY_FIELDS],
    ).where(F.col("date_heure").isNotNull())
    value_cols = [dst for _, dst, _ in HOURLY_FIELDS]
    best = rows.groupBy("date_heure").agg(
        F.max_by(F.struct(*value_cols), F.struct("recu_le", "id_reponse")).alias("w"))
    out = best.select("date_heure", "w.*")
    cond = weather_condition(F.col("pluie_mm"), F.col("code_meteo_wmo"))
    return out.select(
        "date_heure", *value_cols,
        cond.alias("condition_meteo"),
        weather_coefficient(cond).alias("coefficient_impact_trafic"),
        F.year("date_heure").alias("annee"), F.month("date_heure").alias("mois"),
        F.dayofmonth("date_heure").alias("jour"), F.hour("date_heure").alias("heure"),
        F.weekday("date_heure").alias("jour_semaine"),
    )


# Weather column: where its source hour is given, and the value without a near one.
FILLED_COLUMNS = {
    "condition_meteo": ("source_condition", MISSING_WEATHER_CONDITION),
    "pluie_mm": ("source_pluie", MISSING_RAIN_MM),
    "temperature_c": ("source_temperature", MISSING_TEMPERATURE_C),
}


def filled_hours(hours: DataFrame, limit: int = 3) -> DataFrame:
    """Every hour from the first to the last known one, with missing values
    taken from the nearest hour that has them.

    An as-of join in both directions: as no value counts further away than
    ``limit`` hours, each hour offers its values to those around it, and each
    hour takes the nearest offer. Nothing is sorted over the whole period. Only
    known values are offered, never filled ones.
    """
    width = 3_600_000_000
    known = hours.select(F.floor(epoch_micros(F.col("date_heure")) / width).alias("source"), *FILLED_COLUMNS)
    offers = known.select("*", F.explode(F.sequence(F.lit(-limit), F.lit(limit))).alias("away")) \
        .groupBy((F.col("source") + F.col("away")).alias("hour")).agg(*(
            F.min(F.when(F.col(c).isNotNull(), F.struct(F.abs("away"), "source", F.col(c).alias("value")))).alias(c)
            for c in FILLED_COLUMNS))
    every = known.agg(F.min("source").alias("a"), F.max("source").alias("b")).where("a is not null") \
        .select(F.explode(F.sequence("a", "b")).alias("hour"))
    at = lambda hour: from_epoch_micros(hour * width)
    own = [F.col(f"{c}.source").eqNullSafe(F.col("hour")) for c in FILLED_COLUMNS]
    return every.join(offers, "hour", "left").select(
        at(F.col("hour")).alias("date_heure"),
        *(F.coalesce(f"{c}.value", F.lit(constant)).alias(c) for c, (_, constant) in FILLED_COLUMNS.items()),
        *(at(F.col(f"{c}.source")).alias(name) for c, (name, _) in FILLED_COLUMNS.items()),
        (~(own[0] & own[1] & own[2])).alias("meteo_imputee"))
