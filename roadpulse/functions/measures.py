"""Traffic measures, service level and weather class as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.functions.literals import literal_map
from roadpulse.functions.numeric import round_half_even
from roadpulse.rules import (
    CLOUDY_CODES,
    CONGESTION_WORDS,
    HEAVY_RAIN_MM,
    LIGHT_RAIN_MM,
    LOS_BOUNDS,
    LOS_WORST,
    STORM_MIN_CODE,
    STORM_RAIN_MM,
    WEATHER_COEFFICIENT,
)


def service_level(index: Column) -> Column:
    """Level of service A-F of a congestion index; null in, null out."""
    expr = None
    for bound, letter in LOS_BOUNDS:
        cond = index < bound
        expr = F.when(cond, letter) if expr is None else expr.when(cond, letter)
    return F.when(index.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(LOS_WORST))


def congestion_label(index: Column) -> Column:
    """Word label of a congestion index on the service-level thresholds."""
    expr = None
    for bound, letter in LOS_BOUNDS:
        cond = index < bound
        word = CONGESTION_WORDS[letter]
        expr = F.when(cond, word) if expr is None else expr.when(cond, word)
    return F.when(index.isNull(), F.lit(None).cast("string")).otherwise(
        expr.otherwise(CONGESTION_WORDS[LOS_WORST])
    )


def is_saturated(los: Column) -> Column:
    """Service level exactly E or F."""
    return F.coalesce(los.isin("E", "F"), F.lit(False))


def weather_condition(rain_mm: Column, wmo_code: Column) -> Column:
    """Weather class from hourly rain and WMO code, nulls read as 0."""
    rain = F.coalesce(rain_mm.cast("double"), F.lit(0.0))
    code = F.coalesce(wmo_code.cast("int"), F.lit(0))
    return (
        F.when((rain > STORM_RAIN_MM) | (code >= STORM_MIN_CODE), "Orage")
        .when(rain > HEAVY_RAIN_MM, "Pluie forte")
        .when(rain > LIGHT_RAIN_MM, "Pluie legere")
        .when(code.isin(*CLOUDY_CODES), "Nuageux")
        .otherwise("Ensoleille")
    )


def weather_coefficient(condition: Column) -> Column:
    return F.try_element_at(literal_map(WEATHER_COEFFICIENT), condition).cast("double")


def reading_measures(index_in: Column, speed_in: Column, volume: Column, km: Column, free: Column) -> dict[str, Column]:
    """Derived measures of a reading, each rounded half to even and each step
    using the rounded results of the steps before it.

    ``index_in``/``speed_in`` are the raw index and speed (either may be
    missing); ``km`` the segment length and ``free`` the free-flow speed.
    """
    km = km.cast("double")
    idx = round_half_even(
        F.when(index_in > 0, index_in.cast("double")).when(speed_in > 0, free / speed_in.cast("double")), 4
    )
    speed = round_half_even(F.greatest(F.lit(2.0), free / idx), 2)
    density = round_half_even(volume.cast("double") / F.greatest(km, F.lit(0.1)), 3)
    reference = round_half_even(km / free * 60, 2)
    travel = round_half_even(km / speed * 60, 2)
    delay = round_half_even(F.greatest(F.lit(0.0), travel - reference), 2)
    queue = round_half_even(F.greatest(F.lit(0.0), idx - 2) / 2 * km, 3)
    return {
        "vitesse_libre_kmh": free,
        "indice_congestion": idx,
        "vitesse_moyenne_kmh": F.when(idx.isNotNull(), speed),
        "densite_vehicules_km": F.when(volume.isNotNull(), density),
        "temps_reference_min": reference,
        "temps_parcours_min": F.when(idx.isNotNull(), travel),
        "delai_supplementaire_min": F.when(idx.isNotNull(), delay),
        "longueur_bouchon_km": F.when(idx.isNotNull(), queue),
        "niveau_service": service_level(idx),
    }


def with_reading_measures(df, index_in: str, speed_in: str, volume: str, km: str, free: str):
    """``df`` with the derived measure columns of :func:`reading_measures`,
    each computed in its own projection from the rounded columns before it,
    so that no expression repeats the ones it depends on (the expression of
    the delay would otherwise embed the speed and index several times)."""
    k = F.col(km).cast("double")
    fr = F.col(free)
    out = df.withColumn("indice_congestion__m", round_half_even(
        F.when(F.col(index_in) > 0, F.col(index_in).cast("double"))
        .when(F.col(speed_in) > 0, fr / F.col(speed_in).cast("double")), 4))
    idx = F.col("indice_congestion__m")
    out = out.withColumn("vitesse_moyenne_kmh__m", round_half_even(F.greatest(F.lit(2.0), fr / idx), 2)) \
        .withColumn("temps_reference_min__m", round_half_even(k / fr * 60, 2))
    spd = F.col("vitesse_moyenne_kmh__m")
    out = out.withColumn("temps_parcours_min__m", F.when(idx.isNotNull(), round_half_even(k / spd * 60, 2)))
    trav, ref = F.col("temps_parcours_min__m"), F.col("temps_reference_min__m")
    return out.select(
        *[c for c in df.columns if c not in (index_in, speed_in)],
        fr.alias("vitesse_libre_kmh") if free != "vitesse_libre_kmh" else fr,
        idx.alias("indice_congestion"),
        F.when(idx.isNotNull(), spd).alias("vitesse_moyenne_kmh"),
        F.when(F.col(volume).isNotNull(),
               round_half_even(F.col(volume).cast("double") / F.greatest(k, F.lit(0.1)), 3)).alias("densite_vehicules_km"),
        ref.alias("temps_reference_min"),
        trav.alias("temps_parcours_min"),
        F.when(idx.isNotNull(), round_half_even(F.greatest(F.lit(0.0), trav - ref), 2)).alias("delai_supplementaire_min"),
        F.when(idx.isNotNull(), round_half_even(F.greatest(F.lit(0.0), idx - 2) / 2 * k, 3)).alias("longueur_bouchon_km"),
        service_level(idx).alias("niveau_service"),
    )
