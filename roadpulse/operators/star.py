"""Star-schema building blocks: calendar attributes of facts, place joins,
seeded dimensions and aggregate helpers shared by the marts and reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions.calendar import calendar_columns, slot_of_id_temps
from roadpulse.functions.literals import literal_map
from roadpulse.rules import DEFAULT_RULES, EVENT_SEEDS, SENSOR_SEEDS, VEHICLE_SEEDS, CityRules

# Decimal scale of each stored fact measure.
MEASURE_SCALE = {
    "indice_congestion": 4,
    "vitesse_moyenne_kmh": 2,
    "vitesse_libre_kmh": 2,
    "delai_supplementaire_min": 2,
    "longueur_bouchon_km": 3,
    "temps_parcours_min": 2,
    "temps_reference_min": 2,
    "densite_vehicules_km": 3,
    "volume_pce": 2,
}


def with_calendar(fact: DataFrame, columns: Iterable[str], id_col: str = "id_temps",
                  rules: CityRules = DEFAULT_RULES, keep_unknown: bool = False) -> DataFrame:
    """Facts whose ``id_temps`` is a calendar slot, with the named calendar
    attributes added; the same rows as an inner join with the calendar
    dimension, computed in the same stage as the scan (no join, no shuffle).
    ``keep_unknown`` keeps the other facts too, with null attributes."""
    slot = slot_of_id_temps(id_col, rules)
    cal = calendar_columns("__slot", list(columns))
    out = fact.withColumn("__slot", slot)
    if not keep_unknown:
        out = out.where(F.col("__slot").isNotNull())
    return out.select("*", *[cal[c].alias(c) for c in cal]).drop("__slot")


def place_join(fact: DataFrame, places: DataFrame, columns: Iterable[str], active_only: bool) -> DataFrame:
    """Inner join of facts with place attributes on ``id_lieu``.

    ``id_lieu`` is unique in the place dimension, so the join never multiplies
    facts. The place side is projected and filtered before the join; adaptive
    execution broadcasts it when its measured size is small and keeps a
    skew-aware sort-merge join otherwise.
    """
    p = places
    if active_only:
        p = p.where(F.col("est_actif"))
    p = p.select("id_lieu", *columns)
    return fact.join(p, "id_lieu", "inner")


def _lit_map(pairs) -> Column:
    return literal_map(list(pairs))


def event_attribute(id_col: Column, attribute: str) -> Column:
    """Attribute of a seeded event by id (``type_evenement``, ``sous_type``,
    ``impact_trafic`` or ``coefficient_impact``), null for unknown ids."""
    pos = {"type_evenement": 1, "sous_type": 2, "impact_trafic": 3, "coefficient_impact": 4}[attribute]
    if attribute == "coefficient_impact":
        m = _lit_map((e[0], str(e[pos])) for e in EVENT_SEEDS)
        return F.try_element_at(m, id_col.cast("int")).cast("decimal(4,2)")
    m = _lit_map((e[0], e[pos]) for e in EVENT_SEEDS)
    return F.try_element_at(m, id_col.cast("int"))


def is_seeded_event(id_col: Column) -> Column:
    return id_col.between(1, len(EVENT_SEEDS))


def vehicle_pce(id_col: Column) -> Column:
    """Passenger-car equivalent of a seeded vehicle class, null otherwise."""
    m = _lit_map((v[0], str(v[2])) for v in VEHICLE_SEEDS)
    return F.try_element_at(m, id_col.cast("int")).cast("decimal(4,2)")


# --- aggregate helpers -------------------------------------------------------

def mean_parts(column: str, alias: str | None = None) -> list[Column]:
    """Sum and non-null count of a column, to compute an exact mean later."""
    a = alias or column
    return [F.expr(f"sum(`{column}`) AS `{a}__s`"), F.expr(f"count(`{column}`) AS `{a}__n`")]


def mean_rounded(column: str, places: int, alias: str | None = None) -> Column:
    """Exact mean of a decimal fact measure rounded half away from zero:
    from the sum in units of the column's scale and the count, with integer
    division, ``floor((2 |S| 10^p + N) / 2N)`` signed like ``S``."""
    a = alias or column
    scale = MEASURE_SCALE[column]
    units = f"CAST(`{a}__s` * {10 ** scale} AS DECIMAL(38,0))"
    den = f"(CAST(`{a}__n` AS DECIMAL(38,0)) * CAST({10 ** scale} AS DECIMAL(38,0)))"
    q = f"((abs({units}) * CAST({2 * 10 ** places} AS DECIMAL(38,0)) + {den}) div ({den} * CAST(2 AS DECIMAL(38,0))))"
    return F.expr(f"CASE WHEN `{a}__n` > 0 THEN CAST(CASE WHEN {units} < 0 THEN -{q} ELSE {q} END AS DOUBLE) "
                  f"/ {float(10 ** places)} END")


def mean_unrounded(column: str, alias: str | None = None) -> Column:
    """Unrounded mean as a double: the exact sum divided by the count."""
    a = alias or column
    return F.expr(f"CASE WHEN `{a}__n` > 0 THEN CAST(`{a}__s` AS DOUBLE) / CAST(`{a}__n` AS DOUBLE) END")


def count_where(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def round_decimal(column: str, places: int) -> Column:
    """A decimal value rounded half away from zero, as a double."""
    return F.round(F.col(column), places).cast("double")


def merge_parts(column: str, alias: str | None = None) -> list[Column]:
    """Second-stage merge of :func:`mean_parts` sums and counts."""
    a = alias or column
    return [F.expr(f"sum(`{a}__s`) AS `{a}__s`"), F.expr(f"sum(`{a}__n`) AS `{a}__n`")]


def in_units(parts: DataFrame, columns: Iterable[str]) -> DataFrame:
    """The sums of :func:`mean_parts` as whole numbers of their column's last
    decimal. Merging these is exact too, and much cheaper than adding decimals
    that get wider at each merge."""
    return parts.withColumns({f"{c}__s": (F.col(f"{c}__s") * 10 ** MEASURE_SCALE[c]).cast("long") for c in columns})


def mean_of_units(column: str) -> Column:
    """:func:`mean_unrounded` for sums that :func:`in_units` made."""
    total = F.col(f"{column}__s").cast("double") / float(10 ** MEASURE_SCALE[column])
    return F.when(F.col(f"{column}__n") > 0, total / F.col(f"{column}__n").cast("double"))


def per_place(fact: DataFrame, places: DataFrame, keys: Iterable[str], place_columns: Iterable[str],
              aggregates: list[Column], active_only: bool) -> DataFrame:
    """Aggregate facts per ``id_lieu`` (and ``keys``) before joining places.

    Facts are reduced to one row per place and key with partial aggregation
    on the map side, so the join with the place dimension sees one row per
    place instead of every fact, whatever the size of the fact or the skew
    of a busy place. Callers merge the partial aggregates per place group.
    """
    pre = fact.groupBy("id_lieu", *keys).agg(*aggregates)
    return place_join(pre, places, place_columns, active_only)
