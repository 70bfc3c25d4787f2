"""Calendar attributes of a 5-minute slot.

Every attribute of the calendar dimension is a pure function of the slot
time, so queries derive them from ``id_temps`` instead of joining the
calendar table: keeping only ids that are calendar slots gives exactly the
rows an inner join with the calendar would keep, without the join.

The expressions are written as Spark SQL text over a column name: one call
to the JVM per attribute, which keeps plan construction cheap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.functions.literals import ntz, sql_literal
from roadpulse.rules import (
    DAY_BANDS,
    DAY_NAMES,
    DEFAULT_RULES,
    HOLIDAYS,
    MONTH_NAMES,
    NIGHT_BAND,
    PEAK_BAND_LABELS,
    SEASONS,
    CityRules,
)

CALENDAR_COLUMNS = (
    "id_temps", "date_complete", "date_heure", "annee", "trimestre", "mois", "nom_mois",
    "semaine_annee", "jour_mois", "jour_semaine", "nom_jour", "heure", "minute", "est_weekend",
    "est_jour_ferie_cm", "nom_jour_ferie", "tranche_horaire", "est_heure_pointe", "saison_cameroun",
)


def _key_of(ts) -> int:
    return int(ts.strftime("%Y%m%d%H%M"))


def _q(name: str) -> str:
    return f"`{name}`"


def slot_sql(key: str, rules: CityRules = DEFAULT_RULES) -> str:
    """SQL for the timestamp of an ``id_temps`` key column (``yyyyMMddHHmm``),
    null when the key is not a calendar slot. ``try_make_timestamp_ntz`` is
    strict: an impossible date or time (Feb 30, hour 24) gives null."""
    k = f"CAST({_q(key)} AS BIGINT)"
    lo, hi = _key_of(rules.calendar_start), _key_of(rules.calendar_end)
    parts = ", ".join(f"CAST({k} div {d} % 100 AS INT)" for d in (1000000, 10000, 100))
    return (f"CASE WHEN {k} BETWEEN {lo} AND {hi} AND {k} % 100 % {rules.slot_minutes} = 0 "
            f"THEN try_make_timestamp_ntz(CAST({k} div 100000000 AS INT), {parts}, CAST({k} % 100 AS INT), 0) END")


def slot_of_id_temps(key: str, rules: CityRules = DEFAULT_RULES) -> Column:
    """Timestamp of the ``id_temps`` key column ``key``, or null when the key
    is not a slot of the calendar (bad date, off the 5-minute grid, out of range)."""
    return F.expr(slot_sql(key, rules))


def id_temps_of(ts: Column) -> Column:
    """``yyyyMMddHHmm`` key of a timestamp, truncated to the minute."""
    return F.date_format(ts, "yyyyMMddHHmm").cast("long")


def is_calendar_slot(ts: Column, rules: CityRules = DEFAULT_RULES) -> Column:
    """True when the minute that a timestamp lies in is a slot of the calendar.
    The timestamp itself is compared, so none has to be truncated for it."""
    minute = dt.timedelta(minutes=1)
    start, end = (t.replace(second=0, microsecond=0) for t in (rules.calendar_start, rules.calendar_end))
    if start < rules.calendar_start:
        start += minute
    return (F.minute(ts) % rules.slot_minutes == 0) & (ts >= ntz(start)) & (ts < ntz(end + minute))


def _array(values) -> str:
    return "array(" + ", ".join(sql_literal(v) for v in values) + ")"


def _map(d: dict) -> str:
    return "map(" + ", ".join(f"{sql_literal(k)}, {sql_literal(v)}" for k, v in d.items()) + ")"


def day_band_sql(hour: str) -> str:
    whens = " ".join(f"WHEN {hour} >= {a} AND {hour} < {b} THEN {sql_literal(label)}" for a, b, label in DAY_BANDS)
    return f"CASE {whens} ELSE {sql_literal(NIGHT_BAND)} END"


def _peak_hours() -> list[int]:
    return [h for a, b, label in DAY_BANDS if label in PEAK_BAND_LABELS for h in range(a, b)]


def season_sql(month: str) -> str:
    whens = " ".join(f"WHEN {month} IN ({', '.join(map(str, ms))}) THEN {sql_literal(label)}" for ms, label in SEASONS)
    return f"CASE {whens} END"


def calendar_sql(name: str, ts: str) -> str:
    """SQL of one calendar attribute of the slot-time column ``ts`` (integer
    parts are smallint, as the calendar dimension stores them)."""
    t = _q(ts)
    exprs = {
        "id_temps": f"CAST(date_format({t}, 'yyyyMMddHHmm') AS BIGINT)",
        "date_complete": f"to_date({t})",
        "date_heure": t,
        "annee": f"CAST(year({t}) AS SMALLINT)",
        "trimestre": f"CAST(quarter({t}) AS SMALLINT)",
        "mois": f"CAST(month({t}) AS SMALLINT)",
        "semaine_annee": f"CAST(weekofyear({t}) AS SMALLINT)",
        "jour_mois": f"CAST(dayofmonth({t}) AS SMALLINT)",
        "jour_semaine": f"CAST(weekday({t}) AS SMALLINT)",
        "heure": f"CAST(hour({t}) AS SMALLINT)",
        "minute": f"CAST(minute({t}) AS SMALLINT)",
        "nom_mois": f"element_at({_array(MONTH_NAMES)}, month({t}))",
        "nom_jour": f"element_at({_array(DAY_NAMES)}, weekday({t}) + 1)",
        "est_weekend": f"weekday({t}) >= 5",
        "est_jour_ferie_cm": f"try_element_at({_map(HOLIDAYS)}, date_format({t}, 'MM-dd')) IS NOT NULL",
        "nom_jour_ferie": f"try_element_at({_map(HOLIDAYS)}, date_format({t}, 'MM-dd'))",
        "tranche_horaire": day_band_sql(f"hour({t})"),
        "est_heure_pointe": f"hour({t}) IN ({', '.join(map(str, _peak_hours()))})",
        "saison_cameroun": season_sql(f"month({t})"),
    }
    return exprs[name]


def calendar_columns(ts: str, names=None) -> dict[str, Column]:
    """Calendar attributes of the slot-time column ``ts``, keyed by name."""
    return {n: F.expr(calendar_sql(n, ts)) for n in (names or CALENDAR_COLUMNS)}


def time_category(is_peak_col: Column, is_weekend: Column) -> Column:
    """Peak/off-peak by weekday/weekend category of a slot."""
    return (
        F.when(is_peak_col & ~is_weekend, "Pointe semaine")
        .when(is_peak_col & is_weekend, "Pointe weekend")
        .when(is_weekend, "Weekend creux")
        .otherwise("Semaine creuse")
    )
