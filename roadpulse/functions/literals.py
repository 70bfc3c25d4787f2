"""Literal maps and arrays as single SQL expressions.

A map or array of constants built from one SQL expression is one call to the
JVM instead of one per element, which keeps plan construction fast for the
rule tables (road classes, names, holidays, events).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def literal_map(pairs) -> Column:
    """A constant map from (key, value) pairs."""
    items = list(pairs.items() if isinstance(pairs, dict) else pairs)
    body = ", ".join(f"{sql_literal(k)}, {sql_literal(v)}" for k, v in items)
    return F.expr(f"map({body})")


def literal_array(values) -> Column:
    return F.expr("array(" + ", ".join(sql_literal(v) for v in values) + ")")


def ntz(value) -> Column:
    """A wall-clock timestamp literal (``TIMESTAMP_NTZ``), independent of the
    session and process time zones."""
    return F.expr(f"TIMESTAMP_NTZ '{value:%Y-%m-%d %H:%M:%S.%f}'")


_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock timestamp. A
    difference of two wall-clock times, so that no time-zone rule (and no
    daylight saving gap of the session zone) can shift it."""
    since = ts.cast("timestamp_ntz") - F.expr(_EPOCH)
    return F.call_function("div", since, F.expr("INTERVAL '0.000001' SECOND"))


def from_epoch_micros(micros: Column) -> Column:
    """The wall-clock timestamp ``micros`` microseconds after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH))


def floor_time(ts: Column, seconds: int) -> Column:
    """A wall-clock timestamp truncated to a multiple of ``seconds`` since the
    epoch (minute, hour, quarter-hour, week buckets), with no time zone."""
    past = F.pmod(epoch_micros(ts), F.lit(seconds * 1_000_000))
    return F.timestamp_add("MICROSECOND", -past, ts.cast("timestamp_ntz"))
