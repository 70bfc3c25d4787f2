"""Place dimension maintenance: surrogate keys, insert-if-absent, the current
place of a segment code, and type-2 history merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.ordering import positions
from roadpulse.operators.segments import place_rows
from roadpulse.rules import DEFAULT_RULES, CityRules


def numbered(df: DataFrame, order_col: str, base: int, id_col: str) -> DataFrame:
    """Number rows ``base + 1``, ``base + 2``, ... in ascending ``order_col``
    (unique, code-point order), with distributed positions: deterministic
    for a given input, so a re-run after a lost executor assigns the same ids."""
    ranked = positions(df, [], [F.col(order_col).asc()], name="__rang")
    return ranked.withColumn(id_col, F.lit(base).cast("long") + F.col("__rang")).drop("__rang")


def max_id(df: DataFrame, id_col: str) -> int:
    """The largest id of a table (0 when empty): one scalar aggregate."""
    return int(df.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).first()[0])


def new_places(segments: DataFrame, existing: DataFrame, as_of: dt.date,
               rules: CityRules = DEFAULT_RULES) -> DataFrame:
    """Place rows for segment codes not in the dimension under any version or
    activity, with ids above the current maximum in code order."""
    candidates = place_rows(segments, as_of, rules).join(
        existing.select("code_segment").distinct(), "code_segment", "left_anti")
    return numbered(candidates, "code_segment", max_id(existing, "id_lieu"), "id_lieu")


def current_places(places: DataFrame) -> DataFrame:
    """The current place of each code: its active row with the highest id."""
    active = places.where(F.col("est_actif"))
    cols = [c for c in places.columns if c != "code_segment"]
    best = active.groupBy("code_segment").agg(
        F.max_by(F.struct(*cols), F.col("id_lieu")).alias("p"))
    return best.select("code_segment", "p.*")


def places_after_load(existing: DataFrame, segments: DataFrame, as_of: dt.date,
                      rules: CityRules = DEFAULT_RULES) -> DataFrame:
    """The place dimension once the new codes of ``segments`` are inserted."""
    added = new_places(segments, existing, as_of, rules)
    return existing.unionByName(added, allowMissingColumns=True)


def scd2_changes(segments: DataFrame, existing: DataFrame, as_of: dt.date,
                 rules: CityRules = DEFAULT_RULES) -> DataFrame:
    """Rows to write for a type-2 merge of today's segments.

    (a) active rows of changed codes, closed the day before ``as_of``;
    (b) a new active version of each changed code; (c) version 1 of codes
    absent from the dimension. New ids continue above the maximum in code
    order. Columns: the full place-dimension row plus ``__kind``.
    """
    incoming = place_rows(segments, as_of, rules)
    current = current_places(existing).select(
        "code_segment",
        F.col("id_lieu").alias("cur_id"), F.col("version").alias("cur_version"),
        F.col("nom_segment").alias("cur_nom"), F.col("type_route").alias("cur_type"),
        F.col("nombre_voies").alias("cur_voies"))
    known = existing.select("code_segment").distinct()
    joined = incoming.join(current, "code_segment", "left")
    changed = joined.where(
        F.col("cur_id").isNotNull()
        & (~F.col("nom_segment").eqNullSafe(F.col("cur_nom"))
           | ~F.col("type_route").eqNullSafe(F.col("cur_type"))
           | ~F.col("nombre_voies").eqNullSafe(F.col("cur_voies"))))
    fresh = incoming.join(known, "code_segment", "left_anti").withColumn("version", F.lit(1).cast("smallint"))
    bumped = changed.withColumn("version", (F.col("cur_version") + 1).cast("smallint")) \
        .drop("cur_id", "cur_version", "cur_nom", "cur_type", "cur_voies")
    additions = bumped.unionByName(fresh)
    additions = numbered(additions, "code_segment", max_id(existing, "id_lieu"), "id_lieu")
    closed = existing.where(F.col("est_actif")).join(
        changed.select("code_segment"), "code_segment", "left_semi") \
        .withColumn("est_actif", F.lit(False)) \
        .withColumn("date_fin_validite", F.date_sub(F.lit(as_of).cast("date"), 1))
    return (closed.withColumn("__kind", F.lit("fermee"))
            .unionByName(additions.withColumn("__kind", F.lit("nouvelle")), allowMissingColumns=True))


def apply_scd2(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """The dimension after a merge: untouched rows plus the written rows."""
    written = changes.drop("__kind")
    kept = existing.join(written.select("id_lieu"), "id_lieu", "left_anti")
    return kept.unionByName(written, allowMissingColumns=True)
