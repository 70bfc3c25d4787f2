"""Warehouse tests: uniqueness, not-null, accepted values, range rules and
foreign keys of the fact, each as a query, and the combined report."""

from __future__ import annotations

import datetime as dt
import os
import time
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.calendar import slot_of_id_temps
from roadpulse.functions.literals import ntz
from roadpulse.operators import quality as Q
from roadpulse.operators.star import is_seeded_event
from roadpulse.plans.sqlparts import CALENDAR_CTE
from roadpulse.rules import LOS_LETTERS, SENSOR_SEEDS, VEHICLE_SEEDS
from roadpulse.session import warehouse_dir
from roadpulse.sources import tables
from roadpulse.sources.files import path_exists
from roadpulse.sources.schemas import FACT_OPTIONAL_COLUMNS, FAIT_EMBOUTEILLAGE

NATURAL_KEY = ("id_temps", "id_lieu", "id_vehicule", "id_capteur")


def fact_duplicate_keys_frame(fact: DataFrame) -> DataFrame:
    keys = list(NATURAL_KEY)
    nn = fact
    for k in keys:
        nn = nn.where(F.col(k).isNotNull())
    return nn.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("nb"), F.min("id_fait").alias("id_fait_min"), F.max("id_fait").alias("id_fait_max"),
    ).where(F.col("nb") > 1)


def fact_null_counts_frame(fact: DataFrame) -> DataFrame:
    cols = [f.name for f in FAIT_EMBOUTEILLAGE.fields]
    return Q.null_counts(fact, cols).withColumn("obligatoire", ~F.col("colonne").isin(*FACT_OPTIONAL_COLUMNS))


def fact_invalid_service_levels_frame(fact: DataFrame) -> DataFrame:
    return Q.not_accepted(fact, "niveau_service", LOS_LETTERS).select("id_fait", "niveau_service")


def fact_rules() -> dict[str, Column]:
    """Declared range rules of the fact, named as written."""
    t = F.col("id_temps")
    return {
        "volume_vehicules >= 0": F.col("volume_vehicules") >= 0,
        "vitesse_moyenne_kmh >= 0": F.col("vitesse_moyenne_kmh") >= 0,
        "vitesse_libre_kmh > 0": F.col("vitesse_libre_kmh") > 0,
        "indice_congestion > 0": F.col("indice_congestion") > 0,
        "delai_supplementaire_min >= 0": F.col("delai_supplementaire_min") >= 0,
        "niveau_service in A-F": F.col("niveau_service").isin(*LOS_LETTERS),
        "minute of id_temps multiple of 5": (t % 100) % 5 == 0,
        "month of id_temps 1-12": (F.call_function("div", t, F.lit(1000000)) % 100).between(1, 12),
        "hour of id_temps 0-23": F.call_function("div", t, F.lit(100)) % 100 <= 23,
    }


def fact_constraint_violations_frame(fact: DataFrame) -> DataFrame:
    return Q.rule_violations(fact, fact_rules())


def _with_known_place(fact: DataFrame, places: DataFrame) -> DataFrame:
    return fact.join(places.select("id_lieu").distinct().withColumn("__p", F.lit(True)), "id_lieu", "left")


def orphan_conditions() -> dict[str, Column]:
    """For each foreign key, whether a fact of :func:`_with_known_place` has a
    value without a dimension member."""
    return {
        "id_temps": F.col("id_temps").isNotNull() & slot_of_id_temps("id_temps").isNull(),
        "id_lieu": F.col("id_lieu").isNotNull() & F.col("__p").isNull(),
        "id_vehicule": ~F.col("id_vehicule").between(1, len(VEHICLE_SEEDS)),
        "id_evenement": ~is_seeded_event(F.col("id_evenement")),
        "id_capteur": ~F.col("id_capteur").between(1, len(SENSOR_SEEDS)),
        "id_trajet": F.col("id_trajet").isNotNull(),
    }


def fact_orphan_keys_frame(fact: DataFrame, places: DataFrame) -> DataFrame:
    """Facts per foreign key whose value has no dimension member."""
    return Q.counted(_with_known_place(fact, places), orphan_conditions(), "cle", "nb_orphelins")


def warehouse_quality_report_frame(fact: DataFrame, places: DataFrame, found: DataFrame | None = None) -> DataFrame:
    """Every declared warehouse test with its violation count and status. All
    tests that look at one fact at a time share one pass over the fact. Repeated
    keys are counted from ``found``, the rows of :func:`blocking_violations_frame`,
    where they are known already."""
    def extra(df: DataFrame, keys, test: str) -> DataFrame:
        repeated = Q.check_unique(df, keys).select((F.col("nb") - 1).alias("nb")) if found is None \
            else found.where(F.col("test") == test)
        return repeated.agg(F.coalesce(F.sum("nb"), F.lit(0)).cast("bigint").alias("nb")) \
            .select(F.lit(test).alias("test"), "nb")

    violated = {f"non_nul:{f.name}": F.col(f.name).isNull() for f in FAIT_EMBOUTEILLAGE if f.name not in FACT_OPTIONAL_COLUMNS}
    violated["valeurs_acceptees:niveau_service"] = ~F.col("niveau_service").isin(*LOS_LETTERS)
    violated |= {f"regle:{name}": ~rule for name, rule in fact_rules().items()}
    violated |= {f"orphelin:{key}": orphan for key, orphan in orphan_conditions().items()}
    out = Q.counted(_with_known_place(fact, places), violated, "test", "nb") \
        .unionByName(extra(fact, ["id_fait"], "id_fait_unique")) \
        .unionByName(extra(fact, list(NATURAL_KEY), "cle_naturelle_unique")) \
        .unionByName(extra(places, ["id_lieu"], "id_lieu_unique"))
    return out.select("test", "nb", F.when(F.col("nb") == 0, "OK").otherwise("ECHEC").alias("statut"))


class QualityGateError(RuntimeError):
    """A uniqueness or not-null warehouse test failed."""


def blocking_violations_frame(fact: DataFrame, places: DataFrame) -> DataFrame:
    """(test, cle, nb): what violates the uniqueness and not-null tests, by the
    key of the rows, so that new violations differ from earlier ones."""
    def extra(df: DataFrame, keys, test: str) -> DataFrame:
        return Q.check_unique(df, keys).select(
            F.lit(test).alias("test"), F.to_json(F.struct(*keys)).alias("cle"), (F.col("nb") - 1).alias("nb"))

    required = [f.name for f in FAIT_EMBOUTEILLAGE.fields if f.name not in FACT_OPTIONAL_COLUMNS]
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    incomplete = fact.where(reduce(or_, [F.col(c).isNull() for c in required]))
    nulls = incomplete.select(F.explode(missing).alias("colonne"), F.to_json(F.struct("id_fait", *NATURAL_KEY)).alias("cle")) \
        .groupBy(F.concat(F.lit("non_nul:"), "colonne").alias("test"), "cle").agg(F.count(F.lit(1)).alias("nb"))
    return extra(fact, ["id_fait"], "id_fait_unique").unionByName(extra(fact, list(NATURAL_KEY), "cle_naturelle_unique")) \
        .unionByName(extra(places, ["id_lieu"], "id_lieu_unique")).unionByName(nulls)


def _accepted_path(target: str) -> str:
    return target.rstrip("/") + "_acceptes"


def accept_violations(found: DataFrame, target: str) -> None:
    """Store the violations found as those that later runs with reports under
    ``target`` start from. A row without a test marks a run without any."""
    none = found.sparkSession.createDataFrame([(None, None, 0)], "test string, cle string, nb long")
    found.unionByName(none).withColumn("accepte_le", F.lit(time.time_ns())).write.mode("append").parquet(_accepted_path(target))


def new_violations(found: DataFrame, target: str) -> DataFrame:
    """Violations found that the last accepted run didn't have, or had fewer times."""
    spark = found.sparkSession
    if not path_exists(spark, _accepted_path(target)):
        return found
    accepted = spark.read.parquet(_accepted_path(target))
    last = accepted.agg(F.max("accepte_le")).first()[0]
    known = accepted.where(F.col("accepte_le") == F.lit(last)).select("test", "cle", F.col("nb").alias("connu"))
    return found.join(known, ["test", "cle"], "left").where(F.col("nb") > F.coalesce("connu", F.lit(0))).drop("connu")


def run_quality_report(fact: DataFrame, places: DataFrame, target: str, run_at: dt.datetime,
                       fail_on_error: bool = True) -> DataFrame:
    """Store the report with its run time under ``target`` and fail the run
    when a uniqueness or not-null test has violations that the last run that
    passed didn't have. What was stored earlier is left to the repair of
    reloads and doesn't stop every later run: without ``fail_on_error``, the
    first run accepts it. A failed run is never what later ones are compared with.
    Violations are looked for once and stored beside the reports."""
    spark = fact.sparkSession
    run = f"run={run_at.strftime('%Y%m%d%H%M%S')}"
    path, found_path = os.path.join(target, run), os.path.join(target.rstrip("/") + "_violations", run)
    blocking_violations_frame(fact, places).write.mode("overwrite").parquet(found_path)
    found = spark.read.parquet(found_path)
    report = warehouse_quality_report_frame(fact, places, found).withColumn("execute_le", ntz(run_at))
    report.write.mode("overwrite").parquet(path)
    failed = sorted(r["test"] for r in new_violations(found, target).select("test").distinct().collect())
    first = not path_exists(spark, _accepted_path(target))
    if not failed or (first and not fail_on_error):
        accept_violations(found, target)
    elif fail_on_error:
        raise QualityGateError(f"warehouse tests failed: {', '.join(failed)}; report at {path}")
    return spark.read.parquet(path)


# --- queries of (spark, root) ------------------------------------------------

def fact_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return fact_duplicate_keys_frame(tables.fait_embouteillage(spark, root))


def fact_null_counts(spark: SparkSession, root: str) -> DataFrame:
    return fact_null_counts_frame(tables.fait_embouteillage(spark, root))


def fact_invalid_service_levels(spark: SparkSession, root: str) -> DataFrame:
    return fact_invalid_service_levels_frame(tables.fait_embouteillage(spark, root))


def fact_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return fact_constraint_violations_frame(tables.fait_embouteillage(spark, root))


def fact_orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    return fact_orphan_keys_frame(tables.fait_embouteillage(spark, root), tables.dim_lieu(spark, root))


def warehouse_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_quality_report_frame(tables.fait_embouteillage(spark, root), tables.dim_lieu(spark, root))


def stored_quality_report(spark: SparkSession, root: str, run_at: dt.datetime) -> DataFrame:
    """Run and store the report in the job's warehouse folder (no failure
    raised, so the report itself can be inspected)."""
    return run_quality_report(tables.fait_embouteillage(spark, root), tables.dim_lieu(spark, root),
                              os.path.join(warehouse_dir(spark), "rapports_qualite"), run_at, fail_on_error=False)


# --- expected-result SQL (DuckDB) ----------------------------------------------

FACT_DUPLICATE_KEYS_SQL = """
SELECT id_temps, id_lieu, id_vehicule, id_capteur, count(*) AS nb, min(id_fait) AS id_fait_min,
       max(id_fait) AS id_fait_max
FROM fait_embouteillage
WHERE id_temps IS NOT NULL AND id_lieu IS NOT NULL AND id_vehicule IS NOT NULL AND id_capteur IS NOT NULL
GROUP BY id_temps, id_lieu, id_vehicule, id_capteur HAVING count(*) > 1
"""

FACT_INVALID_SERVICE_LEVELS_SQL = """
SELECT id_fait, niveau_service FROM fait_embouteillage
WHERE niveau_service IS NOT NULL AND niveau_service NOT IN ('A', 'B', 'C', 'D', 'E', 'F')
"""

FACT_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS colonne, count(*) FILTER (WHERE {f.name} IS NULL) AS nb_nuls, "
    f"{'FALSE' if f.name in FACT_OPTIONAL_COLUMNS else 'TRUE'} AS obligatoire FROM fait_embouteillage"
    for f in FAIT_EMBOUTEILLAGE.fields
)

_RULES_SQL = {
    "volume_vehicules >= 0": "volume_vehicules >= 0",
    "vitesse_moyenne_kmh >= 0": "vitesse_moyenne_kmh >= 0",
    "vitesse_libre_kmh > 0": "vitesse_libre_kmh > 0",
    "indice_congestion > 0": "indice_congestion > 0",
    "delai_supplementaire_min >= 0": "delai_supplementaire_min >= 0",
    "niveau_service in A-F": "niveau_service IN ('A', 'B', 'C', 'D', 'E', 'F')",
    "minute of id_temps multiple of 5": "id_temps % 100 % 5 = 0",
    "month of id_temps 1-12": "id_temps // 1000000 % 100 BETWEEN 1 AND 12",
    "hour of id_temps 0-23": "id_temps // 100 % 100 BETWEEN 0 AND 23",
}

FACT_CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS regle, count(*) FILTER (WHERE NOT coalesce({cond}, TRUE)) AS nb_violations "
    f"FROM fait_embouteillage"
    for name, cond in _RULES_SQL.items()
)

FACT_ORPHAN_KEYS_SQL = f"""
WITH {CALENDAR_CTE}
SELECT 'id_temps' AS cle, count(*) AS nb_orphelins FROM fait_embouteillage f
  WHERE f.id_temps IS NOT NULL AND f.id_temps NOT IN (SELECT id_temps FROM cal)
UNION ALL SELECT 'id_lieu', count(*) FROM fait_embouteillage f
  WHERE f.id_lieu IS NOT NULL AND f.id_lieu NOT IN (SELECT id_lieu FROM dim_lieu WHERE id_lieu IS NOT NULL)
UNION ALL SELECT 'id_vehicule', count(*) FROM fait_embouteillage WHERE NOT (id_vehicule BETWEEN 1 AND 10)
UNION ALL SELECT 'id_evenement', count(*) FROM fait_embouteillage WHERE NOT (id_evenement BETWEEN 1 AND 15)
UNION ALL SELECT 'id_capteur', count(*) FROM fait_embouteillage WHERE NOT (id_capteur BETWEEN 1 AND 4)
UNION ALL SELECT 'id_trajet', count(*) FROM fait_embouteillage WHERE id_trajet IS NOT NULL
"""

WAREHOUSE_QUALITY_REPORT_SQL = f"""
WITH t AS (
  SELECT 'id_fait_unique' AS test, count(*) - count(DISTINCT id_fait) AS nb FROM fait_embouteillage
  UNION ALL SELECT 'cle_naturelle_unique', coalesce(sum(nb - 1), 0) FROM ({FACT_DUPLICATE_KEYS_SQL})
  UNION ALL SELECT 'id_lieu_unique', count(*) - count(DISTINCT id_lieu) FROM dim_lieu
  UNION ALL SELECT 'non_nul:' || colonne, nb_nuls FROM ({FACT_NULL_COUNTS_SQL}) WHERE obligatoire
  UNION ALL SELECT 'valeurs_acceptees:niveau_service', count(*) FROM ({FACT_INVALID_SERVICE_LEVELS_SQL})
  UNION ALL SELECT 'regle:' || regle, nb_violations FROM ({FACT_CONSTRAINT_VIOLATIONS_SQL})
  UNION ALL SELECT 'orphelin:' || cle, nb_orphelins FROM ({FACT_ORPHAN_KEYS_SQL})
)
SELECT test, CAST(nb AS BIGINT) AS nb, CASE WHEN nb = 0 THEN 'OK' ELSE 'ECHEC' END AS statut FROM t
"""
