"""The warehouse under the names that analysts use in SQL, and its models.

``publish_relations`` puts the star in the schema ``warehouse`` and the marts in
``datamart``. The fact, places, calendar and seeded dimensions are views, so
they copy nothing and always show the stored rows; the marts are tables.
``build_models`` builds the four analysis models and runs their tests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.calendar import CALENDAR_COLUMNS, calendar_sql
from roadpulse.functions.literals import sql_literal
from roadpulse.operators import quality as Q
from roadpulse.operators.calendar_dim import calendar_dimension, calendar_enriched
from roadpulse.plans import marts
from roadpulse.plans.analysis import STAGED_COLUMNS, STAGED_FILTER, enriched_facts_frame
from roadpulse.rules import CONGESTION_WORDS, DEFAULT_RULES, EVENT_SEEDS, LOS_LETTERS, SENSOR_SEEDS, VEHICLE_SEEDS, CityRules
from roadpulse.session import warehouse_dir
from roadpulse.sources.schemas import SCHEMAS
from roadpulse.sources.tables import table_path

MARTS = {"vm_trafic_horaire": "mart_hourly", "vm_axes_critiques": "mart_roads", "vm_impact_meteo": "mart_weather",
         "vm_profil_semaine": "mart_week_profile"}


def _create_view(spark: SparkSession, schema: str, name: str, sql: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
    spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS {sql}")


def _store_table(rows: DataFrame, schema: str, name: str, location: str) -> None:
    """Write a table to its fixed place under ``location``, over an earlier copy."""
    rows.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
    rows.write.mode("overwrite").option("path", os.path.join(location, schema, name)).saveAsTable(f"{schema}.{name}")


def _members_sql(rows: tuple, columns: dict[str, str]) -> str:
    """A query that gives constant rows, with a type for each column."""
    values = ", ".join("(" + ", ".join(map(sql_literal, row)) + ")" for row in rows)
    typed = ", ".join(f"CAST({name} AS {kind}) AS {name}" for name, kind in columns.items())
    return f"SELECT {typed} FROM VALUES {values} AS t({', '.join(columns)})"


def _slots_sql(rules: CityRules = DEFAULT_RULES) -> str:
    """A query that gives every slot of the calendar with its attributes."""
    slots = (rules.calendar_end - rules.calendar_start).total_seconds() // (60 * rules.slot_minutes) + 1
    start = f"TIMESTAMP_NTZ '{rules.calendar_start:%Y-%m-%d %H:%M:%S}'"
    attributes = ", ".join(f"{calendar_sql(c, 'slot')} AS {c}" for c in CALENDAR_COLUMNS)
    return (f"SELECT {attributes} FROM "
            f"(SELECT timestampadd(MINUTE, id * {rules.slot_minutes}, {start}) AS slot FROM range({slots:.0f}))")


def publish_relations(spark: SparkSession, root: str, location: str) -> DataFrame:
    """Publish the star and its marts; one row a relation with its row count."""
    views = {
        "fait_embouteillage": f"SELECT * FROM parquet.`{table_path(root, 'fait_embouteillage')}`",
        "dim_lieu": f"SELECT * FROM parquet.`{table_path(root, 'dim_lieu')}`",
        "dim_temps": _slots_sql(),
        "dim_vehicule": _members_sql(VEHICLE_SEEDS, {
            "id_vehicule": "BIGINT", "code_vehicule": "STRING", "coefficient_pce": "DECIMAL(4,2)"}),
        "dim_evenement": _members_sql(EVENT_SEEDS, {
            "id_evenement": "BIGINT", "type_evenement": "STRING", "sous_type": "STRING", "impact_trafic": "STRING",
            "coefficient_impact": "DECIMAL(4,2)"}),
        "dim_capteur": _members_sql(SENSOR_SEEDS, {
            "id_capteur": "BIGINT", "code_capteur": "STRING", "fiabilite_pct": "SMALLINT",
            "frequence_mesure_min": "SMALLINT"}),
    }
    for name, sql in views.items():
        _create_view(spark, "warehouse", name, sql)
    for name, mart in MARTS.items():
        _store_table(getattr(marts, mart)(spark, root), "datamart", name, location)
    names = [("warehouse", name) for name in views] + [("datamart", name) for name in MARTS]
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{schema}' AS couche, '{name}' AS relation, count(*) AS nb_lignes FROM {schema}.{name}"
        for schema, name in names))


def warehouse_sql_access(spark: SparkSession, root: str) -> DataFrame:
    """Publish the star and marts of a folder of tables for use in SQL."""
    return publish_relations(spark, root, os.path.join(warehouse_dir(spark), "relations"))


# --- analysis models ---------------------------------------------------------

# Model: schema, form.
MODELS = {
    "stg_trafic": ("staging", "view"),
    "dim_temps_enrichie": ("warehouse", "table"),
    "fait_trafic_enrichi": ("warehouse", "table"),
    "agg_axes_critiques": ("datamart", "table"),
}
# Model: unique column, columns without nulls, column with accepted values, these values.
MODEL_TESTS = {
    "stg_trafic": ("id_fait", ("id_fait", "indice_congestion", "niveau_service"), "niveau_service", LOS_LETTERS),
    "fait_trafic_enrichi": ("id_fait", ("id_fait", "quartier"), "libelle_congestion", tuple(CONGESTION_WORDS.values())),
}


def model_violations(rows: DataFrame, model: str) -> DataFrame:
    """(modele, test, nb_violations) of each test declared for a model. A
    repeated value counts once, and nulls only fail the tests for nulls."""
    key, filled, listed, accepted = MODEL_TESTS[model]
    checks = {f"{c} not null": F.col(c).isNotNull() for c in filled} | {f"{listed} accepted": F.col(listed).isin(*accepted)}
    repeated = Q.check_unique(rows, [key]).agg(F.count("*").alias("nb_violations")) \
        .select(F.lit(f"{key} unique").alias("test"), "nb_violations")
    return repeated.unionByName(Q.rule_violations(rows, checks).withColumnRenamed("regle", "test")) \
        .select(F.lit(model).alias("modele"), "test", "nb_violations")


def build_models(spark: SparkSession, fact_path: str, places_path: str, location: str) -> DataFrame:
    """Build the models from a stored fact and place dimension and test them.

    One row a model with its row count and test results. The table
    ``warehouse.tests_modeles`` names each test with its violations.
    """
    fact = spark.read.schema(SCHEMAS["fait_embouteillage"]).parquet(fact_path)
    places = spark.read.schema(SCHEMAS["dim_lieu"]).parquet(places_path)
    _create_view(spark, "staging", "stg_trafic",
                 f"SELECT {', '.join(STAGED_COLUMNS)} FROM parquet.`{fact_path}` WHERE {STAGED_FILTER}")
    for name, rows in {
        "dim_temps_enrichie": calendar_enriched(calendar_dimension(spark)),
        "fait_trafic_enrichi": enriched_facts_frame(fact, places),
        "agg_axes_critiques": marts.road_summary_frame(fact, places),
    }.items():
        _store_table(rows, MODELS[name][0], name, location)
    stg, enriched = (model_violations(spark.table(f"{MODELS[m][0]}.{m}"), m) for m in MODEL_TESTS)
    _store_table(stg.unionByName(enriched), "warehouse", "tests_modeles", location)
    counts = spark.sql(" UNION ALL ".join(
        f"SELECT '{name}' AS modele, '{schema}' AS couche, '{form}' AS forme, count(*) AS nb_lignes FROM {schema}.{name}"
        for name, (schema, form) in MODELS.items()))
    tests = spark.table("warehouse.tests_modeles").groupBy("modele").agg(
        F.count("*").alias("n"), F.count_if(F.col("nb_violations") > 0).alias("failed"), F.sum("nb_violations").alias("sum"))
    return counts.join(tests, "modele", "left").select(
        "modele", "couche", "forme", "nb_lignes", *(F.coalesce(c, F.lit(0)).cast(kind).alias(name) for c, kind, name in (
            ("n", "int", "nb_tests"), ("failed", "int", "nb_echecs"), ("sum", "bigint", "nb_violations"))))


def model_layer_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and test the analysis models of a folder of tables."""
    return build_models(spark, table_path(root, "fait_embouteillage"), table_path(root, "dim_lieu"),
                        os.path.join(warehouse_dir(spark), "relations"))
