"""The nightly run: the whole daily load end to end into a warehouse folder.

Steps: road segments and the critical subset, new places, the calendar (built
once), hourly weather, the fact load with its quarantine, the fact stored in
weekly buckets, the refresh of every mart, the analysis models with their
tests, the quality report and the dashboard's JSON files. Dimensions and the fact are
seeded once from the source warehouse when the target folder is new; every
later run only adds what is new, so a rerun on the same inputs changes no
table's content.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators.calendar_dim import calendar_dimension
from roadpulse.plans import loads
from roadpulse.plans.catalogue import build_models
from roadpulse.plans.dashboard import write_dashboard_json
from roadpulse.plans.marts import refresh_marts
from roadpulse.plans.quality import run_quality_report
from roadpulse.plans.storage import read_weekly, write_weekly
from roadpulse.session import warehouse_dir
from roadpulse.sources import tables
from roadpulse.sources.files import path_exists


def run_nightly(spark: SparkSession, root: str, warehouse: str, as_of: dt.date = loads.DEFAULT_AS_OF,
                batch_id: str = loads.DEFAULT_BATCH_ID,
                loaded_at: dt.datetime = loads.DEFAULT_LOAD_TIME) -> DataFrame:
    """Run every step; one report row per step with its row count."""
    report = []
    seg = loads.write_road_segments(spark, root, warehouse, as_of)
    report.append(("segments", seg.count()))

    dim_path = os.path.join(warehouse, "dim_lieu")
    if not path_exists(spark, dim_path):
        tables.dim_lieu(spark, root).write.mode("overwrite").parquet(dim_path)
    report.append(("lieux_ajoutes", loads.append_new_places(spark, seg, dim_path, as_of)))

    cal_path = os.path.join(warehouse, "dim_temps")
    if not path_exists(spark, cal_path):
        calendar_dimension(spark, created_at=loaded_at).write.mode("overwrite").parquet(cal_path)
    report.append(("creneaux_calendrier", spark.read.parquet(cal_path).count()))

    weather = loads.write_weather_hours(spark, root, warehouse)
    report.append(("heures_meteo", weather["heures"]))
    report.append(("reponses_meteo_en_erreur", weather["reponses_en_erreur"]))

    fact_path = os.path.join(warehouse, "fait_embouteillage")
    reports = os.path.join(warehouse, "rapports_qualite")
    first_night = not path_exists(spark, fact_path)
    if first_night:
        write_weekly(tables.fait_embouteillage(spark, root), fact_path)
    stats = loads.load_facts(spark, tables.traffic_readings(spark, root), warehouse, batch_id, loaded_at)
    report += [("lectures_total", stats["total"]), ("lectures_gardees", stats["gardees"]),
               ("lectures_rejetees", stats["rejetees"]), ("faits_ajoutes", stats["faits_ajoutes"])]

    fact = read_weekly(spark, fact_path)
    report.append(("faits_stockes", fact.count()))
    places = spark.read.parquet(dim_path)
    marts = refresh_marts(spark, fact, places, os.path.join(warehouse, "marts"), loaded_at)
    for row in marts.collect():
        report.append((f"mart:{row['table_name']}", row["nb_lignes"]))
    for row in build_models(spark, fact_path, dim_path, os.path.join(warehouse, "relations")).collect():
        report += [(f"modele:{row['modele']}", row["nb_lignes"]), (f"tests_en_echec:{row['modele']}", row["nb_echecs"])]
    write_dashboard_json(fact, places, os.path.join(warehouse, "tableau_de_bord"))
    # The first night takes the source warehouse as it is; later ones must not make it worse.
    checks = run_quality_report(fact, places, reports, loaded_at, fail_on_error=not first_night)
    report.append(("controles_en_echec", checks.where("statut = 'ECHEC'").count()))
    return spark.createDataFrame(report, "etape string, nb_lignes long")


def nightly_warehouse_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the nightly load of ``root`` into a fresh warehouse folder."""
    target = os.path.join(warehouse_dir(spark), "nuit", uuid.uuid4().hex)
    return run_nightly(spark, root, target)
