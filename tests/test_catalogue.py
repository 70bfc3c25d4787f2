"""The warehouse in SQL, the models' tests, the repair of reloads and the quality gate."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from roadpulse.plans import catalogue, marts, olap, quality, repair
from roadpulse.sources import tables

SLICE = """
SELECT e.sous_type AS condition_meteo, e.impact_trafic, t.tranche_horaire, t.est_weekend, count(*) AS nb_mesures,
       sum(f.volume_vehicules) AS volume_total
FROM warehouse.fait_embouteillage f JOIN warehouse.dim_temps t ON f.id_temps = t.id_temps
JOIN warehouse.dim_evenement e ON f.id_evenement = e.id_evenement
WHERE e.sous_type IN ('Pluie légère', 'Pluie forte', 'Orage')
GROUP BY ALL
"""
MONTHLY_RANK = """
WITH m AS (
  SELECT t.annee, t.mois, l.quartier, l.axe_principal, sum(f.volume_vehicules) AS volume_total,
         CAST(round(avg(f.indice_congestion), 3) AS DOUBLE) AS congestion_moy
  FROM warehouse.fait_embouteillage f JOIN warehouse.dim_temps t ON f.id_temps = t.id_temps
  JOIN warehouse.dim_lieu l ON f.id_lieu = l.id_lieu GROUP BY ALL
)
SELECT annee, mois, quartier, axe_principal, volume_total, rank() OVER (PARTITION BY annee, mois ORDER BY congestion_moy DESC) AS rang
FROM m ORDER BY annee, mois, rang, quartier, axe_principal LIMIT 50
"""
CUBE = """
SELECT grouping_id(t.nom_jour, t.heure) AS niveau, count(*) AS n
FROM warehouse.fait_embouteillage f JOIN warehouse.dim_temps t ON f.id_temps = t.id_temps GROUP BY CUBE (t.nom_jour, t.heure)
"""


def test_questions_run_as_sql(spark, sf001, sf0001):
    catalogue.warehouse_sql_access(spark, sf0001)
    published = {r.relation: r.nb_lignes for r in catalogue.warehouse_sql_access(spark, sf001).collect()}
    assert len(published) == 10 and published["dim_temps"] == 525_888
    assert published["fait_embouteillage"] == tables.fait_embouteillage(spark, sf001).count()
    same = ("condition_meteo", "impact_trafic", "tranche_horaire", "est_weekend", "nb_mesures", "volume_total")
    assert {tuple(r) for r in spark.sql(SLICE).collect()} == {tuple(r[c] for c in same) for r in olap.slice_rain(spark, sf001).collect()}
    same = ("annee", "mois", "quartier", "axe_principal", "volume_total", "rang_du_mois")
    assert [tuple(r) for r in spark.sql(MONTHLY_RANK).collect()] == [tuple(r[c] for c in same) for r in olap.monthly_rank(spark, sf001).collect()]
    assert spark.sql(CUBE).where("niveau = 3").count() == 1
    mart = spark.table("datamart.vm_axes_critiques")
    assert mart.exceptAll(marts.mart_roads(spark, sf001)).count() == 0


def test_models_name_failed_tests(spark, sf0001, scratch_dir):
    # Made-up faults: one fact stored three times, one without an index, one with an unknown service level.
    fact = tables.fait_embouteillage(spark, sf0001).where("indice_congestion > 0 AND niveau_service IN ('A', 'B', 'C', 'D', 'E', 'F')")
    ids = [r.id_fait for r in fact.select("id_fait").orderBy("id_fait").limit(2).collect()]
    once = fact.dropDuplicates(["id_fait"])
    bad = once.withColumn("niveau_service", F.when(F.col("id_fait") == ids[1], "Z").otherwise(F.col("niveau_service")))
    bad = bad.unionByName(once.where(F.col("id_fait") == ids[0])).unionByName(once.where(F.col("id_fait") == ids[0]))
    missing = bad.withColumn("indice_congestion", F.when(F.col("id_fait") != ids[1], F.col("indice_congestion")))
    found = lambda rows: {r.test: r.nb_violations for r in catalogue.model_violations(rows, "stg_trafic").collect()}
    assert found(once) == dict.fromkeys(found(once), 0) and len(found(once)) == 5
    assert {t: n for t, n in found(bad).items() if n} == {"id_fait unique": 1, "niveau_service accepted": 1}
    assert found(missing)["indice_congestion not null"] == 1


def test_repaired_fact_has_no_repeated_keys(spark, sf001, scratch_dir):
    fact, places = tables.fait_embouteillage(spark, sf001), tables.dim_lieu(spark, sf001)
    # Made-up reload: a tenth of the facts again, a day later, at a second copy of their places.
    more = places.withColumn("id_lieu", F.col("id_lieu") + 1_000_000).where("est_actif")
    again = fact.where("id_fait % 10 = 0").withColumn("id_fait", F.col("id_fait") + 10**12) \
        .withColumn("id_lieu", F.col("id_lieu") + 1_000_000) \
        .withColumn("date_chargement", F.expr("date_chargement + INTERVAL 1 DAY"))
    target = os.path.join(scratch_dir, "reparation")
    judged = repair.repair_reloads(fact.unionByName(again), places.unionByName(more), target)
    fixed = spark.read.parquet(os.path.join(target, "fait_embouteillage"))
    dropped = spark.read.parquet(os.path.join(target, "quarantaine")).count()
    assert dropped > 0 and fixed.count() + dropped == judged.count() == fact.count() + again.count()
    assert quality.fact_duplicate_keys_frame(fixed).count() == 0
    kept_places = spark.read.parquet(os.path.join(target, "dim_lieu"))
    assert repair.merged_places(kept_places).count() == 0
    second = repair.judged_facts(fixed, repair.merged_places(kept_places))
    assert second.where("id_fait != id_fait_conserve OR id_lieu != id_lieu_avant").count() == 0


def test_gate_fails_only_on_new_violations(spark, sf0001, scratch_dir):
    fact, places = tables.fait_embouteillage(spark, sf0001), tables.dim_lieu(spark, sf0001)
    target = os.path.join(scratch_dir, "rapports")
    day = dt.datetime(2025, 1, 1)
    quality.run_quality_report(fact, places, target, day, fail_on_error=False)
    quality.run_quality_report(fact, places, target, day + dt.timedelta(days=1))
    with pytest.raises(quality.QualityGateError, match="id_fait_unique"):
        quality.run_quality_report(fact.unionByName(fact), places, target, day + dt.timedelta(days=2))
