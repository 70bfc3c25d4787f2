"""The quality gate stops every run with new violations, also when it is repeated."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from roadpulse.plans.quality import QualityGateError, run_quality_report
from roadpulse.sources import tables


def test_failed_runs_fail_again(spark, sf0001, scratch_dir):
    places = tables.dim_lieu(spark, sf0001).dropDuplicates(["id_lieu"])
    required = ["id_fait", "id_temps", "id_lieu", "id_vehicule", "id_capteur"]
    source = tables.fait_embouteillage(spark, sf0001).dropna(subset=required).dropDuplicates(["id_fait"]) \
        .dropDuplicates(required[1:]).orderBy("id_fait").limit(20).localCheckpoint()
    target = os.path.join(scratch_dir, "rapports")
    run = lambda fact, hour: run_quality_report(fact, places, target, dt.datetime(2025, 1, 1, hour))
    run(source, 0)
    worse = source.unionByName(source.orderBy("id_fait").limit(1))
    for hour in (1, 1, 2):  # a retry and the next run
        with pytest.raises(QualityGateError):
            run(worse, hour)
    run(source, 3)
