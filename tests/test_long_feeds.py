"""Work on the reading feed stays in small tasks, however long the feed is."""

from __future__ import annotations

from roadpulse.operators.readings import distinct_readings
from roadpulse.plans import repair
from roadpulse.sources import tables
from roadpulse.streaming import load


def test_a_longer_feed_is_dealt_over_more_tasks(spark, sf0001):
    readings = tables.traffic_readings(spark, sf0001)
    dealt = load.dealt(readings, 20 * load.READINGS_PER_TASK, "id_lecture")
    assert distinct_readings(dealt).rdd.getNumPartitions() == 21


def test_reconciliation_reads_only_what_it_compares(spark, sf0001):
    plan = repair.feed_warehouse_reconciliation(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "date_heure" in plan and "recu_le" not in plan
