"""Every query runs on the odd copy of the tables (nulls, repeated rows and
keys), and a few edge cases of empty input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from roadpulse.plans import analysis, dashboard, loads, marts, olap, profiles, quality, storage
from roadpulse.plans.olap import rollup_time_frame
from roadpulse.sources import tables

QUERIES = [
    marts.mart_hourly, marts.mart_roads, marts.mart_weather, marts.mart_week_profile, marts.road_summary,
    dashboard.global_kpis, dashboard.monthly_trend, dashboard.map_points, dashboard.weather_impact,
    dashboard.week_profile, dashboard.top_roads, dashboard.road_leaderboard, dashboard.heatmap_pivot,
    dashboard.active_districts, olap.rollup_time, olap.drilldown_geo, olap.slice_rain, olap.dice_rain_weekday,
    olap.cube_day_hour_weather, olap.monthly_rank, olap.monthly_change, loads.road_segments_load,
    loads.place_dimension_load, loads.place_dimension_scd2_merge, loads.weather_hours_load,
    loads.reading_measures, loads.reading_rejects, loads.traffic_fact_load, profiles.network_profile,
    profiles.longest_critical_segments, profiles.weather_profile, profiles.traffic_profile,
    profiles.late_readings_report, profiles.reading_coverage_gaps, profiles.approx_distinct_segments_daily,
    profiles.readings_quality_report, quality.warehouse_quality_report, storage.fact_partition_ranges,
    analysis.approx_speed_percentiles, analysis.travel_time_reliability, analysis.jam_episodes,
    analysis.incremental_hourly_mart_update,
]


@pytest.fixture(scope="module")
def odd(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_runs_on_odd_rows(spark, odd, query):
    df = query(spark, odd)
    df.write.format("noop").mode("overwrite").save()


def test_quarantine_and_facts_are_disjoint_on_odd_rows(spark, odd):
    rejects = loads.reading_rejects(spark, odd)
    measures = loads.reading_measures(spark, odd)
    assert rejects.count() == rejects.select("id_lecture").distinct().count()
    assert measures.count() == measures.select("id_lecture").distinct().count()


def test_rollup_of_no_facts_has_one_total_row(spark, sf0001):
    empty = tables.fait_embouteillage(spark, sf0001).where(F.lit(False))
    rows = rollup_time_frame(empty).collect()
    assert len(rows) == 1
    assert rows[0].niveau == 31 and rows[0].nb_mesures == 0 and rows[0].congestion_moyenne is None


def test_unknown_district_gives_no_profile(spark, sf0001):
    assert dashboard.week_profile_for_district(spark, sf0001, "Nulle Part").count() == 0
    grid = dashboard.heatmap_pivot(spark, sf0001, "Nulle Part").collect()
    assert len(grid) == 7 and all(r.h0 == 1.0 and r.h23 == 1.0 for r in grid)
