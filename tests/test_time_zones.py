"""Results do not depend on the session or process time zone: timestamps are
wall-clock values, including across a daylight-saving gap of the zone."""

from __future__ import annotations

import os
import time

import pytest

from roadpulse.plans import loads, marts, profiles, storage
from roadpulse.streaming import monitors
from tests.helpers import assert_same_rows, run_sql

CASES = [
    (storage.fact_partition_ranges, storage.FACT_PARTITION_RANGES_SQL, True),
    (loads.traffic_fact_load, loads.TRAFFIC_FACT_LOAD_SQL, False),
    (profiles.late_readings_report, profiles.LATE_READINGS_REPORT_SQL, False),
    (marts.mart_hourly, marts.MART_HOURLY_SQL, False),
    (monitors.streaming_segment_hourly, monitors.STREAMING_SEGMENT_HOURLY_SQL, False),
]


@pytest.fixture()
def other_zones(spark):
    old_session = spark.conf.get("spark.sql.session.timeZone")
    old_tz = os.environ.get("TZ")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    os.environ["TZ"] = "Asia/Kathmandu"
    time.tzset()
    yield
    spark.conf.set("spark.sql.session.timeZone", old_session)
    if old_tz is None:
        os.environ.pop("TZ", None)
    else:
        os.environ["TZ"] = old_tz
    time.tzset()


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_result_in_other_zones(spark, sf001, other_zones, query, sql, ordered):
    df = query(spark, sf001)
    cols, rows = run_sql(sf001, sql)
    assert_same_rows(df.collect(), df.columns, cols, rows, ordered=ordered)
