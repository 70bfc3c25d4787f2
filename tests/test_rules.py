"""Boundary cases of the rules, on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from roadpulse.functions import roads as R
from roadpulse.functions.calendar import calendar_columns, slot_of_id_temps
from roadpulse.functions.measures import reading_measures, service_level, weather_condition
from roadpulse.functions.numeric import exact_mean_rounded, exact_ratio_rounded, round_half_even


def test_service_level_bounds(spark):
    vals = [(1.1099,), (1.11,), (1.43,), (2.0,), (2.5,), (3.9999,), (4.0,), (None,)]
    df = spark.createDataFrame(vals, "x double")
    got = [r[0] for r in df.select(service_level(F.col("x"))).collect()]
    assert got == ["A", "B", "C", "D", "E", "E", "F", None]


def test_weather_classes(spark):
    vals = [(0.1, 0), (0.2, 0), (2.5, 0), (10.0, 0), (10.1, 0), (0.0, 95), (0.0, 3), (0.0, 45), (None, None)]
    df = spark.createDataFrame(vals, "rain double, code int")
    got = [r[0] for r in df.select(weather_condition(F.col("rain"), F.col("code"))).collect()]
    assert got == ["Ensoleille", "Pluie legere", "Pluie legere", "Pluie forte", "Orage", "Orage", "Nuageux",
                   "Ensoleille", "Ensoleille"]


def test_measures_example(spark):
    df = spark.createDataFrame([(2.5, None, 30, 1.0, 50.0), (20.0, None, 3, 0.05, 20.0)],
                               "i double, s double, vol int, km double, free double")
    m = reading_measures(F.col("i"), F.col("s"), F.col("vol"), F.col("km"), F.col("free"))
    rows = df.select(*[m[c].alias(c) for c in m]).collect()
    a = rows[0]
    assert (a.vitesse_moyenne_kmh, a.densite_vehicules_km, a.temps_reference_min, a.temps_parcours_min,
            a.delai_supplementaire_min, a.longueur_bouchon_km) == (20.0, 30.0, 1.2, 3.0, 1.8, 0.25)
    b = rows[1]
    assert b.vitesse_moyenne_kmh == 2.0 and b.densite_vehicules_km == 30.0


def test_index_from_speed_and_missing_measures(spark):
    df = spark.createDataFrame([(None, 25.0, None, 1.0, 50.0), (0.0, 0.0, 5, 1.0, 50.0)],
                               "i double, s double, vol int, km double, free double")
    m = reading_measures(F.col("i"), F.col("s"), F.col("vol"), F.col("km"), F.col("free"))
    rows = df.select(m["indice_congestion"], m["densite_vehicules_km"], m["niveau_service"]).collect()
    assert rows[0][0] == 2.0 and rows[0][1] is None and rows[0][2] == "D"
    assert rows[1][0] is None and rows[1][2] is None


def test_lanes_names_and_districts(spark):
    # Made-up street names and lane tags for the test.
    rows = [(["3", "2"], ["Ndokoti-Bassa"]), (["2.7"], ["Rue Joss"]), (["4;3"], ["Route Bonabéri"]),
            ([], ["Rue de l'Ambassade"]), (None, None), (["deux"], [])]
    df = spark.createDataFrame(rows, "lanes array<string>, name array<string>")
    name = R.segment_name(F.col("name"))
    out = df.select(R.lane_count(F.col("lanes")).alias("l"), name.alias("n"),
                    R.district_of(name).alias("q"), R.is_critical(name).alias("c")).collect()
    assert [r.l for r in out] == [3, 2, 2, 2, 2, 2]
    assert [r.q for r in out] == ["Bassa", "Bonanjo", "Douala", "Bassa", "Douala", "Douala"]
    assert [r.c for r in out] == [True, False, True, True, False, False]
    assert out[4].n == "Segment sans nom"


def test_calendar_slot_keys(spark):
    keys = [(202401150730,), (202401150732,), (202402300000,), (202301010000,), (202112312355,), (None,)]
    df = spark.createDataFrame(keys, "k long")
    slots = [r[0] for r in df.select(slot_of_id_temps("k")).collect()]
    assert slots == [dt.datetime(2024, 1, 15, 7, 30), None, None, dt.datetime(2023, 1, 1), None, None]
    cal = calendar_columns("t")
    t = spark.createDataFrame([(dt.datetime(2024, 1, 15, 7, 30),), (dt.datetime(2023, 1, 1, 9, 0),),
                               (dt.datetime(2023, 1, 1, 20, 0),)], "t timestamp_ntz")
    r = t.select(*[cal[c].alias(c) for c in cal]).collect()
    assert r[0].id_temps == 202401150730 and r[0].jour_semaine == 0 and r[0].est_heure_pointe
    assert r[1].semaine_annee == 52 and r[1].est_jour_ferie_cm and not r[1].est_heure_pointe
    assert not r[2].est_heure_pointe and r[2].tranche_horaire == "Nuit (20h-6h)"


def test_calendar_size(spark):
    from roadpulse.operators.calendar_dim import calendar_dimension

    assert calendar_dimension(spark).count() == 525888


def test_rounding(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (0.125,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [1.0, 2.68, 0.12]
    from decimal import Decimal

    sums = spark.createDataFrame([(Decimal("2.4690"), 2), (Decimal("-2.4690"), 2), (Decimal("1.0000"), 3)],
                                 "s decimal(18,4), n long")
    got = [r[0] for r in sums.select(exact_mean_rounded(F.col("s"), F.col("n"), 4, 3)).collect()]
    assert got == [1.235, -1.235, 0.333]
    ratio = spark.createDataFrame([(1, 8), (0, 5), (5, 0)], "a long, b long")
    assert [r[0] for r in ratio.select(exact_ratio_rounded(F.col("a") * 100, F.col("b"), 2)).collect()] == \
        [12.5, 0.0, None]
