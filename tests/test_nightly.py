"""The nightly run end to end, twice on the same inputs."""

from __future__ import annotations

import os

from roadpulse.plans.nightly import run_nightly


def test_second_night_adds_nothing(spark, sf0001, scratch_dir):
    wh = os.path.join(scratch_dir, "entrepot")
    first = dict(run_nightly(spark, sf0001, wh).collect())
    second = dict(run_nightly(spark, sf0001, wh).collect())
    assert first["lieux_ajoutes"] > 0 and second["lieux_ajoutes"] == 0
    assert first["faits_ajoutes"] > 0 and second["faits_ajoutes"] == 0
    assert second["faits_stockes"] == first["faits_stockes"]
    assert first["lectures_gardees"] + first["lectures_rejetees"] == first["lectures_total"]
    for name in ("vm_trafic_horaire", "vm_axes_critiques", "vm_impact_meteo", "vm_profil_semaine",
                 "agg_axes_critiques"):
        assert first[f"mart:{name}"] == second[f"mart:{name}"] > 0
    assert first["modele:fait_trafic_enrichi"] == second["modele:fait_trafic_enrichi"] > 0
    assert first["controles_en_echec"] == second["controles_en_echec"]
    kpis = spark.read.json(os.path.join(wh, "tableau_de_bord", "global_kpis")).collect()
    assert [r.total_mesures for r in kpis] == [second["faits_stockes"]]
