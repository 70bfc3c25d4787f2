"""Pieces of DuckDB SQL shared by the expected-result SQL of the queries.

The expected-result SQL states each query's expected result independently of the
Spark code (it joins a full generated calendar instead of deriving calendar
attributes from slot keys, and rounds with integer arithmetic written out),
so that the tests compare two separate formulations.
"""

from __future__ import annotations

from roadpulse.rules import (
    BOROUGH_OF_DISTRICT,
    CRITICAL_KEYWORDS,
    DAY_NAMES,
    DEFAULT_BOROUGH,
    DEFAULT_DISTRICT,
    DISTRICT_RULES,
    HOLIDAYS,
    MONTH_NAMES,
)

_months = ", ".join(f"'{m}'" for m in MONTH_NAMES)
_days = ", ".join(f"'{d}'" for d in DAY_NAMES)
_holidays = ", ".join(f"'{k}'" for k in HOLIDAYS)

# Every 5-minute slot of 2022-2026 with its calendar attributes.
CALENDAR_CTE = f"""cal AS (
  SELECT CAST(strftime(t, '%Y%m%d%H%M') AS BIGINT) AS id_temps, t AS date_heure,
         CAST(t AS DATE) AS date_complete, year(t) AS annee, month(t) AS mois, day(t) AS jour_mois,
         hour(t) AS heure, minute(t) AS minute, isodow(t) - 1 AS jour_semaine,
         [{_months}][month(t)] AS nom_mois, [{_days}][isodow(t)] AS nom_jour,
         isodow(t) >= 6 AS est_weekend,
         strftime(t, '%m-%d') IN ({_holidays}) AS est_jour_ferie_cm,
         CASE WHEN hour(t) >= 6 AND hour(t) < 9 THEN 'Pointe matin (6h-9h)'
              WHEN hour(t) >= 9 AND hour(t) < 17 THEN 'Journee (9h-17h)'
              WHEN hour(t) >= 17 AND hour(t) < 20 THEN 'Pointe soir (17h-20h)'
              ELSE 'Nuit (20h-6h)' END AS tranche_horaire,
         hour(t) IN (6, 7, 8, 17, 18, 19) AS est_heure_pointe,
         CASE WHEN month(t) IN (11, 12, 1, 2, 3) THEN 'Grande saison seche (Nov-Mar)'
              WHEN month(t) IN (7, 8, 9, 10) THEN 'Grande saison pluies (Jul-Oct)'
              ELSE 'Petite saison seche (Avr-Jun)' END AS saison_cameroun
  FROM generate_series(TIMESTAMP '2022-01-01 00:00:00', TIMESTAMP '2026-12-31 23:55:00',
                       INTERVAL 5 MINUTE) AS g(t)
)"""

# Seeded weather events 2-7 as (id, condition, impact, coefficient).
EVENTS_CTE = """ev AS (
  SELECT * FROM (VALUES
    (1, 'Aucun', 'NEUTRE', 1.00), (2, 'Ensoleillé', 'NEUTRE', 1.00), (3, 'Nuageux', 'NEUTRE', 1.00),
    (4, 'Pluie légère', 'DEGRADATION_FAIBLE', 1.20), (5, 'Pluie forte', 'DEGRADATION_MODEREE', 1.60),
    (6, 'Orage', 'DEGRADATION_SEVERE', 2.00), (7, 'Inondation', 'BLOQUANT', 3.00),
    (8, 'Match Lions', 'DEGRADATION_SEVERE', 1.80), (9, 'Match local', 'DEGRADATION_MODEREE', 1.40),
    (10, 'Marché Mboppi', 'DEGRADATION_MODEREE', 1.50), (11, 'Marché central', 'DEGRADATION_MODEREE', 1.40),
    (12, 'Voirie', 'DEGRADATION_MODEREE', 1.50), (13, 'Accident', 'DEGRADATION_SEVERE', 1.90),
    (14, 'Fête nationale', 'DEGRADATION_SEVERE', 1.70), (15, 'Cortège', 'BLOQUANT', 2.50)
  ) AS e(id_evenement, condition_meteo, impact_trafic, coefficient_impact)
)"""


def mean_round(col: str, scale: int, places: int) -> str:
    """Exact mean of a decimal column rounded half away from zero."""
    s = f"CAST(sum({col}) * {10 ** scale} AS HUGEINT)"
    n = f"CAST(count({col}) AS HUGEINT) * {10 ** scale}"
    q = f"((2 * abs({s}) * {10 ** places} + {n}) // (2 * {n}))"
    return f"CAST(sign({s}) * {q} AS DOUBLE) / {10 ** places}"


def pct_round(part: str, whole: str, places: int) -> str:
    """``100 * part / whole`` rounded half away from zero (integer inputs)."""
    return (f"CAST((2 * CAST({part} AS HUGEINT) * 100 * {10 ** places} + {whole}) // (2 * CAST({whole} AS HUGEINT))"
            f" AS DOUBLE) / {10 ** places}")


def mean_double(col: str) -> str:
    return f"CAST(sum({col}) AS DOUBLE) / count({col})"


def _kw_test(col: str, words) -> str:
    return " OR ".join(f"contains(lower({col}), '{w}')" for w in words)


# One row per distinct exported edge with the segment attributes.
SEGMENTS_CTE = f"""seg AS (
  SELECT 'OSM_' || CAST(u AS VARCHAR) || '_' || CAST(v AS VARCHAR) || '_' || CAST(key AS VARCHAR) AS code_segment,
         coalesce(name[1], 'Segment sans nom') AS nom_segment,
         CASE highway[1] WHEN 'motorway' THEN 'Voie rapide' WHEN 'trunk' THEN 'Voie rapide'
              WHEN 'primary' THEN 'Avenue principale' WHEN 'secondary' THEN 'Avenue principale'
              WHEN 'service' THEN 'Piste' ELSE 'Rue secondaire' END AS type_route,
         length / 1000 AS longueur_km,
         coalesce(TRY_CAST(trunc(TRY_CAST(lanes[1] AS DOUBLE)) AS INTEGER), 2) AS nombre_voies,
         u, v, key
  FROM (SELECT DISTINCT ON (u, v, key) * FROM road_edges)
)"""


def critical_sql(col: str) -> str:
    return f"coalesce({_kw_test(col, CRITICAL_KEYWORDS)}, FALSE)"


# The place dimension after inserting the codes it lacks, then the current
# place of each code (active row with the highest id).
CURRENT_PLACES_CTE = """known AS (SELECT DISTINCT code_segment FROM dim_lieu),
base AS (SELECT coalesce(max(id_lieu), 0) AS m FROM dim_lieu),
added AS (
  SELECT (SELECT m FROM base) + row_number() OVER (ORDER BY s.code_segment) AS id_lieu, s.code_segment,
         s.type_route, CAST(round(s.longueur_km, 3) AS DECIMAL(8,3)) AS longueur_km, TRUE AS est_actif
  FROM seg s WHERE s.code_segment NOT IN (SELECT code_segment FROM known)
),
allp AS (
  SELECT id_lieu, code_segment, type_route, longueur_km, est_actif FROM dim_lieu
  UNION ALL SELECT * FROM added
),
cur AS (
  SELECT code_segment, arg_max(id_lieu, id_lieu) AS id_lieu, arg_max(type_route, id_lieu) AS type_route,
         arg_max(longueur_km, id_lieu) AS longueur_km
  FROM allp WHERE est_actif GROUP BY code_segment
)"""


def district_sql(col: str) -> str:
    """The district rules as an ordered CASE over the lower-cased name."""
    whens = " ".join(f"WHEN contains(lower({col}), '{w}') THEN '{d}'" for w, d in DISTRICT_RULES)
    return f"CASE {whens} ELSE '{DEFAULT_DISTRICT}' END"


def borough_sql(col: str) -> str:
    whens = " ".join(f"WHEN {col} = '{d}' THEN '{b}'" for d, b in BOROUGH_OF_DISTRICT.items())
    return f"CASE {whens} ELSE '{DEFAULT_BOROUGH}' END"
