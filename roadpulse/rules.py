"""Business rules and constants of the warehouse, in one place.

Everything a city would change lives in :class:`CityRules`; the defaults are
the rules of the city the warehouse was designed for. Functions elsewhere take
a ``rules`` argument defaulting to :data:`DEFAULT_RULES`.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Road class of the first `highway` tag -> warehouse road type. Any other tag
# (including link roads such as primary_link) falls to the default type.
ROAD_TYPE_BY_TAG = {
    "motorway": "Voie rapide",
    "trunk": "Voie rapide",
    "primary": "Avenue principale",
    "secondary": "Avenue principale",
    "tertiary": "Rue secondaire",
    "residential": "Rue secondaire",
    "unclassified": "Rue secondaire",
    "service": "Piste",
}
DEFAULT_ROAD_TYPE = "Rue secondaire"

# Vehicles per hour and per lane, by road type.
LANE_CAPACITY = {
    "Voie rapide": 2000,
    "Avenue principale": 1500,
    "Rue secondaire": 800,
    "Piste": 400,
}
DEFAULT_LANE_CAPACITY = 800

# Free-flow speed in km/h by road type; an unknown type gets the default.
FREE_FLOW_SPEED = {
    "Voie rapide": 70,
    "Avenue principale": 50,
    "Rue secondaire": 30,
    "Piste": 20,
}
DEFAULT_FREE_FLOW_SPEED = 40

DEFAULT_LANES = 2
UNNAMED_SEGMENT = "Segment sans nom"

# Words that make a segment a critical axis when its lower-cased name
# contains one of them (matched as code points, no accent folding).
CRITICAL_KEYWORDS = (
    "liberté", "liberte", "ndokoti", "bonabéri", "bonaberi", "akwa", "bassa",
    "deido", "new bell", "newbell", "bonapriso", "bonanjo", "mboppi", "wouri",
)

# District rules, first match wins: (word in the lower-cased name, district).
DISTRICT_RULES = (
    ("akwa", "Akwa"),
    ("bonanjo", "Bonanjo"),
    ("bonapriso", "Bonapriso"),
    ("bassa", "Bassa"),
    ("ndokoti", "Ndokoti"),
    ("deido", "Deido"),
    ("bonaberi", "Bonaberi"),
    ("new bell", "New Bell"),
    ("newbell", "New Bell"),
    ("mboppi", "Mboppi"),
    ("wouri", "Centre"),
    ("joss", "Bonanjo"),
)
DEFAULT_DISTRICT = "Douala"

# Borough of each district; any other district is in the default borough.
BOROUGH_OF_DISTRICT = {
    "Akwa": "Douala 1er",
    "Bonanjo": "Douala 1er",
    "Bonapriso": "Douala 1er",
    "Centre": "Douala 1er",
    "Deido": "Douala 2e",
    "New Bell": "Douala 2e",
    "Ndokoti": "Douala 3e",
    "Bassa": "Douala 3e",
    "Mboppi": "Douala 3e",
    "Bonaberi": "Douala 4e",
}
DEFAULT_BOROUGH = "Douala 5e"
CITY = "Douala"
REGION = "Littoral"
COUNTRY = "Cameroun"

# Level-of-service upper bounds on the congestion index (exclusive), A to E;
# anything at or above the last bound is F. The words label the same bands.
LOS_BOUNDS = ((1.11, "A"), (1.43, "B"), (2.0, "C"), (2.5, "D"), (4.0, "E"))
LOS_WORST = "F"
LOS_LETTERS = ("A", "B", "C", "D", "E", "F")
CONGESTION_WORDS = {
    "A": "Fluide", "B": "Bon", "C": "Chargé", "D": "Instable", "E": "Saturé", "F": "Bloqué",
}
SATURATED_LETTERS = ("E", "F")
SATURATION_INDEX = 2.5

# Weather classes from hourly rain (mm) and WMO code, first match wins;
# with the traffic impact coefficient of each class.
STORM_RAIN_MM = 10.0
STORM_MIN_CODE = 95
HEAVY_RAIN_MM = 2.5
LIGHT_RAIN_MM = 0.1
CLOUDY_CODES = (1, 2, 3)
WEATHER_COEFFICIENT = {
    "Orage": 2.0,
    "Pluie forte": 1.6,
    "Pluie legere": 1.2,
    "Nuageux": 1.0,
    "Ensoleille": 1.0,
}
# Condition assumed for a reading whose hour has no weather row.
MISSING_WEATHER_CONDITION = "Nuageux"
MISSING_RAIN_MM, MISSING_TEMPERATURE_C = 0.0, 26.0

# Calendar names; weekday 0 is Monday.
MONTH_NAMES = (
    "Janvier", "Fevrier", "Mars", "Avril", "Mai", "Juin", "Juillet", "Aout",
    "Septembre", "Octobre", "Novembre", "Decembre",
)
DAY_NAMES = ("Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi", "Dimanche")

# Fixed public holidays, as MM-dd.
HOLIDAYS = {
    "01-01": "Jour de l'An",
    "02-11": "Fete de la Jeunesse",
    "05-01": "Fete du Travail",
    "05-20": "Fete Nationale",
    "08-15": "Assomption",
    "10-01": "Fete de l'Unification",
    "12-25": "Noel",
}

# Day bands: [start hour, end hour) -> label; other hours are night.
DAY_BANDS = (
    (6, 9, "Pointe matin (6h-9h)"),
    (9, 17, "Journee (9h-17h)"),
    (17, 20, "Pointe soir (17h-20h)"),
)
NIGHT_BAND = "Nuit (20h-6h)"
PEAK_BAND_LABELS = ("Pointe matin (6h-9h)", "Pointe soir (17h-20h)")

# Seasons by month.
SEASONS = (
    ((11, 12, 1, 2, 3), "Grande saison seche (Nov-Mar)"),
    ((7, 8, 9, 10), "Grande saison pluies (Jul-Oct)"),
    ((4, 5, 6), "Petite saison seche (Avr-Jun)"),
)

# Seeded event members: (id, type, sub-type, traffic impact, coefficient).
EVENT_SEEDS = (
    (1, "NORMAL", "Aucun", "NEUTRE", 1.0),
    (2, "METEO", "Ensoleillé", "NEUTRE", 1.0),
    (3, "METEO", "Nuageux", "NEUTRE", 1.0),
    (4, "METEO", "Pluie légère", "DEGRADATION_FAIBLE", 1.2),
    (5, "METEO", "Pluie forte", "DEGRADATION_MODEREE", 1.6),
    (6, "METEO", "Orage", "DEGRADATION_SEVERE", 2.0),
    (7, "METEO", "Inondation", "BLOQUANT", 3.0),
    (8, "SPORT", "Match Lions", "DEGRADATION_SEVERE", 1.8),
    (9, "SPORT", "Match local", "DEGRADATION_MODEREE", 1.4),
    (10, "MARCHE", "Marché Mboppi", "DEGRADATION_MODEREE", 1.5),
    (11, "MARCHE", "Marché central", "DEGRADATION_MODEREE", 1.4),
    (12, "TRAVAUX", "Voirie", "DEGRADATION_MODEREE", 1.5),
    (13, "ACCIDENT", "Accident", "DEGRADATION_SEVERE", 1.9),
    (14, "FETE", "Fête nationale", "DEGRADATION_SEVERE", 1.7),
    (15, "MANIFESTATION", "Cortège", "BLOQUANT", 2.5),
)
WEATHER_EVENT_IDS = (2, 3, 4, 5, 6, 7)
RAIN_EVENT_IDS = (4, 5, 6)
DRY_EVENT_IDS = (2, 3)
# Event id of each weather class written by the fact load (unaccented keys).
EVENT_ID_OF_CONDITION = {
    "Ensoleille": 2,
    "Nuageux": 3,
    "Pluie legere": 4,
    "Pluie forte": 5,
    "Orage": 6,
}

# Seeded vehicle classes: (id, code, passenger-car equivalent).
VEHICLE_SEEDS = (
    (1, "BENDSKIN", 0.5),
    (2, "MOTO_PERSO", 0.5),
    (3, "TAXI_VILLE", 1.0),
    (4, "CLANDO", 1.0),
    (5, "VOITURE", 1.0),
    (6, "MINIBUS", 2.0),
    (7, "BUS_URBAIN", 2.5),
    (8, "CAMION_LEGER", 2.0),
    (9, "CAMION_LOURD", 3.5),
    (10, "INCONNU", 1.0),
)

# Seeded sensors: (id, code, reliability %, minutes between readings).
SENSOR_SEEDS = (
    (1, "OSM_API", 90, 5),
    (2, "METEO_API", 95, 60),
    (3, "SIM_PYTHON", 85, 5),
    (4, "INCONNU", 50, 5),
)
UNKNOWN_VEHICLE_ID = 10
SIMULATION_SENSOR_ID = 3


@dataclass(frozen=True)
class CityRules:
    """Rules of one city; pass a modified copy to reuse the warehouse elsewhere."""

    road_type_by_tag: dict = field(default_factory=lambda: dict(ROAD_TYPE_BY_TAG))
    default_road_type: str = DEFAULT_ROAD_TYPE
    lane_capacity: dict = field(default_factory=lambda: dict(LANE_CAPACITY))
    default_lane_capacity: int = DEFAULT_LANE_CAPACITY
    free_flow_speed: dict = field(default_factory=lambda: dict(FREE_FLOW_SPEED))
    default_free_flow_speed: int = DEFAULT_FREE_FLOW_SPEED
    default_lanes: int = DEFAULT_LANES
    unnamed_segment: str = UNNAMED_SEGMENT
    critical_keywords: tuple = CRITICAL_KEYWORDS
    district_rules: tuple = DISTRICT_RULES
    default_district: str = DEFAULT_DISTRICT
    borough_of_district: dict = field(default_factory=lambda: dict(BOROUGH_OF_DISTRICT))
    default_borough: str = DEFAULT_BOROUGH
    city: str = CITY
    region: str = REGION
    country: str = COUNTRY
    # First and last 5-minute slot of the calendar dimension.
    calendar_start: dt.datetime = dt.datetime(2022, 1, 1, 0, 0)
    calendar_end: dt.datetime = dt.datetime(2026, 12, 31, 23, 55)
    slot_minutes: int = 5


DEFAULT_RULES = CityRules()
