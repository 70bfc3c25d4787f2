"""Road and place attributes as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.functions.literals import literal_map
from roadpulse.rules import DEFAULT_RULES, CityRules


def _map(d: dict) -> Column:
    return literal_map(d)


def first_tag(tags: Column) -> Column:
    """First element of a tag list, null when the list is null or empty."""
    return F.try_element_at(tags, F.lit(1))


def road_type(highway: Column, rules: CityRules = DEFAULT_RULES) -> Column:
    """Warehouse road type from the first ``highway`` tag."""
    return F.coalesce(
        F.try_element_at(_map(rules.road_type_by_tag), first_tag(highway)),
        F.lit(rules.default_road_type),
    )


def lane_count(lanes: Column, rules: CityRules = DEFAULT_RULES) -> Column:
    """First ``lanes`` tag read as a number and truncated; missing or
    unreadable text (``'2;3'``, ``'deux'``, ``''``) gives the default."""
    number = first_tag(lanes).try_cast("double")
    usable = number.isNotNull() & ~F.isnan(number) & (F.abs(number) < 2147483648.0)
    return F.when(usable, number.cast("long").cast("int")).otherwise(F.lit(rules.default_lanes))


def segment_name(name: Column, rules: CityRules = DEFAULT_RULES) -> Column:
    """First name verbatim, or the placeholder when the list is null or empty."""
    return F.coalesce(first_tag(name), F.lit(rules.unnamed_segment))


def lane_capacity(road_type_col: Column, rules: CityRules = DEFAULT_RULES) -> Column:
    return F.coalesce(
        F.try_element_at(_map(rules.lane_capacity), road_type_col),
        F.lit(rules.default_lane_capacity),
    )


def road_capacity(road_type_col: Column, lanes_col: Column, rules: CityRules = DEFAULT_RULES) -> Column:
    """Vehicles per hour: per-lane capacity of the type times the lanes."""
    return (lane_capacity(road_type_col, rules).cast("long") * lanes_col.cast("long")).try_cast("int")


def free_flow_speed(road_type_col: Column, rules: CityRules = DEFAULT_RULES) -> Column:
    """Free-flow speed (km/h) of a road type; unknown types get the default."""
    return F.coalesce(
        F.try_element_at(_map(rules.free_flow_speed), road_type_col),
        F.lit(rules.default_free_flow_speed),
    ).cast("double")


def is_critical(name: Column, rules: CityRules = DEFAULT_RULES) -> Column:
    """Lower-cased name contains a critical keyword (code points, no folding)."""
    low = F.lower(name)
    cond = F.lit(False)
    for word in rules.critical_keywords:
        cond = cond | low.contains(word)
    return F.coalesce(cond, F.lit(False))


def district_of(name: Column, rules: CityRules = DEFAULT_RULES) -> Column:
    """District of the first rule whose word the lower-cased name contains."""
    low = F.lower(name)
    expr = None
    for word, district in rules.district_rules:
        cond = low.contains(word)
        expr = F.when(cond, district) if expr is None else expr.when(cond, district)
    return expr.otherwise(rules.default_district)


def borough_of(district: Column, rules: CityRules = DEFAULT_RULES) -> Column:
    return F.coalesce(
        F.try_element_at(_map(rules.borough_of_district), district),
        F.lit(rules.default_borough),
    )


def segment_code(u: Column, v: Column, key: Column) -> Column:
    """Segment code ``OSM_{u}_{v}_{key}``."""
    return F.concat_ws("_", F.lit("OSM"), u.cast("string"), v.cast("string"), key.cast("string"))


# WGS84 first eccentricity squared.
_E2 = 0.00669438


def line_centroid(geometry: Column) -> tuple[Column, Column]:
    """Length-weighted centroid (lat, lon) of a line of (lon, lat) vertices.

    Each leg weighs its length in a local metric frame (metres per degree of
    longitude and latitude at the leg's latitude on the WGS84 ellipsoid) and
    contributes its midpoint; a zero-length line gives its first vertex.
    """
    legs = F.zip_with(
        F.slice(geometry, 1, F.size(geometry) - 1),
        F.slice(geometry, 2, F.size(geometry) - 1),
        lambda a, b: F.struct(
            _leg_weight(a, b).alias("w"),
            ((a["lon"] + b["lon"]) / 2).alias("x"),
            ((a["lat"] + b["lat"]) / 2).alias("y"),
        ),
    )
    sums = F.aggregate(
        legs,
        F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("x"), F.lit(0.0).alias("y")),
        lambda acc, leg: F.struct(
            (acc["w"] + leg["w"]).alias("w"),
            (acc["x"] + leg["w"] * leg["x"]).alias("x"),
            (acc["y"] + leg["w"] * leg["y"]).alias("y"),
        ),
    )
    first = F.element_at(geometry, 1)
    lat = F.when(sums["w"] > 0, sums["y"] / sums["w"]).otherwise(first["lat"])
    lon = F.when(sums["w"] > 0, sums["x"] / sums["w"]).otherwise(first["lon"])
    return lat, lon


def _leg_weight(a: Column, b: Column) -> Column:
    phi = F.radians((a["lat"] + b["lat"]) / 2)
    s2 = F.pow(F.sin(phi), 2)
    dx = (b["lon"] - a["lon"]) * F.cos(phi) / F.sqrt(1 - _E2 * s2)
    dy = (b["lat"] - a["lat"]) * (1 - _E2) / F.pow(1 - _E2 * s2, 1.5)
    return F.sqrt(dx * dx + dy * dy)
