"""Readers for the input tables and the warehouse, with explicit schemas.

Every table lives in a folder as ``<root>/<name>.parquet`` (a file or a
directory of parquet files). Reading with the declared schema skips schema
inference and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roadpulse.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return os.path.join(root.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def road_edges(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "road_edges")


def weather_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_payloads")


def traffic_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "traffic_readings")


def dim_lieu(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dim_lieu")


def fait_embouteillage(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fait_embouteillage")
