"""Stored road names matched to the roads of the export, so that one road's
figures are not split over spellings."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.names import folded, one_edit_apart, one_letter_less
from roadpulse.plans.loads import road_segments_load
from roadpulse.session import warehouse_dir
from roadpulse.sources import tables


def matched_names(stored: DataFrame, exported: DataFrame) -> DataFrame:
    """(axe_principal, nom_exporte, nb_ecarts) of each distinct stored name.

    ``exported`` has one ``nom_segment`` a segment. Names whose folded forms are
    equal match first. The others meet only names with which they share a form
    with one letter less, never all names. Of several, the name of most segments
    wins, then the smallest.
    """
    forms = exported.groupBy("nom_segment").count().select(
        folded(F.col("nom_segment")).alias("form"), F.struct((-F.col("count")).alias("rank"), F.col("nom_segment").alias("name")).alias("best")) \
        .groupBy("form").agg(F.min("best").alias("best"))
    names = stored.select("axe_principal").distinct().withColumn("form", folded(F.col("axe_principal")))
    wanted = names.select("form").distinct().join(forms, "form", "left_anti")
    near = wanted.select(F.col("form").alias("wanted"), F.explode(one_letter_less(F.col("form"))).alias("key")).join(
        forms.select("form", "best", F.explode(one_letter_less(F.col("form"))).alias("key")), "key") \
        .where(one_edit_apart(F.col("wanted"), F.col("form"))).groupBy("wanted").agg(F.min("best").alias("best"))
    found = forms.select("form", "best", F.lit(0).alias("nb_ecarts")) \
        .unionAll(near.select("wanted", "best", F.lit(1)))
    return names.join(found, "form", "left").select("axe_principal", F.col("best.name").alias("nom_exporte"), "nb_ecarts")


def unmatched_names(matches: DataFrame) -> DataFrame:
    """The stored names that no exported road has."""
    return matches.where("nom_exporte is null").select("axe_principal")


def segment_name_matching(spark: SparkSession, root: str) -> DataFrame:
    """Match all stored road names and store the matches, and the names without
    one, for the road marts."""
    folder = os.path.join(warehouse_dir(spark), "noms_de_routes", uuid.uuid4().hex)
    matched_names(tables.dim_lieu(spark, root), road_segments_load(spark, root)).write.parquet(os.path.join(folder, "correspondances"))
    matches = spark.read.parquet(os.path.join(folder, "correspondances"))
    unmatched_names(matches).write.parquet(os.path.join(folder, "sans_correspondance"))
    return matches
