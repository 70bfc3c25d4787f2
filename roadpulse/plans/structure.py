"""Roads that the shape of the network makes important."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.roads import segment_code
from roadpulse.operators.graph import walk_shares
from roadpulse.operators.segments import distinct_edges
from roadpulse.plans.loads import road_segments_load
from roadpulse.sources import tables

FOLLOW = 0.85  # share of a walker's moves that follow a road rather than jump
OFTEN = 2.0  # times the mean from which a segment counts as important


def structural_critical_roads(spark: SparkSession, root: str) -> DataFrame:
    """How often endless random drives pass each segment, and which often passed
    ones the list of critical names misses (``est_oublie``)."""
    edges = distinct_edges(tables.road_edges(spark, root)).select(
        F.col("u").alias("src"), F.col("v").alias("dst"), segment_code(F.col("u"), F.col("v"), F.col("key")).alias("code_segment"))
    leaving = edges.groupBy("src").count()
    on_node = walk_shares(edges, FOLLOW).join(leaving, F.col("node") == F.col("src")) \
        .select("src", (F.col("share") * FOLLOW / F.col("count")).alias("passages"))
    often = OFTEN * (on_node.join(leaving, "src").agg(F.sum(F.col("passages") * F.col("count")) / F.sum("count")).first()[0] or 0.0)
    return road_segments_load(spark, root).select("code_segment", "nom_segment", "est_axe_critique") \
        .join(edges.join(on_node, "src").select("code_segment", "passages"), "code_segment") \
        .withColumn("est_oublie", (F.col("passages") > F.lit(often)) & ~F.col("est_axe_critique"))
