"""Positions of rows in a total order, computed without gathering a group
into one task.

``row_number`` over a window partitioned by a group sorts the whole group in
one task, which fails when a group (a week of facts, a busy place) is large.
Here the rows are range-partitioned on (group, order), numbered inside each
physical partition, and shifted by the row counts of the partitions before
them; only one small count per (partition, group) is exchanged.

Range bounds come from a sample that Spark draws anew each time it runs the
step, so the partitioned rows are stored once, and both numbers and counts are
taken from that copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.session import checkpoint_dir


def positions(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], name: str = "position",
              partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based place of each row within its group in the
    given order. The order must be total (end it with a unique key)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols]
    ranged = df.repartitionByRange(n, *keys, *order).withColumn("__pid", F.spark_partition_id())
    checkpoint_dir(spark)
    ranged = ranged.checkpoint()
    local = ranged.withColumn(
        "__rn", F.row_number().over(Window.partitionBy("__pid", *group_cols).orderBy(*order)))
    counts = local.groupBy("__pid", *group_cols).agg(F.count(F.lit(1)).alias("__c"))
    before = Window.partitionBy(*group_cols).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__c").over(before), F.lit(0))).drop("__c")
    # One row per (partition, group): small, so adaptive execution broadcasts it.
    joined = local.join(offsets, ["__pid", *group_cols])
    return joined.withColumn(name, (F.col("__off") + F.col("__rn")).cast("long")).drop("__pid", "__rn", "__off")
