"""Time-partitioned fact storage: weekly bucket writes, compaction of aged
buckets, bucket listings and the slot-time backfill.

The fact is stored as parquet partitioned by ``bucket_debut`` (the date of
the bucket's first day), so a read filtered on slot time lists and scans
only the buckets it can hit.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions.literals import ntz
from roadpulse.operators.ordering import positions
from roadpulse.operators.partitions import BUCKET_DAYS, backfilled_ts, bucket_start, partition_ranges
from roadpulse.session import warehouse_dir
from roadpulse.sources import tables
from roadpulse.sources.schemas import FAIT_EMBOUTEILLAGE

PARTITION_COLUMN = "bucket_debut"
STORED_FACT_SCHEMA = T.StructType(FAIT_EMBOUTEILLAGE.fields + [T.StructField(PARTITION_COLUMN, T.DateType())])


def _run_folder(spark: SparkSession, name: str) -> str:
    return os.path.join(warehouse_dir(spark), name, uuid.uuid4().hex)


def write_weekly(fact: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write facts into one directory per 7-day bucket.

    Rows are range-partitioned on (bucket, place, time) before the write:
    each task writes few buckets, a large bucket is split over several tasks
    by the sampled ranges, and files come out clustered by place and time.
    """
    spark = fact.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    b = fact.withColumn(PARTITION_COLUMN, F.to_date(bucket_start(F.col("ts"))))
    b = b.repartitionByRange(n, F.col(PARTITION_COLUMN), F.col("id_lieu"), F.col("ts"))
    b.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(PARTITION_COLUMN).parquet(path)


def read_weekly(spark: SparkSession, path: str, start: dt.datetime | None = None,
                end: dt.datetime | None = None) -> DataFrame:
    """Read a weekly-partitioned fact, optionally only slots in [start, end);
    the slot filter becomes a partition filter on the bucket column."""
    df = spark.read.schema(STORED_FACT_SCHEMA).parquet(path)
    if start is not None:
        first = (start - dt.timedelta(days=BUCKET_DAYS)).date()
        df = df.where((F.col(PARTITION_COLUMN) > F.lit(first)) & (F.col("ts") >= ntz(start)))
    if end is not None:
        df = df.where((F.col(PARTITION_COLUMN) < F.lit(end.date() + dt.timedelta(days=1)))
                      & (F.col("ts") < ntz(end)))
    return df


def fact_weekly_partition_write(spark: SparkSession, root: str) -> DataFrame:
    """Write the fact in weekly buckets and return (id_fait, bucket_debut)
    read back from the written files."""
    path = _run_folder(spark, "fait_hebdo")
    write_weekly(tables.fait_embouteillage(spark, root), path)
    back = read_weekly(spark, path)
    return back.select("id_fait", F.col(PARTITION_COLUMN).cast("timestamp_ntz").alias(PARTITION_COLUMN))


def fact_partition_ranges(spark: SparkSession, root: str) -> DataFrame:
    return partition_ranges(tables.fait_embouteillage(spark, root))


def is_aged(bucket: F.Column, as_of: dt.datetime, days: int = 30) -> F.Column:
    """A bucket is aged when it ends at or before ``as_of`` minus ``days``."""
    return F.timestamp_add("DAY", F.lit(BUCKET_DAYS), bucket.cast("timestamp_ntz")) <= ntz(
        as_of - dt.timedelta(days=days))


def compaction_order() -> list[F.Column]:
    """Order of rows in a compacted bucket: place, time descending, id."""
    return [F.col("id_lieu").asc(), F.col("ts").desc(), F.col("id_fait").asc()]


def compact_aged(spark: SparkSession, path: str, as_of: dt.datetime, target: str) -> DataFrame:
    """Rewrite aged buckets of a weekly-partitioned fact sorted by place,
    then time descending, then id, into ``target``; newer buckets are not
    read or written. Returns the rewritten rows with their position."""
    stored = read_weekly(spark, path)
    aged = stored.where(F.col(PARTITION_COLUMN).isNotNull() & is_aged(F.col(PARTITION_COLUMN), as_of))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rewritten = aged.repartitionByRange(n, F.col(PARTITION_COLUMN), *compaction_order()) \
        .sortWithinPartitions(F.col(PARTITION_COLUMN), *compaction_order())
    rewritten.write.mode("overwrite").option("compression", "zstd").partitionBy(PARTITION_COLUMN).parquet(target)
    back = read_weekly(spark, target)
    return positions(back, [PARTITION_COLUMN], compaction_order())


def replace_buckets(spark: SparkSession, compacted: str, path: str) -> None:
    """Swap compacted buckets into the live table with dynamic partition
    overwrite: only the buckets present in ``compacted`` are replaced. Rows
    are sorted again, as a reader may take staged files in any order."""
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(PARTITION_COLUMN), *compaction_order()]
    df = read_weekly(spark, compacted).repartitionByRange(n, *order).sortWithinPartitions(*order)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd") \
        .partitionBy(PARTITION_COLUMN).parquet(path)


def aged_partition_compaction(spark: SparkSession, root: str,
                              as_of: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Compact the aged buckets of a weekly copy of the fact; one row per
    fact of an aged bucket with its position in the rewritten bucket."""
    live = _run_folder(spark, "fait_hebdo")
    write_weekly(tables.fait_embouteillage(spark, root), live)
    staged = live + "_compacte"
    rows = compact_aged(spark, live, as_of, staged)
    replace_buckets(spark, staged, live)
    out = rows.select("id_fait", F.col(PARTITION_COLUMN).cast("timestamp_ntz").alias(PARTITION_COLUMN), "position")
    return out


def write_backfilled(spark: SparkSession, fact: DataFrame, target: str) -> DataFrame:
    """Write the fact with ``ts`` backfilled to a new location, other columns
    unchanged (the table being read is never overwritten in place)."""
    b = backfilled_ts(fact).drop("ts_avant", "modifie")
    b.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def fact_timestamp_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Write the fact with backfilled slot times; each stored fact's time
    beside the one it had before. Ids may repeat, so facts that agree in id,
    slot and new time are paired one by one."""
    fact = tables.fait_embouteillage(spark, root)
    written = write_backfilled(spark, fact, _run_folder(spark, "fait_ts_corrige"))
    keys = ["id_fait", "id_temps", "ts"]
    copy = F.row_number().over(Window.partitionBy(*keys).orderBy("ts")).alias("copie")
    before = backfilled_ts(fact).select(*keys, "ts_avant", copy).alias("a")
    after = written.select(*keys, copy).alias("b")
    same = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in (*keys, "copie")]
    return after.join(before, same).select(
        "b.id_fait", "ts_avant", "b.ts", (~F.col("b.ts").eqNullSafe(F.col("ts_avant"))).alias("modifie"))


# --- expected-result SQL (DuckDB) ----------------------------------------------

FACT_PARTITION_RANGES_SQL = """
WITH b AS (SELECT time_bucket(INTERVAL 7 DAY, ts, TIMESTAMP '1970-01-01') AS bucket_debut
           FROM fait_embouteillage WHERE ts IS NOT NULL)
SELECT 'bucket_' || strftime(bucket_debut, '%Y%m%d') AS nom, bucket_debut,
       bucket_debut + INTERVAL 7 DAY AS bucket_fin, count(*) AS nb_faits
FROM b GROUP BY bucket_debut ORDER BY bucket_debut
"""

FACT_TIMESTAMP_BACKFILL_SQL = """
WITH k AS (
  SELECT id_fait, ts AS ts_avant,
         CASE WHEN id_temps BETWEEN 202201010000 AND 202612312355 AND id_temps % 5 = 0
              THEN try_strptime(CAST(id_temps AS VARCHAR), '%Y%m%d%H%M') END AS slot
  FROM fait_embouteillage
)
SELECT id_fait, ts_avant, coalesce(slot, ts_avant) AS ts,
       coalesce(slot, ts_avant) IS DISTINCT FROM ts_avant AS modifie
FROM k
"""

FACT_WEEKLY_PARTITION_WRITE_SQL = """
SELECT id_fait, time_bucket(INTERVAL 7 DAY, ts, TIMESTAMP '1970-01-01') AS bucket_debut FROM fait_embouteillage
"""

AGED_PARTITION_COMPACTION_SQL = """
WITH b AS (SELECT id_fait, id_lieu, ts, time_bucket(INTERVAL 7 DAY, ts, TIMESTAMP '1970-01-01') AS bucket_debut
           FROM fait_embouteillage WHERE ts IS NOT NULL)
SELECT id_fait, bucket_debut,
       row_number() OVER (PARTITION BY bucket_debut ORDER BY id_lieu, ts DESC, id_fait) AS position
FROM b WHERE bucket_debut + INTERVAL 7 DAY <= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 30 DAY
"""
