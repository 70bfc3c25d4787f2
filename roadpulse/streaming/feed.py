"""The reading feed as a stream, with the feed's own lateness rule.

The feed arrives in ``recu_le`` order. A reading dated after its own
arrival is ignored. The watermark of a reading is the largest ``date_heure``
among the other readings received strictly earlier; a reading more than the
allowed lateness older than its watermark is late and ignored. Copies of a
kept reading count once.

That watermark is a per-reading value, and readings with equal ``recu_le``
may be split across micro-batches, so the job keeps its own small state in
``foreachBatch`` instead of relying on the micro-batch-level watermark of
Spark's stateful operators. Every output and state table is written per
batch id (``batch=<id>``, overwritten on replay), and each batch reads the
state of the latest earlier batch: a batch re-run after a stop or a lost
executor gives the same result, so a restart neither loses nor repeats rows.

State per batch: the arrival frontier (largest ``recu_le`` seen, the largest
``date_heure`` received strictly before it and at it), the ids of kept
readings that could still be re-sent in time, and the aggregates of windows
the watermark has not passed yet.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions.literals import floor_time, ntz
from roadpulse.sources.schemas import TRAFFIC_READINGS

LATENESS = dt.timedelta(hours=2)


def feed_stream(spark: SparkSession, folder: str, pattern: str = "traffic_readings*.parquet",
                max_files: int | None = None) -> DataFrame:
    """The reading feed of a folder as a stream of parquet files. What the
    pattern matches can be files or folders of part files."""
    reader = spark.readStream.schema(TRAFFIC_READINGS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # Braces make any name a pattern, for which Spark asks for no base folder.
    return reader.parquet(os.path.join(folder, "{" + pattern + "}"))


class VersionedTable:
    """A parquet table written once per batch id under ``<path>/batch=<id>``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(self.path, f"batch={batch_id}"))

    def versions(self) -> list[int]:
        """Batch ids written so far, from the folders' names: a version
        without rows counts as well."""
        sc = self.spark.sparkContext
        p = sc._jvm.org.apache.hadoop.fs.Path(self.path)
        fs = p.getFileSystem(sc._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []
        return sorted(int(n.removeprefix("batch=")) for n in names if n.startswith("batch="))

    def all(self, before: int | None = None) -> DataFrame | None:
        if not self.versions():
            return None
        df = self.spark.read.parquet(self.path)
        return df.where(F.col("batch") < before) if before is not None else df

    def latest(self, before: int | None = None) -> DataFrame | None:
        """Rows of the latest version, or of the latest one that a batch
        before ``before`` wrote."""
        found = [v for v in self.versions() if before is None or v < before]
        return self.spark.read.parquet(os.path.join(self.path, f"batch={found[-1]}")) if found else None


def frontier_state(batch: DataFrame, previous: tuple | None) -> tuple:
    """(R, W_before, W_at) after a batch: largest arrival time, largest slot
    time received strictly before it, largest slot time received at it."""
    per = batch.groupBy("recu_le").agg(F.max("date_heure").alias("mx"))
    rows = per.orderBy(F.desc("recu_le")).limit(1).collect()
    if not rows:
        return previous
    r_new = rows[0]["recu_le"]
    at_new = rows[0]["mx"]
    before = per.where(F.col("recu_le") < r_new).agg(F.max("mx")).first()[0]
    if previous is not None:
        r_old, w_before_old, w_at_old = previous
        olds = [w for w in (w_before_old, w_at_old) if w is not None]
        if r_old == r_new:
            at_new = max([w for w in (at_new, w_at_old) if w is not None])
            before = max([w for w in (before, w_before_old) if w is not None], default=None)
        else:
            before = max([w for w in (before, *olds) if w is not None], default=None)
    return r_new, before, at_new


def strictly_earlier_max(batch: DataFrame) -> DataFrame:
    """(recu_le, avant): for each arrival instant of the batch, the largest
    ``date_heure`` among the batch's readings received strictly earlier.

    A prefix maximum in two levels, so no single task sees every arrival
    instant: instants are grouped by arrival minute; a window over the
    minutes (one row each) carries the maximum of earlier minutes, and a
    window inside each minute carries the maximum of earlier instants.
    """
    per = batch.groupBy("recu_le").agg(F.max("date_heure").alias("mx")) \
        .withColumn("minute_arrivee", floor_time(F.col("recu_le"), 60))
    minutes = per.groupBy("minute_arrivee").agg(F.max("mx").alias("mx_minute"))
    earlier_minutes = Window.orderBy("minute_arrivee").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.withColumn("avant_minute", F.max("mx_minute").over(earlier_minutes)).drop("mx_minute")
    within = Window.partitionBy("minute_arrivee").orderBy("recu_le").rowsBetween(Window.unboundedPreceding, -1)
    per = per.withColumn("avant_dans_minute", F.max("mx").over(within))
    return per.join(minutes, "minute_arrivee").select(
        "recu_le", F.greatest("avant_minute", "avant_dans_minute").alias("avant"))


def with_watermark(batch: DataFrame, previous: tuple | None) -> DataFrame:
    """Each reading of the batch with its watermark (null when nothing was
    received before it): the larger of the batch's own strictly-earlier
    maximum and what earlier batches carried over."""
    out = batch.join(strictly_earlier_max(batch), "recu_le")
    if previous is None:
        return out.withColumnRenamed("avant", "filigrane")
    r_old, w_before_old, w_at_old = previous

    def ts(v):
        return ntz(v) if v is not None else F.lit(None).cast("timestamp_ntz")

    carried = F.when(F.col("recu_le") > ts(r_old), F.greatest(ts(w_before_old), ts(w_at_old))) \
        .otherwise(ts(w_before_old))
    return out.withColumn("filigrane", F.greatest("avant", carried)).drop("avant")


def keep_readings(marked: DataFrame, lateness: dt.timedelta = LATENESS) -> DataFrame:
    """Readings neither dated after their arrival nor late for their watermark."""
    late = F.col("date_heure") < F.col("filigrane") - F.expr(f"INTERVAL {int(lateness.total_seconds())} SECONDS")
    return marked.where((F.col("date_heure") <= F.col("recu_le")) & ~F.coalesce(late, F.lit(False)))


WINDOW_AGGREGATES = ("nb_lectures", "vol_s", "vol_n", "idx_s", "idx_n", "nb_incidents")


class FeedJob:
    """Finds the readings of each micro-batch that count, and hands them to
    :meth:`fold`, which keeps what a job makes of them."""

    def __init__(self, spark: SparkSession, workdir: str, lateness: dt.timedelta = LATENESS):
        self.spark = spark
        self.lateness = lateness
        self.frontier = VersionedTable(spark, os.path.join(workdir, "etat_frontiere"))
        self.seen = VersionedTable(spark, os.path.join(workdir, "etat_vus"))

    def fold(self, kept: DataFrame, floor: dt.datetime | None, batch_id: int) -> None:
        """Add a batch's kept readings to the job's tables. No reading dated
        before ``floor`` can be kept in later batches."""
        raise NotImplementedError

    def _previous_frontier(self, batch_id: int | None = None) -> tuple | None:
        df = self.frontier.latest(batch_id)
        if df is None:
            return None
        row = df.first()
        return (row["r"], row["w_avant"], row["w_a"]) if row else None

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # A reading dated after its own arrival is ignored outright: it takes
        # no part in the watermark either.
        batch = batch.where(F.col("date_heure") <= F.col("recu_le"))
        previous = self._previous_frontier(batch_id)
        marked = with_watermark(batch, previous)
        kept = keep_readings(marked, self.lateness).dropDuplicates(["id_lecture"])
        seen = self.seen.latest(batch_id)
        if seen is not None:
            kept = kept.join(seen.select("id_lecture"), "id_lecture", "left_anti")
        kept = kept.persist()
        frontier = frontier_state(batch.select("recu_le", "date_heure"), previous)
        floor = None
        if frontier and frontier[1] is not None:
            floor = frontier[1] - self.lateness
        # Ids that could still come back in time.
        new_seen = kept.select("id_lecture", "date_heure")
        if seen is not None:
            new_seen = seen.select("id_lecture", "date_heure").unionByName(new_seen)
        if floor is not None:
            new_seen = new_seen.where(F.col("date_heure") >= ntz(floor))
        self.fold(kept, floor, batch_id)
        self.seen.write(new_seen, batch_id)
        r, wb, wa = frontier if frontier else (None, None, None)
        self.frontier.write(
            self.spark.createDataFrame([(r, wb, wa)], "r timestamp_ntz, w_avant timestamp_ntz, w_a timestamp_ntz"),
            batch_id)
        kept.unpersist()


class WindowedFeedJob(FeedJob):
    """Per-(segment, window) aggregates of kept readings, emitted once the
    watermark has passed the window; ``prepare`` maps kept readings to
    (code_segment, date_heure, volume, indice, incident) rows."""

    def __init__(self, spark: SparkSession, workdir: str, window_minutes: int,
                 prepare: Callable[[DataFrame], DataFrame], lateness: dt.timedelta = LATENESS):
        super().__init__(spark, workdir, lateness)
        self.window = window_minutes
        self.prepare = prepare
        self.open = VersionedTable(spark, os.path.join(workdir, "etat_fenetres"))
        self.emitted = VersionedTable(spark, os.path.join(workdir, "sortie"))

    def fold(self, kept: DataFrame, floor: dt.datetime | None, batch_id: int) -> None:
        rows = self.prepare(kept)
        agg = rows.groupBy("code_segment", floor_time(F.col("date_heure"), self.window * 60).alias("debut")) \
            .agg(F.count(F.lit(1)).alias("nb_lectures"),
                 F.sum("volume").alias("vol_s"), F.count("volume").alias("vol_n"),
                 F.sum("indice").alias("idx_s"), F.count("indice").alias("idx_n"),
                 F.count_if(F.coalesce(F.col("incident"), F.lit(False))).alias("nb_incidents"))
        previous_open = self.open.latest(batch_id)
        if previous_open is not None:
            agg = previous_open.unionByName(agg).groupBy("code_segment", "debut").agg(
                *[F.sum(c).alias(c) for c in WINDOW_AGGREGATES])
        end = F.timestamp_add("MINUTE", F.lit(self.window), F.col("debut"))
        closed = end <= ntz(floor) if floor is not None else F.lit(False)
        agg = agg.cache()
        self.emitted.write(agg.where(closed), batch_id)
        self.open.write(agg.where(~closed), batch_id)
        agg.unpersist()

    def result(self) -> DataFrame:
        """All emitted windows plus the windows still open at the end."""
        emitted = self.emitted.all()
        last = self.open.latest()
        parts = []
        if emitted is not None:
            parts.append(emitted.drop("batch"))
        if last is not None:
            parts.append(last)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def run_until_caught_up(stream: DataFrame, job, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable)."""
    q = stream.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    q.awaitTermination()
