"""Reading corpus tables, storing intermediate tables in the shared folder,
and filters of a fixed size."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.session import checkpoint_dir
from roadpulse.sources.tables import table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table of a folder (a Parquet file or a folder of them)."""
    return spark.read.parquet(table_path(root, name))


def texts(documents: DataFrame) -> DataFrame:
    """The two columns that the text operators use. Other columns, whatever
    their names, are ignored; rows without a ``doc_id`` can't be named in a
    result and are left out."""
    return documents.select(F.col("doc_id").cast("long"), "text").where(F.col("doc_id").isNotNull())


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path in the shared folder named by ``spark.checkpoint.dir``."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str = "table") -> DataFrame:
    """Write a table to the shared folder and read it back: later steps start
    from the files, so a lost executor never repeats earlier steps."""
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of the table has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def bit_filter(keys: DataFrame, key: str, bits: int = 26) -> np.ndarray:
    """A filter of 2**bits bits with the bit of every key set.

    Its size doesn't depend on the number of keys, so it can be sent to every
    task. It never misses a key; others pass with the share of bits set.
    """
    slot = F.col(key).bitwiseAND(F.lit((1 << bits) - 1))
    rows = keys.select(F.shiftright(slot, 6).cast("int").alias("word"),
                       F.expr(f"shiftleft(1L, cast({key} & 63 as int))").alias("bit")) \
        .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(1 << (bits - 6), np.uint64)
    out[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return out


def passes(filter_bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which 64-bit keys have their bit set in a :func:`bit_filter`."""
    keys = keys.view(np.uint64)
    slot = keys & np.uint64(len(filter_bits) * 64 - 1)
    return (filter_bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def utf8_size(text: str) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


BLOCK_ROWS = 50_000


def sum_before(df: DataFrame, groups: list[str], value: str | int, name: str, order: list[str], rows: int) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its
    group; with the value 1, gapless positions from 0.

    Rows are ordered by a hash block of the first order column, then by
    ``order``. Only the blocks' sums meet, so no task holds a whole group.
    ``rows``: about how many rows there are. ``df`` is read twice: store it
    first if it is costly.
    """
    amount = F.col(value) if isinstance(value, str) else F.lit(value)
    blocks = rows // BLOCK_ROWS + 1
    df = df.withColumn("_block", F.pmod(F.xxhash64(order[0]), F.lit(blocks)).cast("int"))
    before = Window.partitionBy(*groups, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(*groups, "_block").agg(F.sum(amount).alias("_sum"))
    earlier = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum")
    return df.withColumn("_own", F.coalesce(F.sum(amount).over(before), F.lit(0))) \
        .join(sums, [*groups, "_block"]) \
        .withColumn(name, (F.col("_before") + F.col("_own")).cast("long")).drop("_block", "_own", "_before")
