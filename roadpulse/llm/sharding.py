"""Moving a corpus to new shards of near equal bytes with the fewest moves.

Shard sizes and new capacities define a flow from old to new shards. A byte
that stays costs nothing and a byte that moves costs one, so the cheapest flow
keeps as much in each shard as its capacity allows and sends each surplus to
shards with room. Documents carry the flow out in three layers, large ones
first: what a layer misses by, as documents can't be cut, the next smaller ones
make up for. Then each shard is written whole, with the documents that stay and
those that arrive, so the new files hold every document once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import bit_filter, read, shared_path, stored, sum_before, utf8_size

OLD_SHARDS, NEW_SHARDS = 32, 40
ROW_BYTES = 16  # what a document takes besides its text
LAYERS = (0.5, 0.9, 1.0)  # share of all bytes up to each layer, largest documents first


def cheapest_flow(sizes: dict[int, int], capacities: dict[int, int]) -> list[tuple[int, int, int]]:
    """(from, to, bytes) of a flow that moves the fewest bytes. Capacities
    hold all sizes in sum; what rounding leaves over goes to the last shard."""
    flow, surplus = [], []
    room = dict(capacities)
    for shard, size in sorted(sizes.items()):
        stays = min(size, room.get(shard, 0))
        if stays:
            flow.append((shard, shard, stays))
            room[shard] -= stays
        if size > stays:
            surplus.append((shard, size - stays))
    open_ = [(shard, left) for shard, left in sorted(room.items()) if left]
    for shard, size in surplus:
        while size:
            to, left = open_[0] if open_ else (max(capacities), size)
            sent = min(size, left)
            flow.append((shard, to, sent))
            size -= sent
            if open_:
                open_[0] = (to, left - sent)
                if left == sent:
                    open_.pop(0)
    return flow


def _layer(df: DataFrame) -> Column:
    """The layer of a document by its size, from the bytes held by documents
    of each size class (sixteen classes to a doubling, so a bounded number)."""
    classes = df.groupBy(F.floor(F.log2("size") * 16).alias("c")).agg(F.sum("size").alias("b")).collect()
    total, seen, last = sum(r["b"] for r in classes), 0, {}
    for r in sorted(classes, key=lambda r: -r["c"]):
        layer = next(i for i, share in enumerate(LAYERS) if seen < share * total)
        last[layer], seen = r["c"], seen + r["b"]
    out = F.lit(len(LAYERS) - 1)
    for layer in sorted(last, reverse=True):
        out = F.when(F.floor(F.log2("size") * 16) >= last[layer], layer).otherwise(out)
    return out.cast("int")


def resharded(documents: DataFrame, shards: int = NEW_SHARDS) -> DataFrame:
    """Add ``shard`` to rows (doc_id, size, old_shard): shards 0 to
    ``shards`` - 1 of near equal bytes, with the fewest bytes moved.

    Sizes are at least 1. Repeated rows are placed one by one. An empty table
    gives an empty result.
    """
    rows = documents.count()
    placed = stored(sum_before(documents.withColumn("layer", _layer(documents)), ["old_shard", "layer"], "size", "from",
                               ["doc_id"], rows), "layers")
    sizes = {(r["layer"], r["old_shard"]): r["b"]
             for r in placed.groupBy("layer", "old_shard").agg(F.sum("size").alias("b")).collect()}
    total, filled, out = sum(sizes.values()), dict.fromkeys(range(shards), 0), None
    spark = documents.sparkSession
    for layer, share in enumerate(LAYERS):
        own = {s: b for (l, s), b in sizes.items() if l == layer}
        so_far = sum(b for (l, _), b in sizes.items() if l <= layer)
        goal = {s: so_far * (s + 1) // shards - so_far * s // shards for s in filled}
        room = {s: max(0, goal[s] - filled[s]) for s in filled}
        over = sum(room.values()) - sum(own.values())
        if over > 0:  # shards that are too full already leave others less than planned
            room = {s: r - math.floor(r * over / sum(room.values())) for s, r in room.items()}
        legs, at = [], {}
        for old, new, size in cheapest_flow(own, room):
            legs.append((old, at.get(old, 0), at.get(old, 0) + size, new))
            at[old] = at.get(old, 0) + size
        legs = spark.createDataFrame(legs, "old_shard int, low long, high long, shard int")
        middle = F.col("from") + F.floor(F.col("size") / 2)
        part = placed.where(F.col("layer") == layer).join(F.broadcast(legs), "old_shard") \
            .where((middle >= F.col("low")) & (middle < F.col("high"))).drop("low", "high")
        for r in part.groupBy("shard").agg(F.sum("size").alias("b")).collect():
            filled[r["shard"]] += r["b"]
        out = part if out is None else out.unionByName(part)
    return out.drop("layer", "from")


def write_shards(documents: DataFrame, layout: DataFrame, path: str) -> DataFrame:
    """Write all documents (doc_id, text_key, text) below ``path``, in a folder
    ``shard=N`` for each ``shard`` of ``layout``, and return them as written.

    Rows that agree in ``doc_id`` and ``text_key`` are copies: each row of the
    layout gets one.
    """
    layout = layout.select("doc_id", "text_key", "shard")
    documents.dropDuplicates(["doc_id", "text_key"]).join(layout, ["doc_id", "text_key"]).select("doc_id", "text", "shard") \
        .repartition("shard", F.pmod(F.xxhash64("doc_id"), F.lit(8))) \
        .write.option("compression", "zstd").partitionBy("shard").parquet(path)
    return documents.sparkSession.read.schema("doc_id long, text string, shard int").parquet(path)


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Move all documents from 32 shards by hash of ``doc_id`` to 40 shards of
    near equal bytes. The rows describe the documents as the new files hold them."""
    documents = read(spark, root, "documents").where("doc_id is not null") \
        .select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    size = (utf8_size("text") + ROW_BYTES).alias("size")
    listed = stored(documents.select(
        "doc_id", "text_key", size, F.pmod(F.xxhash64("doc_id"), F.lit(OLD_SHARDS)).cast("int").alias("old_shard")), "documents")
    written = write_shards(documents, stored(resharded(listed), "layout"), shared_path(spark, "shards"))
    placed = stored(written.select(
        "doc_id", size, F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"), "shard"), "placed")
    return sum_before(placed, ["shard"], 1, "slot", ["doc_id"], listed.count()).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
