"""Mix sources to target weights by repeating or dropping whole documents.

A source whose target is 1.4 times its size takes every document once and gives
each a chance of 0.4 for a second copy. The chances are rounded by pivotal
sampling: two units exchange words, in a random direction, until one of them has
a chance of 0 or 1. Each chance keeps its expectation and the words taken stay
the same, so only the very last open chance of a source decides by how much the
source misses its target.

Documents are rounded in blocks, where a unit is a document or all shorter ones
together: long documents are settled first, and a short one is left open. These
documents, one a block, meet in pairs, in blocks again, until one block a source
is left. Draws depend on the documents' ids and sizes only, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm.tables import read, stored
from roadpulse.llm.words import SPACE, text_bytes, text_slices

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
BLOCK = 5_000


def word_counts(texts: pa.Array) -> np.ndarray:
    """Words of each text; null texts have none."""
    data, first = text_bytes(texts)
    begins = ~SPACE[data]
    begins[1:] &= SPACE[data[:-1]]
    own = first[:-1][np.diff(first) > 0]
    begins[own] = ~SPACE[data[own]]
    total = np.concatenate([[0], np.cumsum(begins)])
    return np.diff(total[first])


def document_sizes(documents: DataFrame) -> DataFrame:
    """(doc_id, source, size): each document's number of words."""
    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("source"), pa.array(word_counts(part.column("text")))],
                    ["doc_id", "source", "size"])
    return documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text") \
        .mapInArrow(run, "doc_id long, source string, size long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """(source, number, documents, source_size, target) of every source.

    The sources, in code point order with null last, share the corpus's words by
    ``weights``, repeated as needed. None gets more than ``most`` times its own
    size; the excess goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("documents"), F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row a source
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    sources = stored(sources.withColumn("number", number).withColumn("weight", weight), "sources")
    limit = F.col("source_size") * most
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, None
    while True:
        over = F.col("weight") * F.lit(share) >= limit
        now = sources.agg(F.count_if(over), F.coalesce(F.sum(F.when(over, limit)), F.lit(0)),
                          F.sum(F.when(~over, F.col("weight")))).first()
        if now[0] == full or not now[2]:
            break
        full, share = now[0], (words - now[1]) / now[2]
    target = F.least(F.col("weight") * F.lit(share), limit).cast("double")
    return sources.select("source", "number", "documents", "source_size", target.alias("target"))


_CLOSE = 1e-9


def _whole(chance: float) -> bool:
    return chance < _CLOSE or chance > 1 - _CLOSE


def rounded(sizes: np.ndarray, chance: float, draws: np.ndarray) -> np.ndarray:
    """Round one chance that all documents share to 0 or 1 for each, for
    ``sizes`` in descending order.

    Each document meets all later ones as one unit: words move between them until
    its own chance is 0 or 1, or that of all later ones is. At most one chance
    stays open. Documents of size 0 have nothing to exchange and are drawn.
    """
    out = (draws[:len(sizes)] < chance).astype(float)
    last = np.count_nonzero(sizes)
    later = sizes[:last].sum() - np.cumsum(sizes[:last])
    for i, (size, rest, draw) in enumerate(zip(sizes[:last].tolist(), later.tolist(), draws.tolist())):
        own = chance
        if rest and not _whole(chance):
            gain, loss = min((1 - chance) * size, chance * rest), min(chance * size, (1 - chance) * rest)
            moved = gain if draw * (gain + loss) < loss else -loss
            own, chance = own + moved / size, chance - moved / rest
        out[i] = round(own) if _whole(own) else own
    return out


def paired(sizes: np.ndarray, chances: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Round chances of their own to 0 or 1: the open document exchanges words
    with the next one until one of them is settled. At most one stays open."""
    out, open_ = chances.copy(), None
    for i, draw in enumerate(draws[:len(out)]):
        if _whole(out[i]) or not sizes[i]:
            out[i] = draw < out[i]
        elif open_ is None:
            open_ = i
        else:
            pair = np.array([open_, i])
            (p, q), (a, b) = out[pair], sizes[pair]
            gain, loss = min((1 - p) * a, q * b), min(p * a, (1 - q) * b)
            moved = gain if draw * (gain + loss) < loss else -loss
            out[pair] = p + moved / a, q - moved / b
            left = [k for k in pair.tolist() if not _whole(out[k])]
            settled = [k for k in pair.tolist() if k not in left]
            out[settled] = np.round(out[settled])
            open_ = left[0] if left else None
    return out


_ROUNDED = "doc_id long, number long, size long, copies long, chance double, block long, blocks long"


def _round_block(level: int) -> Callable[[pa.Table], pa.Table]:
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("size", "descending"), ("doc_id", "ascending"), ("chance", "ascending")])
        seed = [level, rows["number"][0].as_py(), rows["block"][0].as_py()]
        draws = np.random.default_rng(seed).random(len(rows) + 1)
        sizes, chances = rows["size"].to_numpy(), rows["chance"].to_numpy()
        chances = paired(sizes, chances, draws) if level else rounded(sizes, chances[0], draws)
        still = (chances > 0) & (chances < 1)
        if rows["blocks"][0].as_py() == 1:
            chances[still], still = draws[-1] < chances[still], np.zeros(len(rows), bool)
        copies = pc.add(rows["copies"], pa.array(np.where(still, 0, chances).astype(np.int64)))
        rows = rows.set_column(rows.schema.get_field_index("copies"), "copies", copies)
        return rows.set_column(rows.schema.get_field_index("chance"), "chance", pa.array(chances, mask=~still))
    return run


def _in_block(key: Column, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(key), blocks)


def copies(sizes: DataFrame, targets: DataFrame, block: int = BLOCK) -> DataFrame:
    """(doc_id, number, size, copies): how often the mix takes each document of
    :func:`document_sizes`; ``number`` names its source."""
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    own = targets.select(F.col("source").alias("_source"), "number", wanted.alias("wanted"),
                         F.floor((F.col("documents") - 1) / block + 1).alias("blocks"))
    rows = sizes.join(own, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", F.col("number").cast("long"), "size", F.floor("wanted").alias("copies"),
        (F.col("wanted") - F.floor("wanted")).alias("chance"), _in_block(F.col("doc_id"), F.col("blocks")).alias("block"), "blocks")
    most = targets.agg(F.max("documents")).first()[0] or 0
    done, level = None, 0
    while True:
        rows = stored(rows.groupBy("number", "block").applyInArrow(_round_block(level), _ROUNDED), "rounded")
        settled = rows.where(F.col("chance").isNull()).select("doc_id", "number", "size", "copies")
        done = settled if done is None else done.unionAll(settled)
        most = (most - 1) // block + 1
        if most <= 1:
            return done
        blocks = F.floor((F.col("blocks") - 1) / block + 1)
        rows = rows.where(F.col("chance").isNotNull()).withColumn("block", _in_block(F.col("block"), blocks)) \
            .withColumn("blocks", blocks)
        level += 1


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size
    and target. Documents without words count as of size 0; repeated rows each
    count; no documents give no rows."""
    sizes = stored(document_sizes(read(spark, root, "documents")), "sizes")
    targets = stored(source_targets(sizes), "targets")
    return copies(sizes, targets).join(targets.select("number", "source_size", "target"), "number").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
