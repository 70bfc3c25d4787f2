"""Documents that hold passages of benchmark items, also edited ones.

1. Seeds are rare four-word grams of the items. The corpus is counted first: of
   each two neighbouring grams of an item that stand in it, the rarer one is a
   seed. Every part of an item keeps seeds, so any copy with five words in a row
   unchanged is found, and a common phrase is a seed only where nothing rarer is
   next to it. An item of fewer than four words is a seed as a whole.
2. Seeds found in a document cut out the passages around them, and join them to
   the items they come from.
3. Smith-Waterman alignment of words scores each pair. Changed, added and left
   out words cost a little; the score is the share of the item that is found.
   Pairs with too few words in common to reach the least score, as those that
   share a common phrase only, are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm.tables import bit_filter, free_name, passes, read, stored, texts
from roadpulse.llm.words import Words, long_ids, ragged, text_slices, unragged, word_hashes

SEED_WORDS = 4
LEAKED = 0.5  # share of an item from which a document holds it
MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = word_hashes(batch.column("text"), lower=True)
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id"), ragged(words.hashes, words.first)], ["item_id", "item"])


def _item_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(gram, item_id, place, width) of the grams of each item."""
    for batch in batches:
        words = word_hashes(batch.column("text"), lower=True)
        sizes = np.diff(words.first)[words.text_of]
        for width in range(1, SEED_WORDS + 1):
            grams, whole = words.windows(width)
            at = np.flatnonzero(whole & ((sizes[:len(grams)] == width) | (width == SEED_WORDS)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[at].view(np.int64)), batch.column("item_id").take(pa.array(words.text_of[at])), pa.array(at),
                 pa.array(np.full(len(at), width, np.int32))], ["gram", "item_id", "place", "width"])


def _found(words: Words, wanted: np.ndarray, widths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Where grams that pass the filter start, in order, and their hashes."""
    places, hashes = [], []
    for width in widths:
        grams, whole = words.windows(width)
        places.append(np.flatnonzero(whole)[passes(wanted, grams[whole])])
        hashes.append(grams[places[-1]])
    order = np.argsort(np.concatenate(places), kind="stable")
    return np.concatenate(places)[order], np.concatenate(hashes)[order]


def _counted(wanted, widths: list[int]) -> callable:
    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                grams, counts = np.unique(_found(word_hashes(part.column("text"), lower=True), wanted.value, widths)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], ["gram", "times"])
    return run


def rare_seeds(documents: DataFrame, items: DataFrame) -> tuple[DataFrame, list[int]]:
    """(gram, item_id) of the items' seeds, and how many words grams have."""
    spark = documents.sparkSession
    grams = stored(items.mapInArrow(_item_grams, "gram long, item_id long, place long, width int"), "grams")
    widths = sorted(r.width for r in grams.select("width").distinct().collect()) or [SEED_WORDS]
    wanted = spark.sparkContext.broadcast(bit_filter(grams, "gram"))
    times = documents.mapInArrow(_counted(wanted, widths), "gram long, times long").groupBy("gram").agg(F.sum("times").alias("times"))
    by_place = Window.partitionBy("item_id").orderBy("place")
    rank = F.struct("times", "gram")
    rarer = lambda other: other.isNull() | (rank <= other)
    seeds = grams.join(times, "gram").withColumn("before", F.lag(rank).over(by_place)).withColumn("after", F.lead(rank).over(by_place)) \
        .where(rarer(F.col("before")) | rarer(F.col("after"))).select("gram", "item_id").distinct()
    return stored(seeds, "seeds"), widths


def _passages(seeds, margin: int, widths: list[int]) -> callable:
    """Runs of words around seeds: a run ends where no seed follows for twice
    the margin."""
    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = word_hashes(part.column("text"), lower=True)
                at, grams = _found(words, seeds.value, widths)
                if not len(at):
                    continue
                text = words.text_of[at]
                begins = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (np.diff(at) > 2 * margin)]))
                ends = np.append(begins[1:], len(at)) - 1
                low = np.maximum(at[begins] - margin, words.first[text[begins]])
                high = np.minimum(at[ends] + SEED_WORDS + margin, words.first[text[begins] + 1])
                yield pa.RecordBatch.from_arrays([
                    pa.array(long_ids(part.column("doc_id"))[text[begins]]), pa.array(low - words.first[text[begins]]),
                    pa.array([words.hashes[a:b].tobytes() for a, b in zip(low, high)], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.append(begins, len(at)), pa.int32()), pa.array(grams.view(np.int64)))],
                    ["doc_id", "start", "passage", "grams"])
    return run


def alignment(item: np.ndarray, passage: np.ndarray) -> float:
    """Best Smith-Waterman score of two word sequences, by the item's length."""
    best, row = 0.0, np.zeros(len(passage) + 1)
    slope = GAP * np.arange(len(passage) + 1)
    for word in item:
        step = np.maximum(row + GAP, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(step - slope) + slope  # gaps in the item, all at once
        best = max(best, row.max())
    return best / (MATCH * max(1, len(item)))


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (x, xs), (y, ys) = (unragged(batch.column(c), np.uint64) for c in ("item", "passage"))
        scores = []
        for i in range(batch.num_rows):
            item, passage = x[xs[i]:xs[i + 1]], y[ys[i]:ys[i + 1]]
            most = MATCH * np.isin(item, passage).sum()  # no alignment scores more
            scores.append(alignment(item, passage) if most >= LEAKED * MATCH * len(item) else 0.0)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("item_id"), batch.column("start"), pa.array(scores, pa.float64())],
            ["doc_id", "item_id", "start", "score"])


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, score, start) of each document and item that it holds
    at least half of; ``start`` is a word near the passage's beginning.

    Null texts are empty. Items without an ``item_id`` or without words are left
    out. Repeated rows count once.
    """
    spark = documents.sparkSession
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long"), "text").distinct()
    words = items.mapInArrow(_item_words, "item_id long, item binary")
    docs = texts(documents)
    seeds, widths = rare_seeds(docs, items)
    margin = (words.agg(F.max(F.octet_length("item"))).first()[0] or 0) // 8
    passages = stored(docs.mapInArrow(
        _passages(spark.sparkContext.broadcast(bit_filter(seeds, "gram")), margin, widths),
        "doc_id long, start long, passage binary, grams array<long>"), "passages")
    pairs = passages.select("doc_id", "start", F.explode(F.array_distinct("grams")).alias("gram")).join(seeds, "gram") \
        .select("doc_id", "start", "item_id").distinct()
    return pairs.join(passages.drop("grams"), ["doc_id", "start"]).join(words, "item_id") \
        .select("doc_id", "item_id", "start", "item", "passage") \
        .mapInArrow(_align, "doc_id long, item_id long, start long, score double").where(F.col("score") >= LEAKED) \
        .groupBy("doc_id", "item_id").agg(F.max(F.struct("score", "start")).alias("best")) \
        .select("doc_id", "item_id", "best.score", "best.start")


def leaking_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents of a folder of tables."""
    return benchmark_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold no benchmark item, with all columns. Rows are judged
    by their text, known by its 64-bit hash, so ids may repeat or be missing."""
    digest = F.xxhash64("text")
    leaks = benchmark_leaks(documents.select(digest.alias("doc_id"), "text"), benchmark).select("doc_id").distinct()
    name = free_name(documents, "digest")
    return documents.withColumn(name, digest).join(leaks.withColumnRenamed("doc_id", name), name, "left_anti") \
        .select(documents.columns)
