"""Passages that repeat across documents, by prefix-partitioned suffix subtrees.

Every word position starts a suffix. Two suffixes that agree on their first 50
words hang below one node of the corpus's suffix tree at depth 50 or more, and
such deep nodes are the repeats. Only the part of the tree down to that depth
matters, so a subtree is a sorted run of 50-word prefixes:

1. Suffixes are grouped by the smallest ten-word gram in their first 50 words.
   Neighbouring suffixes mostly share it, so they travel as one row. Grams that
   occur in one document only can't lead to a repeat; their suffixes stay home.
2. A gram in very many documents would make a large group. Its suffixes are
   grouped by a longer prefix instead, all 50 words.
3. Each group's suffixes are sorted by prefix and document. Within a run of
   equal prefixes every suffix but the first document's is a repeat.

Each word covered by a repeat is removed from the later documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import bit_filter, passes, read, stored, texts
from roadpulse.llm.words import joined, long_ids, ragged, sliding_minimum, text_slices, unragged, word_hashes

REPEAT_WORDS = 50
GRAM_WORDS = 10
LARGE_GROUP = 2000  # documents with a gram from which longer prefixes are used


def _suffix_runs(part: pa.RecordBatch):
    """Of one slice: the grams and prefixes of all suffixes of 50 words or more,
    their text and word positions, and where a run of equal grams starts."""
    words = word_hashes(part.column("text"))
    prefixes, whole = words.windows(REPEAT_WORDS)
    at = np.flatnonzero(whole)
    if not len(at):
        return None
    grams = sliding_minimum(words.windows(GRAM_WORDS)[0], REPEAT_WORDS - GRAM_WORDS + 1)[at]
    text = words.text_of[at]
    starts = np.flatnonzero(np.concatenate([[True], (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])]))
    return grams, prefixes[at], text, (at - words.first[text]).astype(np.int32), starts


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            if found := _suffix_runs(part):
                grams, _, text, _, starts = found
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams[starts].view(np.int64)), pa.array(long_ids(part.column("doc_id"))[text[starts]])],
                    ["gram", "doc_id"])


def _suffixes(shared, large) -> callable:
    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                if not (found := _suffix_runs(part)):
                    continue
                grams, prefixes, text, position, starts = found
                known = passes(shared.value, grams[starts])
                split = known & passes(large.value, grams[starts])
                lengths = np.diff(np.append(starts, len(grams)))
                alone = np.repeat(split, lengths)
                group = np.where(alone, joined(grams, prefixes), grams)
                keep = np.repeat(known, lengths)
                first = alone.copy()
                first[starts] = True
                first = np.flatnonzero(first[keep])
                text, position, group, prefixes = text[keep], position[keep], group[keep], prefixes[keep]
                if len(group):
                    yield pa.RecordBatch.from_arrays([
                        pa.array(group[first].view(np.int64)), pa.array(long_ids(part.column("doc_id"))[text[first]]),
                        pa.array(position[first]), ragged(prefixes, np.append(first, len(group)))],
                        ["grp", "doc_id", "position", "prefixes"])
    return run


def _later_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of suffixes whose prefix an earlier document has too. Rows arrive
    sorted by group and document, in batches that may cut a group: what was
    seen of the last group is carried on as one (prefix, document) a node."""
    seen = (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))
    for batch in batches:
        prefixes, offsets = unragged(batch.column("prefixes"), np.uint64)
        lengths = np.diff(offsets)
        row = np.repeat(np.arange(batch.num_rows), lengths)
        group, doc = long_ids(batch.column("grp"))[row], long_ids(batch.column("doc_id"))[row]
        position = long_ids(batch.column("position"))[row] + np.arange(len(row)) - np.repeat(offsets[:-1], lengths)
        carried = len(seen[0])
        g, p, d = (np.concatenate(x) for x in zip(seen, (group, prefixes, doc)))
        order = np.lexsort((p, g))
        node = np.concatenate([[True], (g[order][1:] != g[order][:-1]) | (p[order][1:] != p[order][:-1])])
        first = d[order][np.flatnonzero(node)[np.cumsum(node) - 1]]
        copy = np.zeros(len(g), bool)
        copy[order] = d[order] > first
        last = order[node & (g[order] == g[-1])]
        seen = (g[last], p[last], d[last])
        copy = copy[carried:]
        doc, position = doc[copy], position[copy]
        if not len(doc):
            continue
        begins = np.concatenate([[True], (doc[1:] != doc[:-1]) | (position[1:] != position[:-1] + 1)])
        ends = np.concatenate([begins[1:], [True]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[begins]), pa.array(position[begins]), pa.array(position[ends] + REPEAT_WORDS)],
            ["doc_id", "start", "stop"])


def repeated_passages(documents: DataFrame) -> DataFrame:
    """(doc_id, start, stop): word ranges that lie in 50-word passages which
    also start in a document with a smaller ``doc_id``. Ranges may overlap."""
    spark = documents.sparkSession
    docs = texts(documents)
    grams = stored(docs.mapInArrow(_grams, "gram long, doc_id long").groupBy("gram")
                   .agg(F.min("doc_id").alias("x"), F.max("doc_id").alias("y"), F.count("*").alias("n"))
                   .where("x < y").select("gram", "n"), "grams")
    shared = spark.sparkContext.broadcast(bit_filter(grams, "gram", 27))
    large = spark.sparkContext.broadcast(bit_filter(grams.where(F.col("n") > LARGE_GROUP), "gram", 20))
    return docs.mapInArrow(_suffixes(shared, large), "grp long, doc_id long, position int, prefixes binary") \
        .repartition("grp").sortWithinPartitions("grp", "doc_id") \
        .mapInArrow(_later_copies, "doc_id long, start long, stop long")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts, stops = batch.column("starts"), batch.column("stops")
        n_words, n_removed, kept_text = [], [], []
        for i, text in enumerate(batch.column("text")):
            words = (text.as_py() or "").encode().split()
            n_words.append(len(words))
            if starts[i].is_valid:
                change = np.zeros(len(words) + 1, np.int32)
                np.add.at(change, starts[i].values.to_numpy(), 1)
                np.add.at(change, stops[i].values.to_numpy(), -1)
                kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
                n_removed.append(len(words) - len(kept))
                words = [words[k] for k in kept]
            else:
                n_removed.append(0)
            kept_text.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(kept_text, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_text"])


def without_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text): every document without the
    passages of 50 words or more that an earlier document has.

    ``kept_text`` joins the kept words by single spaces. Null texts have no
    words. Rows that repeat a ``doc_id`` are one document's: they don't count
    as copies of each other, and each is cut alike.
    """
    ranges = repeated_passages(documents).groupBy("doc_id") \
        .agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
    return texts(documents).join(ranges, "doc_id", "left") \
        .mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_text string")


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """Word counts and the digest of what is kept of every document."""
    return without_repeats(read(spark, root, "documents")) \
        .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
