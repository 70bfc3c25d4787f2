"""Text probabilities by partial matching of byte contexts (PPM).

The model is a trie of byte contexts up to five bytes long with counts of the
bytes that followed, in texts with A-Z in lower case. A byte is predicted from its
longest known context. If it never followed that one, an escape leads to the next
shorter context, where the bytes of the longer one are left out, as they are ruled
out. Each different byte of a context gives half a count to its escape (method D).
Texts begin and end with a byte that UTF-8 never uses.

Counts come from all training texts and all of them are used. The most frequent
grams' probabilities, at most 2**22, are looked up in memory. The others, also
those that no training text has, are worked out from the stored counts: grams that
share the two bytes before their last one need the same part of the trie, so the
trie is built in parts. A smoothed word-frequency
score is given beside the model's as a baseline.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import read, stored, texts
from roadpulse.llm.words import LOWER, long_ids, text_bytes, text_slices, word_hashes

ORDER = 5
COMMON_GRAMS = 1 << 22  # grams looked up in memory at most
SHARED_LEVELS = 2  # levels that all parts of the trie have in common
PART_GRAMS = 200_000
COMMON_WORDS = 1 << 21  # words that make up one part in so many are looked up in memory
FOLDS, HELD_OUT = 5, 1
_EDGE = 0xFF
_END_WORD = np.int64(0)
_WORD, _GRAM = 0, 1
_MERGE_ROWS = 2_000_000


def held_out(doc_id: str = "doc_id") -> Column:
    return F.pmod(F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")), F.lit(FOLDS)) == HELD_OUT


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each text and its end: the byte and the ``ORDER`` bytes
    before it as one integer; and where each text's begin."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    count = len(offsets) - 1
    framed = np.full(len(data) + (ORDER + 1) * count, _EDGE, np.int64)
    framed[np.arange(len(data)) + np.repeat(np.arange(count) * (ORDER + 1) + ORDER, np.diff(offsets))] = data
    grams = framed[:len(framed) - ORDER] << (8 * ORDER)
    for i in range(1, ORDER + 1):
        grams |= framed[i:len(framed) - ORDER + i] << (8 * (ORDER - i))
    scored = np.ones(len(grams) + ORDER, bool)
    scored[((offsets[1:] + np.arange(1, count + 1) * (ORDER + 1))[:, None] - ORDER + np.arange(ORDER)).ravel()] = False
    return grams[scored[:len(grams)]], offsets + np.arange(count + 1)


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[int, list] = {_WORD: [], _GRAM: []}

    def merged(kind: int, at_most: int) -> Iterator[pa.RecordBatch]:
        if sum(len(k) for k, _ in held[kind]) > at_most:
            keys, counts = _sums(*(np.concatenate(x) for x in zip(*held[kind])))
            held[kind] = [(keys, counts)]
            if len(keys) > at_most // 2:
                held[kind] = []
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys), pa.array(counts)], ["kind", "key", "n"])

    for batch in batches:
        for part in text_slices(batch, "text"):
            words = word_hashes(part.column("text"), lower=True).hashes.view(np.int64)
            for kind, keys in ((_WORD, words), (_GRAM, _grams(part.column("text"))[0])):
                held[kind].append(np.unique(keys, return_counts=True))
            held[_WORD].append((np.array([_END_WORD]), np.array([part.num_rows])))
            yield from merged(_WORD, _MERGE_ROWS)
            yield from merged(_GRAM, _MERGE_ROWS)
    yield from merged(_WORD, 0)
    yield from merged(_GRAM, 0)


def corpus_counts(documents: DataFrame) -> DataFrame:
    """(kind, key, n): how often each word and each gram of ``ORDER`` + 1 bytes
    stands in the documents. Every text ends with an end word."""
    return texts(documents).mapInArrow(_count, "kind int, key long, n long") \
        .groupBy("kind", "key").agg(F.sum("n").alias("n"))


class Lookup:
    """Positions of keys in a sorted array, -1 where missing. A direct table
    answers most; what shares a slot is searched."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.bits = max(10, min(23, int(len(keys)).bit_length() + 2))
        self.slot = np.zeros(1 << self.bits, np.int32)
        self.slot[self._hash(keys)] = np.arange(len(keys))

    def _hash(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)

    def __call__(self, wanted: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(wanted), -1)
        at = self.slot[self._hash(wanted)].astype(np.int64)
        other = np.flatnonzero(self.keys[at] != wanted)
        again = np.minimum(np.searchsorted(self.keys, wanted[other]), len(self.keys) - 1)
        at[other] = np.where(self.keys[again] == wanted[other], again, -1)
        return at


class ContextTrie:
    """Levels of (context and byte) counts, from no context to ``ORDER`` bytes."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]):
        self.symbols, self.nodes, self.levels = [], [], []
        for order, (keys, counts) in enumerate(levels):
            contexts, first = np.unique(keys >> 8, return_index=True)
            total = np.add.reduceat(counts, first) if len(keys) else np.zeros(0, np.int64)
            different = np.diff(np.append(first, len(keys)))
            ruled_out, parent = np.zeros(len(contexts), np.int64), np.zeros(len(contexts), np.int64)
            if order and len(keys):  # what the next shorter context loses once this one has escaped
                shorter = self.symbols[-1](keys & ((1 << 8 * order) - 1))
                ruled_out = np.add.reduceat(self.levels[-1]["counts"][shorter], first)
                parent = self.nodes[-1](contexts & ((1 << 8 * (order - 1)) - 1))
            self.symbols.append(Lookup(keys))
            self.nodes.append(Lookup(contexts))
            self.levels.append({"counts": counts, "total": total, "different": different,
                                "ruled_out": ruled_out, "parent": parent, "node": np.repeat(np.arange(len(contexts)), different)})
        top = self.levels[-1]
        self.direct = np.log10((top["counts"] - 0.5) / top["total"][top["node"]]) if len(top["counts"]) else np.zeros(0)

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """Log probability of each gram's last byte after the others."""
        at = self.symbols[-1](grams)
        out = np.zeros(len(grams)) if not len(self.direct) else np.where(at >= 0, self.direct[at], 0.0)
        left = np.flatnonzero(at < 0)
        upper = np.full(len(left), -1)  # the longer context that has escaped
        for order in range(len(self.levels) - 1, -1, -1):
            level = self.levels[order]
            wanted = grams[left] & ((1 << 8 * (order + 1)) - 1)
            symbol, node = self.symbols[order](wanted), self.nodes[order](wanted >> 8)
            known = node >= 0
            total, different = np.zeros(len(left)), np.zeros(len(left))
            total[known], different[known] = level["total"][node[known]], level["different"][node[known]]
            if order + 1 < len(self.levels):
                after = upper >= 0
                total[after] -= self.levels[order + 1]["ruled_out"][upper[after]]
                different[after] -= self.levels[order + 1]["different"][upper[after]]
            found = symbol >= 0
            out[left[found]] += np.log10((level["counts"][symbol[found]] - 0.5) / total[found])
            escaped = ~found & (different > 0)
            out[left[escaped]] += np.log10(different[escaped] / 2 / total[escaped])
            left, upper = left[~found], node[~found]
        seen = len(self.levels[0]["counts"])
        out[left] -= np.log10(256 - seen) if seen < 256 else 0
        return out


def trie_levels(counts: DataFrame, levels: int = ORDER + 1) -> list[tuple[np.ndarray, np.ndarray]]:
    """The first levels of a :class:`ContextTrie` from :func:`corpus_counts`."""
    out = []
    for order in range(levels):
        level = counts.where(F.col("kind") == _GRAM) \
            .groupBy(F.col("key").bitwiseAND(F.lit((1 << 8 * (order + 1)) - 1)).alias("key")).agg(F.sum("n").alias("n")).toArrow()
        out.append(_sums(level["key"].to_numpy(), level["n"].to_numpy()))
    return out


def common_grams(grams: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent grams, sorted, and their log probabilities."""
    size = F.floor(F.log2("n") * 8)
    least, held = None, 0
    for r in sorted(grams.groupBy(size.alias("c")).agg(F.count("*").alias("grams")).collect(), key=lambda r: -r["c"]):
        held += r["grams"]
        if held > COMMON_GRAMS:
            break
        least = r["c"]
    context = F.shiftright("key", 8).alias("context")
    totals = grams.groupBy(context).agg(F.sum("n").alias("total"))
    found = grams.where(size >= F.lit(least)).select("key", "n", context).join(totals, "context") \
        .select("key", F.log10((F.col("n") - 0.5) / F.col("total")).alias("log")).toArrow()
    order = np.argsort(found["key"].to_numpy())
    return found["key"].to_numpy()[order], found["log"].to_numpy()[order]


def _part_logs(shared) -> callable:
    """Log probabilities of wanted grams from the part of the trie they need."""
    def run(trained: pa.Table, wanted: pa.Table) -> pa.Table:
        grams = wanted["key"].to_numpy().astype(np.int64)
        if len(grams):
            keys, counts = (trained[c].to_numpy().astype(np.int64) for c in ("key", "n"))
            own = [_sums(keys & ((1 << 8 * (order + 1)) - 1), counts) for order in range(SHARED_LEVELS, ORDER + 1)]
            logs = ContextTrie(shared.value + own).log10(grams)
        else:
            logs = np.zeros(0)
        return pa.table({"key": pa.array(grams), "log": pa.array(logs, pa.float64())})
    return run


def gram_logs(counts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(key, log) of all ``wanted`` grams, each given once."""
    grams = counts.where(F.col("kind") == _GRAM).select("key", "n")
    parts = grams.count() // PART_GRAMS + 32
    before = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * SHARED_LEVELS) - 1))
    part = F.pmod(F.xxhash64(before), F.lit(parts)).alias("part")
    shared = counts.sparkSession.sparkContext.broadcast(trie_levels(counts, SHARED_LEVELS))
    return grams.select(part, "key", "n").groupBy("part").cogroup(wanted.select(part, "key").groupBy("part")) \
        .applyInArrow(_part_logs(shared), "key long, log double")


def _score(model) -> callable:
    def run(batches):
        known, common = Lookup(model.value["grams"]), Lookup(model.value["words"])
        gram_logs = np.append(model.value["logs"], 0.0)  # position -1: not in memory
        logs = np.append(np.log10(model.value["counts"] + 0.5), 0.0)
        for batch in batches:
            for part in text_slices(batch, "text"):
                grams, begins = _grams(part.column("text"))
                words = word_hashes(part.column("text"), lower=True)
                at = common(words.hashes.view(np.int64))
                sums = lambda values, first: np.diff(np.concatenate([[0], np.cumsum(values)])[first])
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(np.diff(words.first) + 1), pa.array(sums(at >= 0, words.first)),
                    pa.array(sums(logs[at], words.first)), pa.array(sums(gram_logs[known(grams)], begins))],
                    ["doc_id", "n_tokens", "n_common", "common_log", "common_score"])
    return run


def _rare(model) -> callable:
    """Words and grams of each document that are not in memory."""
    def run(batches):
        known, common = Lookup(model.value["grams"]), Lookup(model.value["words"])
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids = long_ids(part.column("doc_id"))
                words = word_hashes(part.column("text"), lower=True)
                grams, begins = _grams(part.column("text"))
                text_of = np.repeat(np.arange(len(ids)), np.diff(begins))
                for kind, keys, texts_, lookup in ((_WORD, words.hashes.view(np.int64), words.text_of, common),
                                                   (_GRAM, grams, text_of, known)):
                    rare = lookup(keys) < 0
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(rare.sum(), kind, np.int32)), pa.array(keys[rare]), pa.array(ids[texts_[rare]])],
                        ["kind", "key", "doc_id"])
    return run


def text_scores(documents: DataFrame, training: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of all
    documents, learnt from ``training``.

    ``base_score`` sums log10((c + 0.5) / (N + 0.5 (V + 1))) over a text's
    words and its end. Null texts are empty. Rows that repeat a ``doc_id`` are
    copies and give one row. Without training texts every byte is as likely.
    """
    spark = documents.sparkSession
    counts = stored(corpus_counts(training), "counts")
    words = counts.where(F.col("kind") == _WORD).select("key", "n")
    tokens, different = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = words.where((F.col("n") >= tokens / COMMON_WORDS) & (F.col("key") != _END_WORD.item())).toArrow()
    order = np.argsort(common["key"].to_numpy())
    grams, logs = common_grams(counts.where(F.col("kind") == _GRAM))
    model = spark.sparkContext.broadcast(
        {"grams": grams, "logs": logs, "words": common["key"].to_numpy()[order], "counts": common["n"].to_numpy()[order]})
    docs = texts(documents)
    scored = docs.mapInArrow(_score(model), "doc_id long, n_tokens long, n_common long, common_log double, common_score double") \
        .groupBy("doc_id").agg(F.count("*").alias("copies"), *(
            F.max(c).alias(c) for c in ("n_tokens", "n_common", "common_log", "common_score")))
    rare = stored(docs.mapInArrow(_rare(model), "kind int, key long, doc_id long"), "rare")
    rare_words = rare.where(F.col("kind") == _WORD).join(words, "key", "left") \
        .groupBy("doc_id").agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_log"))
    rare_grams = rare.where(F.col("kind") == _GRAM)
    rare_grams = rare_grams.join(gram_logs(counts, rare_grams.select("key").distinct()), "key") \
        .groupBy("doc_id").agg(F.sum("log").alias("rare_score"))
    end = words.where(F.col("key") == _END_WORD.item()).first()
    end = end["n"] if end else 0
    none = lambda c: F.coalesce(c, F.lit(0)) / F.col("copies")
    whole = F.log10(F.lit(tokens + 0.5 * (different + 1)))
    return scored.join(rare_words, "doc_id", "left").join(rare_grams, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + none("n_rare") + int(end > 0)).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("common_log") + none("rare_log") + float(np.log10(end + 0.5)) - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("common_score") + none("rare_score")).alias("score"))


def document_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of all documents; a fifth of them is held out."""
    documents = read(spark, root, "documents")
    scores = text_scores(documents, documents.where(~held_out()))
    return scores.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
