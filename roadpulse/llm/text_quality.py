"""Text quality scores learnt from preference pairs (Bradley-Terry).

Each pair of a good and a bad document says that the good one is preferred. A
linear score of text features is fitted so that the logistic function of the
score difference gives the chance of each preference. A score quantile, the
share of bad documents among the labelled ones, then splits good from bad.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import read
from roadpulse.llm.words import text_bytes, text_slices, word_hashes

SAMPLE_ROWS = 20_000  # labelled documents that the model is fitted on, at most
PAIRS = 100_000  # preference pairs drawn from them
ACCEPTED = 0.3  # score from which a document is accepted
FOLDS, HELD_OUT = 5, 0

_CLASSES = ("upper", "lower", "digit", "space", "line", "stop", "mark", "other")
_CLASS_OF = np.full(256, 6, np.uint8)
_CLASS_OF[65:91], _CLASS_OF[97:123], _CLASS_OF[48:58], _CLASS_OF[128:] = 0, 1, 2, 7
_CLASS_OF[[9, 11, 12, 13, 32]], _CLASS_OF[10], _CLASS_OF[[33, 44, 46, 58, 59, 63]] = 3, 4, 5
FEATURES = len(_CLASSES) + 10


def held_out(doc_id: str = "doc_id") -> Column:
    return F.pmod(F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")), F.lit(FOLDS)) == HELD_OUT


def features(texts: pa.Array) -> np.ndarray:
    """One row of features a text: shares of character classes, how often
    words, neighbouring words and line starts repeat, and lengths. Texts
    without words have zeros."""
    data, offsets = text_bytes(texts)
    kind = _CLASS_OF[data]
    size = np.maximum(np.diff(offsets), 1)
    rows = np.zeros((len(texts), FEATURES))
    for c in range(len(_CLASSES)):
        total = np.concatenate([[0], np.cumsum(kind == c)])
        rows[:, c] = (total[offsets[1:]] - total[offsets[:-1]]) / size
    words = word_hashes(texts, lower=True)
    at = len(_CLASSES)
    for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
        own = words.hashes[a:b]
        n = len(own)
        if not n:
            continue
        counts = np.sort(np.unique(own, return_counts=True)[1])[::-1]
        pairs = own[:-1] * np.uint64(3) + own[1:]
        rows[i, at:] = (
            1, math.log(n), math.log(size[i] / n), len(counts) / n / n ** -0.15, counts[0] / n, counts[:5].sum() / n,
            (own[1:] == own[:-1]).mean() if n > 1 else 0, (own[2:] == own[:-2]).mean() if n > 2 else 0,
            1 - len(np.unique(pairs)) / len(pairs) if n > 1 else 0, (counts == 1).sum() / n)
    return rows


@dataclass
class Preferences:
    """score = logistic(features · weights + shift), with features centred and
    scaled; ``shift`` puts the chosen score quantile at :data:`ACCEPTED`."""

    weights: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    shift: float

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return _expanded((rows - self.centre) / self.scale) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(rows) + self.shift, -30, 30)))


def _expanded(rows: np.ndarray) -> np.ndarray:
    rows = np.clip(rows, -6, 6)
    return np.concatenate([rows, rows ** 2 / 3], axis=1)


def fit_preferences(rows: np.ndarray, good: np.ndarray, penalty: float = 1e-3) -> Preferences:
    """Fit on drawn pairs of a good and a bad row by Newton's method. Without
    both kinds of label nothing is preferred, and all texts are accepted."""
    centre = rows.mean(axis=0) if len(rows) else np.zeros(FEATURES)
    scale = rows.std(axis=0) + 1e-6 if len(rows) else np.ones(FEATURES)
    model = Preferences(np.zeros(2 * FEATURES), centre, scale, 0.0)
    if good.all() or not good.any():
        return model
    draw = np.random.default_rng(7)
    x = _expanded((rows - centre) / scale)
    apart = x[draw.choice(np.flatnonzero(good), PAIRS)] - x[draw.choice(np.flatnonzero(~good), PAIRS)]
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(apart @ model.weights, -30, 30)))
        slope = apart.T @ (1 - chance) / PAIRS - penalty * model.weights
        curve = (apart * (chance * (1 - chance))[:, None]).T @ apart / PAIRS + penalty * np.eye(len(slope))
        step = np.linalg.solve(curve, slope)
        model.weights = model.weights + step
        if np.abs(step).max() < 1e-6:
            break
    cut = np.quantile(model.raw(rows), (~good).mean())
    model.shift = math.log(ACCEPTED / (1 - ACCEPTED)) - cut
    return model


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            rows = features(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("quality"), pa.array(list(rows), pa.list_(pa.float64()))], ["quality", "features"])


def learn_quality(documents: DataFrame, labels: DataFrame) -> Preferences:
    """Fit on labelled documents outside the held-out fold. If there are more
    than ``SAMPLE_ROWS``, those with the smallest hash of ``doc_id`` are used."""
    sample = labels.where(F.col("quality").isin(0, 1) & ~held_out()).select(F.col("doc_id").cast("long"), "quality") \
        .distinct().orderBy(F.xxhash64("doc_id"), "quality").limit(SAMPLE_ROWS)
    found = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", F.col("quality").cast("int")) \
        .mapInArrow(_described, "quality int, features array<double>").toArrow()
    rows = found["features"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    order = np.lexsort(rows.T)  # tasks finish in any order; the draw of pairs should not depend on it
    return fit_preferences(rows[order], found["quality"].to_numpy()[order] == 1)


def quality_scores(documents: DataFrame, model: Preferences) -> DataFrame:
    """Add ``score``, from 0 to 1, to all rows. Null texts score as empty ones."""
    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(model.score(features(part.column("text"))))], ["doc_id", "score"])
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents, learnt from the labelled ones."""
    documents = read(spark, root, "documents")
    model = learn_quality(documents, read(spark, root, "labels"))
    return quality_scores(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def accepted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score :data:`ACCEPTED` or more, with all columns. Each
    row is judged by its text alone, whatever its id. Only texts go to Python."""
    model = learn_quality(documents, labels)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = text_slices(pa.RecordBatch.from_arrays([batch], ["text"]), "text")
            yield pa.array(np.concatenate([model.score(features(p.column("text"))) for p in parts] or [np.zeros(0)]))
    return documents.where(score("text") >= ACCEPTED)
