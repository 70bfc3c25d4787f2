"""Clusters of embeddings equal plain rounds over all vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import pytest

from roadpulse.llm import clustering

SCHEMA = "vec_id long, embedding array<double>, vector string, cluster int"


def _plain(rows: list[tuple[int, list[float]]], count: int, rounds: int) -> dict[int, tuple]:
    kept = {i: np.array([math.floor(1024 * x) for x in v]) for i, v in rows}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:count]]

    def nearest(v):
        return min((int(((v - c) ** 2).sum()), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        own = {i: nearest(v)[1] for i, v in kept.items()}
        for j in range(len(centroids)):
            members = [kept[i] for i in kept if own[i] == j]
            if members:
                centroids[j] = np.array([int(s) // len(members) for s in np.sum(members, axis=0)])
    found = {i: nearest(v) for i, v in kept.items()}
    inertia = {j: sum(d for d, k in found.values() if k == j) for j in range(len(centroids))}
    digest = [hashlib.sha256(",".join(str(int(x)) for x in c).encode()).hexdigest() for c in centroids]
    return {i: (j, d, inertia[j], sum(inertia.values()), digest[j]) for i, (d, j) in found.items()}


def _vectors(n: int) -> list[tuple[int, list[float]]]:
    draw = np.random.default_rng(5)
    middle = draw.normal(size=(12, 64))
    rows = [(i * 7, (middle[i % 12] * 0.2 + draw.normal(size=64) * 0.15).tolist()) for i in range(n)]
    return rows + [(i * 7 + 1, rows[i][1]) for i in range(20)] + [(100_001, [0.0] * 64), (100_003, [0.5] * 64)]


def test_clusters_equal_plain_rounds(spark, tmp_path):
    rows = _vectors(500)
    odd = [(900_001, None), (900_002, []), (900_003, [0.1] * 63), (900_004, [float("nan")] * 64),
           (900_005, [float("-inf")] + [0.0] * 63), (900_006, [None] + [0.0] * 63)]
    spark.createDataFrame([(i, v, "own", 5) for i, v in rows + odd], SCHEMA) \
        .write.parquet(str(tmp_path / "embeddings.parquet"))
    got = {r.vec_id: tuple(r)[1:] for r in clustering.clustered_embeddings(spark, str(tmp_path)).collect()}
    assert got == _plain(rows, 8, 10)


@pytest.mark.parametrize("rows", [[], _vectors(20)[-2:] * 3])
def test_few_and_repeated_vectors(spark, tmp_path, rows):
    spark.createDataFrame([(i, v, None, None) for i, v in rows], SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = clustering.clustered_embeddings(spark, str(tmp_path)).collect()
    assert sorted(r.vec_id for r in got) == sorted(i for i, _ in rows)
    assert all(r.distance == 0 for r in got)


def test_bounds_spare_most_evaluations(spark):
    rows = _vectors(3000)
    vectors = clustering.whole_vectors(spark.createDataFrame([(i, v, None, None) for i, v in rows], SCHEMA)).toArrow()
    start = clustering.first_centroids(spark.createDataFrame(vectors))
    points = np.array([np.frombuffer(v.as_py(), "<i4") for v in vectors["vector"]], np.int64)
    history = start[None]
    cluster, evaluated = np.full(len(points), -1, np.int32), np.zeros(len(points), np.int32)
    distances, again = np.zeros((len(points), 8)), []
    for _ in range(10):
        batch = pa.RecordBatch.from_arrays(
            [vectors["vector"].combine_chunks(), pa.array(cluster), pa.array(evaluated),
             clustering.ragged(distances, np.arange(len(points) + 1) * 8)], ["vector", "cluster", "evaluated", "distances"])
        cluster, evaluated, distances, failed = clustering.nearest(batch, history)
        squares = clustering.squared_distances(points, history[-1])
        assert (cluster == squares.argmin(axis=1)).all()
        again.append(failed.mean())
        means = [points[cluster == j].sum(axis=0) // max((cluster == j).sum(), 1) for j in range(8)]
        history = np.concatenate([history, np.array(means)[None]])
    assert again[0] == 1 and np.mean(again[5:]) < 0.5
