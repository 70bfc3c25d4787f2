"""Mixes of sources: targets, words taken and expectations."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa

from roadpulse.llm import mixing

SCHEMA = "doc_id long, text string, source string, size long, target string, number int"


def _targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        share = left / max(sum(weight[s] for s in order if s not in full), 1)
        more = {s for s in order if s not in full and weight[s] * share > 3 * sizes[s]}
        if not more:
            return {s: 3 * sizes[s] if s in full else weight[s] * share for s in order}
        full |= more


def test_word_counts():
    texts = [None, "", " ", "a", " a\tb\x0bc ", "a\x85b\xa0c d", "b", "", "x\n"]
    assert mixing.word_counts(pa.array(texts)).tolist() == [0, 0, 0, 1, 3, 2, 1, 0, 1]
    assert mixing.word_counts(pa.array([], pa.string())).tolist() == []


def _mixed(spark, path, rows):
    spark.createDataFrame([(i, t, s, 1, "own", 2) for i, t, s in rows], SCHEMA).repartition(3).write.parquet(str(path / "documents.parquet"))
    return mixing.mixed_documents(spark, str(path)).collect()


def test_sources_come_near_their_targets(spark, tmp_path, monkeypatch):
    draw = random.Random(1)
    rows = [(i, "w " * int(draw.lognormvariate(3, 1)), draw.choice(["a", "b", "b", "b", "b", "é", "Z", None])) for i in range(3000)]
    rows += [(3000, None, "a"), (3001, "", None), (3002, "w " * 20, "tiny"), (3003, None, "void"), (3004, "w " * 5000, "b")] + rows[:3]
    source_of = {r[0]: r[2] for r in rows}
    sizes: dict = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    targets = _targets(sizes)
    small, whole = tmp_path / "small", tmp_path / "whole"
    whole_result = _mixed(spark, whole, rows)
    monkeypatch.setattr(mixing.copies, "__defaults__", (40,))  # several levels of blocks
    # In small blocks, what is left open can be a long document.
    for result, spare in ((whole_result, 20), (_mixed(spark, small, rows), 5000)):
        assert sorted(r.doc_id for r in result) == sorted(r[0] for r in rows)
        taken: dict = defaultdict(int)
        for r in result:
            source = source_of[r.doc_id]
            assert r.source_size == sizes[source] and abs(r.target - targets[source]) < 1e-6 * (1 + r.target)
            assert r.taken == r.copies * r["size"] and 0 <= r.copies <= 3
            taken[source] += r.taken
        missed = {s: (taken[s], targets[s]) for s in targets if abs(taken[s] - targets[s]) > 0.02 * targets[s] + spare}
        assert not missed
    again = mixing.mixed_documents(spark, str(small)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, result))


def test_no_documents_and_empty_texts(spark, tmp_path):
    assert _mixed(spark, tmp_path / "none", []) == []
    rows = _mixed(spark, tmp_path / "empty", [(1, None, None), (2, "", "a")])
    assert sorted((r.doc_id, r.taken, r.target) for r in rows) == [(1, 0, 0.0), (2, 0, 0.0)]


def test_rounding_keeps_chances_and_words():
    draw = np.random.default_rng(3)
    sizes = np.append(np.sort(draw.integers(1, 200, 30))[::-1], [0, 0])
    for function, chances in ((mixing.rounded, 0.3), (mixing.paired, draw.random(32))):
        total, often = (sizes * chances).sum(), np.zeros(32)
        for _ in range(4000):
            now = function(sizes, chances, draw.random(33)[:32])
            assert abs((sizes * now).sum() - total) < 1e-6
            assert sum(0 < c < 1 for c in now) <= 1
            often += now
        assert np.abs(often / 4000 - chances).max() < 0.04
