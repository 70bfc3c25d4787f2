"""Rearranged texts equal plain string slicing and come back exactly."""

from __future__ import annotations

import hashlib
import random

from roadpulse.llm import infilling

SCHEMA = "doc_id long, text string, output string, form int, h1 string"


def _plain(doc_id: int | None, text: str | None) -> tuple:
    text, digest = text or "", hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or h[2] % 100 >= 90 or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(text), "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_equal_slices_and_restore(spark):
    draw = random.Random(6)
    texts = [None, "", "a", "<", "<P", "x<M>", "<P><S><M>", "é", "\U0001f600" * 5, "<" * 50, "P><S", "\x00\n"]
    texts += ["".join(draw.choices("ab é漢\U0001f600<>PSM", k=draw.randint(1, 60))) for _ in range(1500)]
    texts += ["long é " * 400_000, "<S" * 300_000] + texts[-3:]
    rows = [(i, t, "own", 3, "own") for i, t in enumerate(texts)] + [(None, "no id", None, None, None)]
    rows += rows[20:23]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = infilling.with_restored_text(infilling.infilling(docs)).collect()
    assert len(got) == len(rows)
    text_of = {r[0]: r[1] for r in rows}
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == _plain(r.doc_id, text_of[r.doc_id]), r.doc_id
        assert r.text == (text_of[r.doc_id] or "")
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert infilling.infilling_documents(spark, str(tmp_path)).count() == 0
