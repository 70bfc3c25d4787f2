"""The cleaning steps judge each row by its text, whatever its id."""

from __future__ import annotations

import os
import random

import pytest

from roadpulse.llm import credentials, decontamination, near_duplicates, packing, text_quality

SCHEMA = "doc_id long, text string, source string, spans string, digest int, row int"


def _text(seed: int, n: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(1, 7))) for _ in range(n))


def _frame(spark, rows):
    return spark.createDataFrame([(i, t, s, "own", 4, 5) for i, t, s in rows], SCHEMA)


def test_copies_in_rows_that_share_an_id(spark):
    x, y, z = _text(1), _text(2), _text(3)
    docs = _frame(spark, [(3, x, "a"), (5, x, "a"), (5, y, "a"), (5, y, "a"), (None, z, "a"), (None, z, "b"), (None, None, "a"), (7, "", "a")])
    left = near_duplicates.first_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.text or "") for r in left.collect()) == sorted([x, y, z, "", ""])


def test_leaks_in_rows_that_share_an_id(spark):
    item, clean = _text(4, 30), _text(5)
    docs = _frame(spark, [(1, clean, "a"), (1, clean + " " + item, "a"), (None, item, "a"), (None, clean, "a"), (2, None, "a")])
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    left = decontamination.without_leaks(docs, bench)
    assert left.columns == docs.columns and sorted((r.text or "") for r in left.collect()) == sorted([clean, clean, ""])


def test_credentials_in_rows_that_share_an_id(spark):
    # Made-up credentials.
    docs = _frame(spark, [(1, "plain words only here", "a"), (1, "password: zyxwvut98765", "a"), (None, "secret=qwertyu12345 x", "b"),
                          (4, None, "a")])
    masked = credentials.without_live_credentials(docs)
    assert masked.columns == docs.columns
    assert sorted((r.text or "") for r in masked.collect()) == ["", "[credential]", "[credential] x", "plain words only here"]


def test_quality_keeps_all_columns(spark):
    good, bad = [_text(i, 80) for i in range(60)], [_text(i, 4) + " " + "spam spam " * 40 for i in range(30)]
    docs = _frame(spark, [(i, t, "a") for i, t in enumerate(good + bad)])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(90)], "doc_id long, quality int")
    left = text_quality.accepted_documents(docs, labels)
    kept = {r.doc_id for r in left.collect()}
    assert left.columns == docs.columns and len(kept & set(range(60))) >= 57 and len(kept - set(range(60))) <= 1
    assert text_quality.accepted_documents(docs.where("false"), labels).count() == 0


def test_ids_equal_the_tokenizers_own():
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), packing.TOKENIZER_FILE)
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR names no tokenizer folder")
    from tokenizers import Tokenizer

    draw = random.Random(1)
    texts = ["", "a  <|endoftext|> b", "<|endoftext|><|endoftext|>x", "foo.\nBar,,  baz's'S o'clock 12,5% <|endof", "é,ß!'ll \t x"]
    texts += ["".join(draw.choices("abé ß\n\t'.,-|<>12 漢 ́s", k=draw.randint(1, 80))) for _ in range(3000)]
    with open(path, encoding="utf-8") as f:
        found = packing.UnitIds(f.read()).documents(texts)
    tokenizer = Tokenizer.from_file(path)
    for text, ids in zip(texts, found):
        assert memoryview(ids).cast("I").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_a_word_is_tokenised_once_whatever_stands_around_it():
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), packing.TOKENIZER_FILE)
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR names no tokenizer folder")
    with open(path, encoding="utf-8") as f:
        known = packing.UnitIds(f.read())
    known.documents(["The road, a road. One road; été, été!\nroad"])
    assert {u for u in known.ids_of if "road" in u or "été" in u} == {" road", "road", " été"}
