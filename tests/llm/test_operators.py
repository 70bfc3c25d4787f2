"""Corpus operators against brute-force versions on small made-up documents.

Texts are invented words; credentials are made up for the tests. Every set of
documents holds null, blank, very short and repeated texts and extra columns
whose names operators use themselves.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadpulse.llm import (credentials, decontamination, fingerprints, language_model, near_duplicates, packing, repeats,
                           sharding, text_quality, warc)
from roadpulse.session import checkpoint_dir

SCHEMA = "doc_id long, text string, source string, size long, shard int, grp string"


def _words(draw: random.Random, n: int) -> list[str]:
    return ["".join(draw.choices("abcdefgh", k=draw.randint(1, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    draw = random.Random(3)
    passage = _words(draw, 70)
    texts = [None, "", " \n\t ", "one", "One  two\nthree", "é ü " * 40]
    base = _words(draw, 120)
    for i in range(40):
        own = _words(draw, draw.randint(20, 150))
        if i % 4 == 0:
            own[10:10] = passage
        if i % 5 == 0:
            own = list(base)
            own[i] = "changed"
        texts.append(" ".join(own))
    texts += [texts[-1], texts[-1].upper(), " ".join(_words(draw, 3000)), "x" * 5000]
    return [(i * 3 + 1, t, f"s{i % 3}", None, 7, "own") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text: str | None) -> set:
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_groups_match_all_pairs(documents, nothing, rows):
    sets = {d: _shingles(t) for d, t, *_ in rows}
    parent = {d: d for d in sets}

    def root(d):
        return d if parent[d] == d else root(parent[d])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(documents).collect()}
    assert {d: (r.n_shingles, r.component_id, r.kept) for d, r in got.items()} == {
        d: (len(s), root(d), root(d) == d) for d, s in sets.items()}
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0
    assert near_duplicates.first_copies(documents).columns == documents.columns


def test_near_copies_are_paired_once_and_only_their_sets_are_read(spark):
    draw = random.Random(8)
    texts = [_words(draw, 80) for _ in range(40)]
    texts[1] = texts[0][:-1] + ["end"]
    documents = spark.createDataFrame([(i << 30, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    classes = near_duplicates.sketches(documents).withColumnRenamed("doc_id", "id")
    met = near_duplicates.shared_buckets(classes).select("bucket", "id")
    assert met.count() > 2
    pairs = met.join(classes, "id").selectExpr("*", "0 AS low", "0 AS high", "0 AS side", "id AS grp").coalesce(1) \
        .sortWithinPartitions("bucket", "grp").mapInArrow(near_duplicates._close_pairs(False), "a long, b long, apart long")
    assert [(r.a, r.b) for r in pairs.collect()] == [(0, 1 << 30)]
    assert near_duplicates.sets_of_pairs(pairs, documents).count() == 2


def test_repeats_match_all_windows(documents, nothing, rows):
    words = {d: (t or "").encode().split() for d, t, *_ in rows}
    first: dict = {}
    for d in sorted(words):
        for i in range(len(words[d]) - 49):
            first.setdefault(tuple(words[d][i:i + 50]), d)
    for r in repeats.without_repeats(documents).collect():
        own = words[r.doc_id]
        gone = {k for i in range(len(own) - 49) if first[tuple(own[i:i + 50])] < r.doc_id for k in range(i, i + 50)}
        assert (r.n_words, r.n_removed) == (len(own), len(gone))
        assert r.kept_text.encode() == b" ".join(w for i, w in enumerate(own) if i not in gone)
    assert repeats.without_repeats(nothing).count() == 0


def test_best_fit_plan_fills_sequences_without_gaps():
    draw = random.Random(5)
    counts = Counter(draw.randint(1, 100) for _ in range(5000))
    filled, seen = defaultdict(list), Counter()
    for length, rank, pieces, first, offset in packing.best_fit_plan(counts, 100):
        assert rank == seen[length]
        seen[length] += pieces
        for s in range(first, first + pieces):
            filled[s].append((offset, length))
    assert seen == counts
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 100
    assert len(filled) <= 1.02 * sum(n * c for n, c in counts.items()) / 100 + 1


def test_shards_are_balanced_and_gapless(spark, tmp_path):
    draw = random.Random(2)
    rows = [(i, draw.randint(17, 900), i % 5) for i in range(4000)]
    layout = sharding.resharded(spark.createDataFrame(rows, "doc_id long, size long, old_shard int"), 8).collect()
    assert sorted(r.doc_id for r in layout) == list(range(4000))
    sizes = Counter()
    for r in layout:
        sizes[r.shard] += r["size"]
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) < 900
    stays = sum(r["size"] for r in layout if r.shard == r.old_shard)
    assert stays >= 0.95 * 5 * min(sizes.values())  # five old shards keep what fits
    assert sharding.cheapest_flow({0: 10, 1: 2}, {0: 4, 1: 4, 2: 4}) == [(0, 0, 4), (1, 1, 2), (0, 1, 2), (0, 2, 4)]


def test_new_shards_hold_every_document_once(spark, tmp_path):
    draw = random.Random(8)
    texts = [(i, " ".join(_words(draw, draw.randint(1, 40)))) for i in range(600)] + [(600, None), (601, "")]
    texts += [texts[5]] * 3 + [(5, "another text")]  # copies, and another text with the same id
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    earlier = set(folder.glob("shards-*"))
    rows = sharding.balanced_shards(spark, str(tmp_path)).collect()
    new, = set(folder.glob("shards-*")) - earlier
    files = spark.read.parquet(str(new)).collect()
    assert Counter((r.doc_id, r.text) for r in files) == Counter(texts)
    crc = lambda text: zlib.crc32((text or "").encode())
    assert Counter((r.doc_id, r.shard, r.text_crc32) for r in rows) == Counter((r.doc_id, r.shard, crc(r.text)) for r in files)


def test_archive_gives_back_every_record(spark, tmp_path):
    page = "<p>" + "same " * 400
    rows = [(1, "http://a/", page), (2, None, page), (5, "http://b/\r\nX: y", page), (3, "http://c/", None), (4, "http://d/", "short"),
            (6, "http://e/", "short")]
    archive = warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "a"))
    heads = {r.page_id: (r.record_type, r.refers_to) for r in warc.record_headers(spark, archive).collect()}
    assert heads == {1: ("revisit", 5), 2: ("revisit", 5), 5: ("response", None), 3: ("response", None),
                     4: ("response", None), 6: ("response", None)}
    assert warc.verified_payloads(spark, archive).count() == 3
    records = {r.page_id: bytes(r.record) for r in warc.original_records(spark, archive).collect()}
    for page_id, _, html in rows:
        head, _, block = records[page_id].partition(b"\r\n\r\n")
        length = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert len(block) == length
        body = block.partition(b"\r\n\r\n")[2].decode()
        assert body == ("" if heads[page_id][0] == "revisit" else html or "")
    warc.export_warc(spark, archive, str(tmp_path / "files"))
    text = "".join(r.value for r in spark.read.text(str(tmp_path / "files"), wholetext=True).collect())
    assert text.count("WARC/1.1\r\n") == len(rows)


def test_edited_benchmark_items_are_found(spark, documents, nothing):
    draw = random.Random(9)
    item = _words(draw, 30)
    edited = [w for i, w in enumerate(item) if i % 9 != 4]
    edited[12] = "other"
    leak = " ".join(_words(draw, 50) + edited + _words(draw, 50))
    docs = documents.unionByName(spark.createDataFrame([(1000, leak, "s", 1, 1, "g")], SCHEMA))
    bench = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "a b"), (None, "x")], "item_id long, text string")
    short = {(r.doc_id, 3) for r in docs.collect() if " a b " in f" {' '.join((r.text or '').lower().split())} "}
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, bench).collect()} == {(1000, 1)} | short
    assert decontamination.benchmark_leaks(nothing, bench).count() == 0


def test_edited_copies_of_an_item_are_found_however_many_there_are(spark):
    draw = random.Random(11)
    item = _words(draw, 40)
    edited = list(item)
    for i in (9, 20, 31):
        edited[i] = "changed"
    texts = [item] + [edited] * 12 + [item[:6] + _words(draw, 60)]  # the last one shares a phrase only
    docs = spark.createDataFrame([(i, " ".join(_words(draw, 30) + t + _words(draw, 30))) for i, t in enumerate(texts)],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r.score for r in decontamination.benchmark_leaks(docs, bench).collect()}
    assert sorted(found) == list(range(13))
    assert found[0] == 1 and all(abs(found[i] - (37 - 1.5) / 40) < 1e-9 for i in range(1, 13))


def test_credentials_by_ownership(spark):
    # Made-up credentials.
    copied, own = "token = 'abcdefgh12345678'", "é password: zyxwvut98765 api_key=short"
    rows = [(i, copied, f"s{i}") for i in range(4)] + [(9, own, "s1"), (10, None, None), (11, "", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in credentials.classified(docs).collect()}
    assert [(f.kind, f.start, f.stop) for f in got[9].found] == [("assign", 2, 24)]
    assert len(got[9].live) == 1 and not got[0].live and not got[10].found
    masked = {r.doc_id: r.text for r in credentials.without_live_credentials(docs).collect()}
    assert masked[9] == "é [credential] api_key=short" and masked[0] == copied and masked[10] is None


def test_fingerprints_estimate_similarity(documents, rows):
    got = {r.doc_id: r.sketch for r in fingerprints.fingerprinted(documents).select("doc_id", "sketch").collect()}
    assert got[1] == [] and len(got[10]) == 1
    long = next(d for d, t, *_ in rows if t and t.count(" ") == 2999)
    assert 600 < len(got[long]) < 900  # a quarter of 2996 shingles
    assert got[rows[-3][0]] == got[rows[-4][0]]  # upper and lower case


def test_likeness_of_short_texts_is_close(spark):
    draw, pairs = random.Random(9), []
    for i in range(400):
        words = _words(draw, draw.randint(40, 100))
        cut = draw.randint(1, len(words))
        pairs.append((i, " ".join(words), " ".join(words[:cut] + _words(draw, len(words) - cut))))
    both = fingerprints.fingerprinted(fingerprints.fingerprinted(spark.createDataFrame(pairs, "doc_id long, text string, other string")),
                                      "other", "other_sketch")
    got = {r[0]: r[1] for r in both.select("doc_id", fingerprints.likeness(F.col("sketch"), F.col("other_sketch"))).collect()}
    errors = []
    for i, a, b in pairs:
        a, b = _shingles(a), _shingles(b)
        errors.append(abs(got[i] - len(a & b) / len(a | b)))
    assert sum(errors) / len(errors) < 0.06


def test_trie_probabilities_sum_to_one(documents, nothing):
    levels = language_model.trie_levels(language_model.corpus_counts(documents))
    trie = language_model.ContextTrie(levels)
    for context in (b"abcde", b"\xff" * 5, b"zzzzz", b"zzzab", b" one "):
        grams = (int.from_bytes(context, "big") << 8) + np.arange(256, dtype=np.int64)
        assert abs((10 ** trie.log10(grams)).sum() - 1) < 1e-9
    scores = language_model.text_scores(documents, documents).collect()
    assert all(r.n_known == r.n_tokens and r.score < 0 for r in scores)
    assert all(r.n_known == 0 for r in language_model.text_scores(documents, nothing).collect())


def test_rare_grams_count_as_in_the_whole_trie(documents, monkeypatch):
    training = documents.where("doc_id % 2 = 0")
    trie = language_model.ContextTrie(language_model.trie_levels(language_model.corpus_counts(training)))
    monkeypatch.setattr(language_model, "COMMON_GRAMS", 100)
    scores = {r.doc_id: r.score for r in language_model.text_scores(documents, training).collect()}
    for r in documents.where("doc_id is not null").collect():
        whole = trie.log10(language_model._grams(pa.array([r.text], pa.string()))[0]).sum()
        assert abs(scores[r.doc_id] - whole) < 1e-6 * abs(whole)


def test_preferences_rank_held_out_texts():
    draw = random.Random(4)
    good = [" ".join(_words(draw, 80)) for _ in range(150)]
    bad = [" ".join(_words(draw, 5) * 16) for _ in range(50)]
    rows = text_quality.features(pa.array(good + bad))
    label = np.arange(200) < 150
    train = np.arange(200) % 2 == 0
    model = text_quality.fit_preferences(rows[train], label[train])
    accepted = model.score(rows[~train]) >= text_quality.ACCEPTED
    assert (accepted == label[~train]).mean() > 0.97
    odd = model.score(text_quality.features(pa.array([None, "", "a", "b" * 9999])))
    assert ((odd >= 0) & (odd <= 1)).all()


def test_token_pieces_join_to_whole_documents(documents, rows):
    import os

    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), packing.TOKENIZER_FILE)
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR names no tokenizer folder")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    pieces = defaultdict(list)
    for r in packing.token_pieces(documents, path, length=64).collect():
        pieces[r.doc_id].append(r)
    for doc_id, text, *_ in rows:
        own = sorted(pieces[doc_id], key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert all(r.length == 64 for r in own[1:]) and all(r.ids_crc32 == zlib.crc32(bytes(r.ids)) for r in own)


def test_short_items_and_common_phrases(spark):
    draw = random.Random(12)
    phrase = _words(draw, 8)
    items = [(1, "Two words"), (2, "one"), (3, " ".join(phrase + _words(draw, 12))), (4, "")]
    texts = ["x two WORDS y", "one", "two", "none here", items[2][1], *(" ".join(_words(draw, 20) + phrase + _words(draw, 20)) for _ in range(30))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, bench).collect()} == {(0, 1), (1, 2), (4, 3)}


def test_archived_pages_are_read_from_their_records(spark, tmp_path):
    import hashlib

    page = "<p>\r\n\r\nWARC/1.1\r\né" + "same " * 400
    rows = [(1, "http://a/", page), (2, None, page), (5, "http://b/", page), (3, "http://c/", None), (4, "x", "short"), (6, "y", "short")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: tuple(r)[1:] for r in warc.archived_pages(spark, str(tmp_path)).collect()}
    assert got == {i: (len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(), "revisit" if i < 3 else "response", 5 if i < 3 else None)
                   for i, _, h in rows}
