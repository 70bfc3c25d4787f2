"""Best-fit packing of tokenised documents into sequences of a fixed length.

The packing is planned on counts: best-fit decreasing over the histogram of
piece lengths places all pieces of one length at once, as ranges of ranks, so
the plan has some thousand rows however many documents there are. Each piece
then takes the slot planned for its rank within its length.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import read, stored, sum_before
from roadpulse.llm.words import text_bytes, text_slices

SEQUENCE_TOKENS = 1024
END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
_CACHED_UNITS = 500_000
_BATCH_UNITS = 2_000
_SLICE_BYTES = 4 << 20
# The tokenizer never joins a space followed by a visible character to what
# stands before it, nor a Latin letter to a punctuation mark after it, nor a
# line feed alone to the letter after it. So texts can be tokenised in units
# that begin there. Before bytes that may begin a space other than ASCII's, no
# unit begins.
_VISIBLE = np.arange(256) > 32
_VISIBLE[[0xC2, 0xE1, 0xE2, 0xE3]] = False
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_LATIN_LEAD = np.isin(np.arange(256), range(0xC3, 0xC9))  # first bytes of U+00C0 to U+023F
_MARK = np.isin(np.arange(256), list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"))
# A Latin word, with its space, is never cut before the byte-level model sees it.
_LATIN = "".join(map(chr, [*range(65, 91), *range(97, 123), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x240)]))
_WORD = re.compile(f" ?[{_LATIN}]+")


class UnitIds:
    """Token ids, as bytes, of the units of texts, remembered for later texts."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.as_bytes = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in " " + _LATIN}
        self.added = {t.content: np.array([i], "<u4").tobytes() for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.at_added = re.compile(b"|".join(re.escape(token.encode()) for token in self.added))
        self.ids_of = dict(self.added)

    def units(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """All units in a row, and where each text's begin (one more than texts)."""
        data, offsets = text_bytes(texts)
        begins = np.zeros(len(data) + 1, bool)
        letter = _LETTER[data]
        begins[2:-1] = letter[2:] & (data[1:-1] == 10) & _VISIBLE[data[:-2]]
        letter[1:] |= _LATIN_LEAD[data[:-1]] & (data[1:] != 0x97) & (data[1:] != 0xB7)  # not the signs for times and divided by
        begins[1:-1] |= letter[:-1] & _MARK[data[1:]]
        begins[:-2] |= (data[:-1] == 32) & _VISIBLE[data[1:]]
        begins[offsets[1:] - 1] = False  # what follows is another text
        edges = [offsets]
        for token in self.added:
            for i in np.flatnonzero(pc.fill_null(pc.match_substring(texts, token), False)):
                text = data[offsets[i]:offsets[i + 1]].tobytes()
                for start, end in (offsets[i] + m.span() for m in self.at_added.finditer(text)):
                    begins[max(start - 1, 0):end] = False
                    edges.append([start, end])
        begins[np.concatenate(edges)] = True
        starts = np.flatnonzero(begins)
        units = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)])
        return units.dictionary_encode(), np.searchsorted(starts, offsets)

    def learn(self, units: list[str]) -> None:
        """Add the ids of units that are not known yet."""
        ids_of = self.ids_of
        if len(ids_of) > _CACHED_UNITS:
            ids_of.clear()
            ids_of.update(self.added)
        new = [u for u in units if u not in ids_of]
        words = list(filter(_WORD.fullmatch, new))
        for word, spelled in zip(words, "\n".join(words).translate(self.as_bytes).split("\n")):
            ids_of[word] = array("I", [token.id for token in self.model.tokenize(spelled)]).tobytes()
        others = [u for u in new if u not in ids_of]
        for i in range(0, len(others), _BATCH_UNITS):  # an encoding takes far more memory than its ids
            some = others[i:i + _BATCH_UNITS]
            for unit, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                ids_of[unit] = array("I", found.ids).tobytes()

    def documents(self, texts: pa.Array | list[str]) -> list[bytes]:
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        units, first = self.units(texts)
        distinct = units.dictionary.to_pylist()
        self.learn(distinct)
        ids = pa.array(map(self.ids_of.__getitem__, distinct), pa.large_binary()).take(units.indices)
        _, offsets, data = ids.buffers()
        ends = np.frombuffer(offsets, np.int64)[first].tolist()
        data = memoryview(data or b"")
        return [bytes(data[a:b]) for a, b in zip(ends, ends[1:])]


def _pieces(tokenizer_json, length: int, end_id: int, keep_ids: bool) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        shared = tokenizer_json.value  # one dict in each Python worker, whichever tasks it runs
        if "ids" not in shared:
            shared["ids"] = UnitIds(shared["json"])
        end = np.uint32(end_id).tobytes()
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE_BYTES):
                rows = []
                found = shared["ids"].documents(part.column("text"))
                for doc, ids in zip(part.column("doc_id").to_pylist(), found):
                    ids += end
                    total = len(ids) // 4
                    cuts = [0, *range(total % length or length, total + 1, length)] if total > length else [0, total]
                    rows += [(doc, i, a, b - a, zlib.crc32(ids[4 * a:4 * b]), ids[4 * a:4 * b] if keep_ids else None)
                             for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(columns, _KINDS)], ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
    return run


_KINDS = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())


def token_pieces(documents: DataFrame, tokenizer_file: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                 keep_ids: bool = True) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, ids) of every document.

    A document is its token ids and ``end_id``. Longer ones than ``length`` are
    cut into pieces of that length, the first of which may be shorter. Null
    texts are empty; repeated rows and rows without an id are packed like all
    others. ``ids`` are little-endian 32-bit integers, or null unless
    ``keep_ids``.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = documents.sparkSession.sparkContext.broadcast({"json": f.read()})
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _pieces(vocabulary, length, end_id, keep_ids),
        "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")


def best_fit_plan(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Each row (length, first_rank, pieces, first_sequence, offset) places the
    pieces of one length with consecutive ranks at one offset of consecutive
    sequences.
    """
    free: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room left: (first sequence, how many)
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = next((r for r in range(length, capacity + 1) if free[r]), None)
            if room is None:
                room, needed = capacity, -(-left // (capacity // length))
                free[room].append((opened, needed))
                opened += needed
            first, many = free[room].pop()
            placed = min(left, many)
            plan.append((length, rank, placed, first, capacity - room))
            free[room - length].append((first, placed))
            if many > placed:
                free[room].append((first + placed, many - placed))
            rank, left = rank + placed, left - placed
    return plan


def packed(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to
    ``capacity``, a ``doc_id`` and a ``piece``. The rows are read three times."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row a length
    plan = pieces.sparkSession.createDataFrame(
        best_fit_plan(counts, capacity),
        "length long, first_rank long, pieces long, first_sequence long, offset long")
    ranked = sum_before(pieces, ["length"], 1, "rank", ["doc_id", "piece"], sum(counts.values()))
    slot = (ranked["length"] == plan["length"]) & (F.col("rank") >= F.col("first_rank")) \
        & (F.col("rank") < F.col("first_rank") + F.col("pieces"))
    return ranked.join(F.broadcast(plan), slot).drop(plan["length"]) \
        .withColumn("sequence_id", F.col("first_sequence") + F.col("rank") - F.col("first_rank")) \
        .drop("rank", "first_rank", "pieces", "first_sequence")


def packed_sequences(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 1024 tokens."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = token_pieces(read(spark, root, "documents"), tokenizer_file, keep_ids=False).drop("ids")
    return packed(stored(pieces, "pieces")) \
        .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
