"""Fill-in-the-middle texts: a document is cut in three, and its middle goes last.

All texts of a batch lie in one byte array. The cuts say by how much each part
moves; written as differences at the parts' starts, their running sum is the
shift of every byte, and one scatter builds all outputs. To restore the texts,
the marks in an output give the same shifts, and a gather reads the bytes back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import read
from roadpulse.llm.words import text_bytes, text_slices

SALT = "1:"
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = 3  # bytes of a mark
PLAIN_PERCENT = 10  # documents left as they are
SUFFIX_FIRST_PERCENT = 20  # of the others, those whose suffix comes first
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

_BLOCK = 1 << 20


def _shifted(size: int, starts: np.ndarray, shifts: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Where the bytes 0 to ``size`` go, a block at a time, if those from each
    of ``starts`` (ascending) on move by the shift beside it."""
    steps = np.diff(shifts, prepend=0)
    carried = 0
    for a in range(0, size, _BLOCK):
        b = min(a + _BLOCK, size)
        shift = np.zeros(b - a, np.int64)
        own = slice(*np.searchsorted(starts, [a, b]))
        np.add.at(shift, starts[own] - a, steps[own])
        shift[0] += carried
        np.cumsum(shift, out=shift)
        carried = shift[-1]
        yield slice(a, b), np.arange(a, b) + shift


def _marks(data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all marks in the texts' bytes, and the text of each."""
    at = np.flatnonzero(data[:-2] == PREFIX[0]) if len(data) > 2 else np.zeros(0, np.int64)
    letters = np.array([m[1] for m in (PREFIX, SUFFIX, MIDDLE)])
    at = at[(data[at + 2] == PREFIX[2]) & np.isin(data[at + 1], letters)]
    text = np.searchsorted(first, at, side="right") - 1
    whole = at + MARK <= first[text + 1]
    return at[whole], text[whole]


def _strings(data: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(first) - 1, [None, pa.py_buffer(first.astype(np.int64)), pa.py_buffer(data)])


def _parts(form: np.ndarray, sizes: np.ndarray, first: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and shifts of each text's prefix, middle and suffix (``sizes``:
    their bytes, a row a text), and where its marks go."""
    prefix, middle, suffix = sizes.T
    starts = first[:-1, None] + np.stack([np.zeros_like(prefix), prefix, prefix + middle], axis=1)
    ahead = form == SUFFIX_FIRST
    goes = new[:-1, None] + np.stack([
        np.where(ahead, suffix + 2 * MARK, MARK), prefix + suffix + 3 * MARK, np.where(ahead, MARK, prefix + 2 * MARK)], axis=1)
    plain = form == PLAIN
    goes[plain] = starts[plain] - first[:-1][plain, None] + new[:-1][plain, None]
    marks = goes[:, [0, 2, 1]][~plain] - MARK
    return starts.ravel(), (goes - starts).ravel(), marks


def rearranged_texts(texts: pa.Array, draws: np.ndarray) -> tuple[pa.Array, ...]:
    """(code points, form, prefix length, middle length, output) of each text,
    from four random numbers for each: two cuts, plain or not, and the order."""
    data, first = text_bytes(texts)
    counted = np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)  # code points up to and with each byte
    before = np.concatenate([[0], counted])[first]
    points = np.diff(before)
    cuts = np.sort(draws[:, :2] % (points + 1)[:, None], axis=1)
    at = np.searchsorted(counted, before[:-1, None] + cuts + 1)  # bytes of the first code points after the cuts
    at = np.minimum(at, first[1:, None])
    plain = (points == 0) | (draws[:, 2] % 100 >= 100 - PLAIN_PERCENT)
    plain[_marks(data, first)[1]] = True
    form = np.where(plain, PLAIN, np.where(draws[:, 3] % 100 < SUFFIX_FIRST_PERCENT, SUFFIX_FIRST, PREFIX_FIRST))
    new = first + np.concatenate([[0], np.cumsum(np.where(plain, 0, 3 * MARK))])
    sizes = np.diff(np.column_stack([first[:-1], at, first[1:]]), axis=1)
    starts, shifts, marks = _parts(form, sizes, first, new)
    out = np.empty(new[-1], np.uint8)
    for own, target in _shifted(len(data), starts, shifts):
        out[target] = data[own]
    for mark, places in zip((PREFIX, SUFFIX, MIDDLE), marks.T):
        out[places[:, None] + np.arange(MARK)] = np.frombuffer(mark, np.uint8)
    return (pa.array(points), pa.array(form, pa.string()), pa.array(cuts[:, 0], mask=plain),
            pa.array(cuts[:, 1] - cuts[:, 0], mask=plain), _strings(out, new))


def restored_texts(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    """The texts that :func:`rearranged_texts` made the outputs from."""
    data, first = text_bytes(outputs)
    form = np.array(forms.to_pylist(), dtype=object)
    plain = form == PLAIN
    at, text = _marks(data, first)
    at = at[~plain[text]].reshape(-1, 3)  # only texts without marks were rearranged
    begin, end = first[:-1][~plain], first[1:][~plain]
    leading, trailing = at[:, 1] - begin - MARK, at[:, 2] - at[:, 1] - MARK
    ahead = form[~plain] == SUFFIX_FIRST
    sizes = np.zeros((len(form), 3), np.int64)
    sizes[~plain] = np.column_stack([np.where(ahead, trailing, leading), end - at[:, 2] - MARK, np.where(ahead, leading, trailing)])
    sizes[plain, 0] = np.diff(first)[plain]
    old = np.concatenate([[0], np.cumsum(sizes.sum(axis=1))])
    starts, shifts, _ = _parts(form, sizes, old, first)
    out = np.empty(old[-1], np.uint8)
    for own, source in _shifted(len(out), starts, shifts):
        out[own] = data[source]
    return _strings(out, old)


def infilling(documents: DataFrame) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of every document.

    ``n`` is the text's length in code points; the cuts and the form follow from
    ``doc_id`` alone. Empty and null texts, texts that hold a mark and a tenth of
    the others stay plain, without cuts. Repeated rows and rows without an id are
    treated like all others; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                draws = np.column_stack([part.column(f"h{i}").to_numpy() for i in range(1, 5)])
                columns = rearranged_texts(part.column("text"), draws)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *columns[:4], columns[4].cast(pa.string())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    digest = F.sha2(F.concat(F.lit(SALT), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]
    return documents.select(F.col("doc_id").cast("long"), "text", *draws).mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def with_restored_text(rows: DataFrame) -> DataFrame:
    """Add ``text``, rebuilt from ``output`` and ``form`` alone, to the rows of
    :func:`infilling`. Null texts come back empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "output"):
                text = restored_texts(part.column("output"), part.column("form")).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, text], [*part.schema.names, "text"])
    return rows.mapInArrow(run, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema) + ", text string")


def infilling_documents(spark: SparkSession, root: str) -> DataFrame:
    """How each document was cut and ordered, with digests of the output and of
    the text restored from it."""
    rows = with_restored_text(infilling(read(spark, root, "documents")))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2("text", 256).alias("restored_sha256"))
