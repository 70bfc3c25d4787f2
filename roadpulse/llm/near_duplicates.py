"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document is the set of its distinct five-word shingles (A-Z lower-cased;
a shorter text is one shingle). Two documents are linked when the Jaccard
similarity of their sets is at least 0.75, and the links' connected pieces are
the groups of near copies.

1. Each set gets a signature of 48 MinHash values, 16 bits of each. Documents
   with equal sets form one class, and one of them stands for the class.
2. The values are split into 12 chunks of 4. Signatures that differ in at most
   23 values have a chunk with at most one error (pigeonhole), so they meet in a
   bucket if each chunk is entered once without each of its values. At
   similarity 0.75 about 12 values differ; more than 23 do in about one pair in
   ten thousand, and far fewer above that.
3. Each document is compared with the first of the buckets' documents it meets
   most often, then with its nearest neighbour outside its group for as long as
   that joins groups. Large groups form with a few comparisons a document.
4. Buckets that still hold more than one group are searched in full, in blocks.

Before sets are compared, a bit map of 1024 parities sorts pairs out: each
shingle flips one bit, so two maps never differ in more bits than the sets in
shingles. What passes is confirmed on the full shingle sets: every link is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from roadpulse.llm.tables import bit_filter, free_name, passes, read, stored, texts
from roadpulse.llm.words import joined, long_ids, mix, ragged, text_slices, unragged, word_hashes
from roadpulse.operators.graph import connected_components

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
VALUES, CHUNK, MAX_DISTANCE = 48, 4, 23
PARITY_BITS = 1024
BLOCK_ROWS = 4096  # buckets are compared in blocks of about so many documents
FEW_LINKS = 1000  # nearest neighbours are tried until only one document in so many finds one
_MULTIPLIERS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)
# The values that each of a signature's buckets is named by.
_KEPT = np.array([[c * CHUNK + k for k in keep] for c in range(VALUES // CHUNK) for keep in combinations(range(CHUNK), CHUNK - 1)])


def shingle_sets(slice_: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a batch."""
    words = word_hashes(slice_.column("text"), lower=True)
    hashes, _ = words.windows(SHINGLE_WORDS)
    for start, end in zip(words.first[:-1], words.first[1:]):
        if end - start >= SHINGLE_WORDS:
            yield np.unique(hashes[start:end - SHINGLE_WORDS + 1])
        elif end > start:
            whole = words.hashes[start:start + 1]
            for i in range(start + 1, end):
                whole = joined(whole, words.hashes[i:i + 1])
            yield whole
        else:
            yield np.zeros(0, np.uint64)


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(VALUES, 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[i:i + 4096, None] * _MULTIPLIERS).min(axis=0))
    return (mix(least) & np.uint64(0xFFFF)).astype(np.uint16)


def _parities(shingles: np.ndarray) -> np.ndarray:
    bits = (shingles & np.uint64(PARITY_BITS - 1)).astype(np.int64)
    return np.packbits((np.bincount(bits, minlength=PARITY_BITS) & 1).astype(np.uint8))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            sizes, first, second, signatures, parities = [], [], [], [], []
            for s in shingle_sets(part):
                sizes.append(len(s))
                first.append(int(mix(s).sum(dtype=np.uint64)) if len(s) else 0)
                second.append(int(np.bitwise_xor.reduce(mix(s + np.uint64(1)))) if len(s) else 0)
                signatures.append(_signature(s).tobytes())
                parities.append(_parities(s).tobytes())
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(sizes, pa.int64()),
                pa.array(np.array(first, np.uint64).view(np.int64)),
                pa.array(np.array(second, np.uint64).view(np.int64)), pa.array(signatures, pa.binary()),
                pa.array(parities, pa.binary()),
            ], ["doc_id", "n_shingles", "set_sum", "set_xor", "signature", "parities"])


def sketches(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_sum, set_xor, signature, parities) of every
    document; equal sets have equal (n_shingles, set_sum, set_xor)."""
    return texts(documents).mapInArrow(
        _sketch, "doc_id long, n_shingles long, set_sum long, set_xor long, signature binary, parities binary")


def _buckets(values: np.ndarray, number: np.ndarray) -> np.ndarray:
    """The bucket with the given number (0 to 47) of each signature."""
    a, b, c = np.take_along_axis(values, _KEPT[number], axis=1).astype(np.uint64).T
    return mix((a << np.uint64(32) | b << np.uint64(16) | c) + (number.astype(np.uint64) << np.uint64(48))).view(np.int64)


def _enter_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = unragged(batch.column("signature"), np.uint16)[0].reshape(-1, VALUES)
        for number in range(len(_KEPT)):
            bucket = _buckets(values, np.full(len(values), number))
            yield pa.RecordBatch.from_arrays([pa.array(bucket), batch.column("id")], ["bucket", "id"])


def bucket_entries(classes: DataFrame) -> DataFrame:
    """(bucket, id): each signature enters one bucket for each chunk and error."""
    return classes.select("id", "signature").mapInArrow(_enter_buckets, "bucket long, id long")


def shared_buckets(classes: DataFrame) -> DataFrame:
    """(bucket, id, other) of buckets with several documents; ``other`` is the
    smallest id there. Most buckets hold one document and are left out."""
    bucket = Window.partitionBy("bucket")
    return bucket_entries(classes).select("*", F.min("id").over(bucket).alias("other"), F.max("id").over(bucket).alias("last")) \
        .where("other < last").drop("last")


def _first_partners(entries: DataFrame) -> DataFrame:
    """For each document the smallest id of its buckets that it meets most."""
    return entries.where("id != other").groupBy("id", "other").count().groupBy("id") \
        .agg(F.max(F.struct("count", (-F.col("other")).alias("other"))).alias("m")) \
        .select(F.col("id").alias("a"), (-F.col("m.other")).alias("b"))


def _sets_of(filter_bits) -> callable:
    def run(batches):
        for batch in batches:
            wanted = passes(filter_bits.value, long_ids(batch.column("key")))
            for part in text_slices(batch.filter(pa.array(wanted)), "text"):
                sets = list(shingle_sets(part))
                offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), ragged(np.concatenate(sets), offsets)], ["id", "shingles"])
    return run


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "of_a"):
            (x, xs), (y, ys) = (unragged(part.column(c), np.uint64) for c in ("of_a", "of_b"))
            linked = []
            for i in range(part.num_rows):
                p, q = x[xs[i]:xs[i + 1]], y[ys[i]:ys[i + 1]]
                both = len(np.intersect1d(p, q, assume_unique=True))
                linked.append(100 * both >= SIMILARITY_PERCENT * (len(p) + len(q) - both))
            yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def sets_of_pairs(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """(id, shingles) of the documents in pairs (a, b), and of a few others."""
    # Ids can be alike in their low bits, which the filter goes by; their hashes are not.
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).select(F.xxhash64("id").alias("key"))
    wanted = pairs.sparkSession.sparkContext.broadcast(bit_filter(ids, "key"))
    return texts(documents).withColumn("key", F.xxhash64("doc_id")).mapInArrow(_sets_of(wanted), "id long, shingles binary")


def confirmed(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose full shingle sets are similar enough."""
    sets = stored(sets_of_pairs(pairs, documents), "sets")
    return pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a") \
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b") \
        .mapInArrow(_compare, "a long, b long")


def _close_pairs(nearest: bool) -> callable:
    """Pairs of close documents of different groups within each run of equal
    (bucket, low, high); ``nearest`` keeps the closest partner of each row only.
    A pair that shares several buckets is found in the first of them only. Rows
    arrive sorted by run and group; a run cut by the end of a batch is carried on."""
    def run(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            keys = _run_keys(table)
            breaks = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            last = int(breaks[-1]) if len(breaks) else 0
            held = table.slice(last)
            yield from _pairs_in_runs(table.slice(0, last), keys[:last], nearest)
        if held is not None:
            yield from _pairs_in_runs(held, _run_keys(held), nearest)
    return run


def _run_keys(table: pa.Table) -> np.ndarray:
    bucket, low, high = (table[c].to_numpy() for c in ("bucket", "low", "high"))
    return mix(bucket.view(np.uint64) + mix(low.astype(np.uint64) << np.uint64(32) | high.astype(np.uint64)))


def _pairs_in_runs(table: pa.Table, run: np.ndarray, nearest: bool) -> Iterator[pa.RecordBatch]:
    n = table.num_rows
    if n < 2:
        return
    values = unragged(table["signature"].combine_chunks(), np.uint16)[0].reshape(n, VALUES)
    parities = unragged(table["parities"].combine_chunks(), np.uint64)[0].reshape(n, PARITY_BITS // 64)
    bucket, ids, group, size, side, low, high = (
        table[c].to_numpy() for c in ("bucket", "id", "grp", "n_shingles", "side", "low", "high"))
    new_run = np.concatenate([run[1:] != run[:-1], [True]])
    end = _ends(new_run)
    next_group = _ends(new_run | np.concatenate([group[1:] != group[:-1], [True]]))
    best = np.full(n, 2**62, np.int64)  # distance and row of the nearest partner
    at, step = np.arange(n), 0
    while True:
        at = at[next_group[at] + step < end[at]]
        if not len(at):
            break
        to = next_group[at] + step
        fit = (low[at] == high[at]) | (side[at] != side[to])
        fit &= 100 * np.minimum(size[at], size[to]) >= SIMILARITY_PERCENT * np.maximum(size[at], size[to])
        i, j = at[fit], to[fit]
        for k in range(0, len(i), 100_000):
            p, q = i[k:k + 100_000], j[k:k + 100_000]
            apart = np.bitwise_count(parities[p] ^ parities[q]).sum(axis=1, dtype=np.int64)
            near = (100 + SIMILARITY_PERCENT) * apart <= (100 - SIMILARITY_PERCENT) * (size[p] + size[q])
            p, q, apart = p[near], q[near], apart[near]
            same = values[p] == values[q]
            near = same.sum(axis=1) >= VALUES - MAX_DISTANCE
            near &= _buckets(values[p], same[:, _KEPT].all(axis=2).argmax(axis=1)) == bucket[p]
            p, q, apart = p[near], q[near], apart[near]
            if nearest:
                np.minimum.at(best, p, apart << 32 | q)
                np.minimum.at(best, q, apart << 32 | p)
            elif len(p):
                yield _pair_rows(ids[p], ids[q], apart)
        step += 1
    found = np.flatnonzero(best < 2**62)
    if len(found):
        yield _pair_rows(ids[found], ids[best[found] & 0xFFFFFFFF], best[found] >> 32)


def _ends(last: np.ndarray) -> np.ndarray:
    """For each row the position after its stretch; ``last`` marks where stretches end."""
    stops = np.flatnonzero(last) + 1
    return np.repeat(stops, np.diff(stops, prepend=0))


def _pair_rows(a: np.ndarray, b: np.ndarray, apart: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(apart)], ["a", "b", "apart"])


def _pairs_between(classes: DataFrame, shared: DataFrame, groups: DataFrame, nearest: bool) -> DataFrame:
    """Close pairs (a, b) of documents that meet in a bucket and are in
    different groups: all, or each document's nearest only. ``shared``:
    :func:`shared_buckets`; ``groups``: (id, grp) of documents not alone in
    their group."""
    entries = shared.select("bucket", "id").join(groups, "id", "left").withColumn("grp", F.coalesce("grp", "id"))
    mixed = entries.groupBy("bucket").agg(F.min("grp").alias("x"), F.max("grp").alias("y"), F.count("*").alias("n")) \
        .where("x < y").select("bucket", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    rows = entries.join(mixed, "bucket") \
        .withColumn("side", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("bucket", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"),
                "side", "id", "grp").join(classes.select("id", "n_shingles", "signature", "parities"), "id")
    pairs = rows.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high", "grp") \
        .mapInArrow(_close_pairs(nearest), "a long, b long, apart long")
    if nearest:
        pairs = pairs.groupBy("a").agg(F.min(F.struct("apart", "b")).alias("m")).select("a", F.col("m.b").alias("b"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _groups(links: DataFrame) -> DataFrame:
    """(id, grp) with the smallest id of each connected piece of (a, b)."""
    found = connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    return found.select(F.col("noeud").alias("id"), F.col("composante").alias("grp"))


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after joining those that the links (a, b) connect."""
    grouped = lambda side: groups.select(F.col("id").alias(side), F.col("grp").alias(f"grp_{side}"))
    between = links.join(grouped("a"), "a", "left").join(grouped("b"), "b", "left")
    ends = between.select(F.coalesce("grp_a", "a").alias("a"), F.coalesce("grp_b", "b").alias("b"))
    whole = stored(_groups(ends).select(F.col("id").alias("grp"), F.col("grp").alias("whole")), "groups")
    known = groups.unionByName(whole.select(F.col("grp").alias("id"), "grp")).distinct()
    return stored(known.join(whole, "grp", "left").groupBy("id")
                  .agg(F.min(F.coalesce("whole", "grp")).alias("grp")), "groups")


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document.

    ``component_id`` is the smallest ``doc_id`` that links lead to, and
    ``kept`` marks that document. Texts without words (null, empty or blank)
    have no shingles and stay alone. Repeated rows stay repeated. An empty
    table gives an empty result.
    """
    sketch = stored(sketches(documents), "sketches")
    classes = stored(
        sketch.where("n_shingles > 0").groupBy("n_shingles", "set_sum", "set_xor")
        .agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"),
             F.first("parities").alias("parities")), "classes")
    shared = stored(shared_buckets(classes), "buckets")
    links = stored(confirmed(stored(_first_partners(shared), "pairs"), documents), "links")
    groups = stored(_groups(links), "groups")
    few = classes.count() // FEW_LINKS
    while links.count() > few:
        pairs = stored(_pairs_between(classes, shared, groups, nearest=True), "pairs")
        links = stored(confirmed(pairs, documents), "links")
        groups = _merged(groups, links)
    pairs = stored(_pairs_between(classes, shared, groups, nearest=False), "pairs")
    groups = _merged(groups, stored(confirmed(pairs, documents), "links"))
    named = classes.join(groups, "id", "left") \
        .select("n_shingles", "set_sum", "set_xor", F.coalesce("grp", "id").alias("component_id"))
    return sketch.drop("signature", "parities").join(named, ["n_shingles", "set_sum", "set_xor"], "left") \
        .withColumn("component_id", F.coalesce("component_id", "doc_id")) \
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all documents of a folder of tables."""
    return near_duplicate_groups(read(spark, root, "documents"))


def first_copies(documents: DataFrame) -> DataFrame:
    """One row of each group of near copies, with all columns. Rows are told
    apart by a number of their own: copies in rows that share a ``doc_id`` or
    have none are found too, and other texts with that ``doc_id`` stay."""
    row = free_name(documents, "row")
    numbered = stored(documents.withColumn(row, F.monotonically_increasing_id()), "numbered")
    others = near_duplicate_groups(numbered.select(F.col(row).alias("doc_id"), "text")).where("not kept") \
        .select(F.col("doc_id").alias(row))
    return numbered.join(others, row, "left_anti").select(documents.columns)
