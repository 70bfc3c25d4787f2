"""Document fingerprints that keep every shingle hash below a fixed fraction.

The share of hashes kept is the same for all texts, so fingerprints of texts of
very unequal lengths compare, and the fingerprint of joined texts is the union
of theirs. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm.tables import read, stored

SHINGLE_WORDS = 5
KEPT_SHARE = 4  # one hash in so many is kept
_RANGE = 1 << 32


def word_hashes(text: Column) -> Column:
    return F.transform(F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != ""), lambda w: F.xxhash64(w))


def shingle_hashes(words: Column) -> Column:
    """32-bit hashes of all five-word shingles of an array of word hashes; a
    shorter text is one shingle, one without words has none."""
    shingles = F.when(F.size(words) == 0, F.array().cast("array<bigint>")) \
        .when(F.size(words) < SHINGLE_WORDS, F.array(F.xxhash64(words))) \
        .otherwise(F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))), lambda i: F.xxhash64(
            *(F.get(words, i + k) for k in range(SHINGLE_WORDS)))))
    return F.transform(shingles, lambda h: F.shiftrightunsigned(h, 32))


def kept(hashes: Column, below: Column) -> Column:
    """The fingerprint: sorted distinct hashes below the fixed share. If none
    is, the smallest hash stands for the text."""
    smallest = F.filter(F.array(F.array_min(hashes)), lambda h: h.isNotNull())
    return F.array_sort(F.array_distinct(F.when(F.size(below) > 0, below).otherwise(smallest)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity; two texts without words are alike."""
    both, either = F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))
    return F.when(either == 0, 1.0).otherwise(both / either)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has."""
    return F.when(F.size(a) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def fingerprinted(documents: DataFrame, text: str = "text", name: str = "sketch") -> DataFrame:
    """Add the fingerprint of a text column as a sorted array of integers."""
    # Arrays used more than once get a column each, so that they are made once.
    return documents.withColumn("_words", word_hashes(F.coalesce(text, F.lit("")))) \
        .withColumn("_hashes", shingle_hashes(F.col("_words"))) \
        .withColumn("_below", F.filter("_hashes", lambda h: h < _RANGE // KEPT_SHARE)) \
        .withColumn(name, kept(F.col("_hashes"), F.col("_below"))).drop("_words", "_hashes", "_below")


def written(sketch: Column) -> Column:
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.hex(h))), ",")


def neighbours(ids: DataFrame) -> DataFrame:
    """Add ``next_id`` to distinct ``doc_id``: the next smaller one; after the
    smallest comes the largest. Ranges of ids are numbered apart, and only
    their first ids meet."""
    count = int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = stored(ids.repartitionByRange(count, F.desc("doc_id")).withColumn("_range", F.spark_partition_id()), "ids")
    firsts = ranges.groupBy("_range").agg(F.max("doc_id").alias("_first"))
    everything = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = firsts.select("_range", F.coalesce(
        F.lead("_first").over(Window.orderBy("_range")), F.max("_first").over(everything)).alias("_after"))
    own = Window.partitionBy("_range").orderBy(F.desc("doc_id"))
    return ranges.withColumn("_next", F.lead("doc_id").over(own)).join(following, "_range") \
        .withColumn("next_id", F.coalesce("_next", "_after")).drop("_range", "_next", "_after")


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, whose last
    third is the beginning of the next document, and how alike they are."""
    documents = read(spark, root, "documents").where("doc_id is not null") \
        .select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    sizes = documents.groupBy("doc_id").agg(F.max(F.char_length("text")).alias("n_chars"))
    order = neighbours(sizes).select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("before"),
                                     F.floor(F.col("n_chars") / 3).cast("int").alias("wanted"))
    begun = fingerprinted(documents.join(order, "doc_id"), name="next_sketch").groupBy(F.col("before").alias("doc_id")) \
        .agg(F.first(F.struct(F.expr("substring(text, 1, wanted)").alias("head"), "next_sketch", "wanted")).alias("n"))
    edited = documents.join(begun, "doc_id").select(
        "doc_id", "text", F.char_length("text").alias("n_chars"), "n.next_sketch",
        F.expr("concat(substring(text, 1, char_length(text) - n.wanted), n.head)").alias("edited"))
    both = fingerprinted(fingerprinted(edited), "edited", "edited_sketch")
    return both.select(
        "doc_id", F.col("n_chars").cast("long"), F.sha2("edited", 256).alias("edited_sha256"),
        written(F.col("sketch")).alias("fingerprint"), written(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
