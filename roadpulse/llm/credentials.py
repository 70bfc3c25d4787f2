"""Credentials in documents, told apart by who owns copies of them.

A credential that stands in texts of many owners is an example that people copy
around; one that a single owner has looks live. Candidates are found by
patterns, and their digests are counted by distinct documents (repositories)
and sources (owners) over the whole corpus. Everything runs as DataFrame
expressions; digests, not the values, leave the text's row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import free_name, read, stored

WIDELY_OWNED = 3  # owners from which a value counts as a copied example

# Kind: pattern, group with the value, least characters of that group.
BASE_KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
# Tokens that carry their issuer's prefix, and signed web tokens.
MORE_KINDS = {
    "issued": (r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}"
               r"|AIza[A-Za-z0-9_-]{35}|eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,})", 0, 16),
}
KINDS = BASE_KINDS | MORE_KINDS


def _spans(text: Column, kind: str) -> Column:
    """Array of (start, rank, kind, stop, value) of a kind's matches. What lies
    between matches, as split() gives it, says where each one starts."""
    pattern, group, least = KINDS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = (lambda m: F.regexp_extract(m, pattern, group)) if group else (lambda m: m)
    starts = F.aggregate(
        F.zip_with(F.split(text, pattern, -1), found, lambda gap, m: F.struct(
            F.char_length(gap).alias("gap"), F.coalesce(F.char_length(m), F.lit(0)).alias("size"))),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")),
        lambda acc, x: F.struct((acc["at"] + x["gap"] + x["size"]).alias("at"),
                                F.concat(acc["starts"], F.array(acc["at"] + x["gap"])).alias("starts")),
        lambda acc: acc["starts"])
    rank = list(KINDS).index(kind)
    spans = F.filter(
        F.transform(F.zip_with(found, F.slice(starts, 1, F.size(found)), lambda m, at: F.struct(m.alias("m"), at.alias("at"))),
                    lambda x: F.struct(x["at"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                                       (x["at"] + F.char_length(x["m"])).alias("stop"), value(x["m"]).alias("value"))),
        lambda x: F.char_length(x["value"]) >= least)
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,stop:int,value:string>>")
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(none)


def candidates(documents: DataFrame) -> DataFrame:
    """(doc_id, source, digest, found) of every document. ``found`` lists its
    candidates by start as (start, rank, kind, stop, value), positions in
    characters and the value as its SHA-256 digest. ``digest`` is a 64-bit hash
    of the text: rows with the same text have the same candidates, whether or not
    they have the same id or any. Null texts are empty."""
    text = F.coalesce("text", F.lit(""))
    found = F.array_sort(F.concat(*(_spans(text, kind) for kind in KINDS)))
    digested = F.transform(found, lambda x: x.withField("value", F.sha2(x["value"], 256)))
    return documents.select(F.col("doc_id").cast("long"), "source", F.xxhash64("text").alias("digest"), digested.alias("found"))


def ownership(found: DataFrame) -> DataFrame:
    """(value, repositories, owners): how many documents and sources have each
    value. Counting per owner first keeps a value that is everywhere from
    meeting in one task. A null source counts as one owner."""
    values = found.select("doc_id", F.coalesce("source", F.lit("")).alias("source"),
                          F.explode(F.array_distinct("found.value")).alias("value")).distinct()
    return values.groupBy("value", "source").count() \
        .groupBy("value").agg(F.sum("count").alias("repositories"), F.count("*").alias("owners"))


def classified(documents: DataFrame) -> DataFrame:
    """:func:`candidates` with ``live``: the digests that fewer than
    ``WIDELY_OWNED`` sources have. Repeated rows stay repeated."""
    found = stored(candidates(documents), "candidates")
    few = ownership(found).where(F.col("owners") < WIDELY_OWNED).select("value")
    live = found.select("digest", F.explode("found.value").alias("value")).distinct().join(few, "value") \
        .groupBy("digest").agg(F.collect_list("value").alias("live"))
    return found.join(live, "digest", "left") \
        .withColumn("live", F.coalesce("live", F.array().cast("array<string>")))


def _listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")


def credential_scan(spark: SparkSession, root: str) -> DataFrame:
    """Candidates of every document, counted by kind and by ownership."""
    found = F.col("found")
    of_kind = lambda kind: F.size(F.filter(found, lambda x: x["kind"] == kind)).cast("long")
    live = F.size(F.filter(found, lambda x: F.array_contains("live", x["value"]))).cast("long")
    return classified(read(spark, root, "documents")).select(
        "doc_id", *(of_kind(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(_listed(F.filter(found, lambda x: x["rank"] < len(BASE_KINDS))), 256).alias("base_sha256"),
        _listed(found).alias("spans"), live.alias("n_live"), (F.size(found) - live).alias("n_copied"))


def without_live_credentials(documents: DataFrame, mask: str = "[credential]") -> DataFrame:
    """Documents with live-looking credentials masked in their text. Copied
    examples stay, as do all other columns."""
    digest, spans = free_name(documents, "digest"), free_name(documents, "spans")
    live = F.filter("found", lambda x: F.array_contains("live", x["value"]))
    masked = classified(documents).select(F.col("digest").alias(digest), live.alias(spans)) \
        .where(F.size(spans) > 0).dropDuplicates([digest])
    text = F.col("text")
    # Spans are in order of their start and may overlap; each adds what lies
    # between it and the furthest end so far.
    done = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, x: F.struct(
            F.greatest(acc["at"], x["stop"]).alias("at"),
            F.when(x["start"] < acc["at"], acc["out"]).otherwise(
                F.concat(acc["out"], F.substring(text, acc["at"] + 1, x["start"] - acc["at"]), F.lit(mask))).alias("out")),
        lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.char_length(text))))
    return documents.withColumn(digest, F.xxhash64("text")).join(masked, digest, "left") \
        .withColumn("text", F.when(F.col(spans).isNull(), text).otherwise(done)).select(documents.columns)
