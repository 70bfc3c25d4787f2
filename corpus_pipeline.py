"""Clean a corpus of documents for training, stage by stage.

Each stage takes (spark, docs, root) and works on all documents that the stage
before it kept; ``root`` is the folder with the corpus's tables. All but the last
return documents with the columns they came with. Between stages the documents
are written as Parquet to the folder in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roadpulse.llm import credentials, decontamination, near_duplicates, packing, text_quality
from roadpulse.llm.tables import read, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    return text_quality.accepted_documents(docs, read(spark, root, "labels"))


def keep_first_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.first_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_leaks(docs, read(spark, root, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask live-looking credentials in the texts."""
    return credentials.without_live_credentials(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the documents and place them in sequences of 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    return packing.packed(stored(packing.token_pieces(docs, tokenizer), "pieces"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_first_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_credentials),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
