"""From raw documents to a tokenised training mixture.

``STAGES`` names the steps in order.  Each takes ``(spark, docs, data_dir)`` and returns the
documents that go on, with their own columns; the last returns the token ids.  Every stage's
result is written before the next one reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nowcast.llm import byte_bpe, exact_dedup, mixing, near_duplicates, quality_rules
from nowcast.llm.corpus import read_corpus, stored


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are too short, too repetitive or not prose."""
    return quality_rules.keep_sound(docs)


def drop_equal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_dedup.drop_equal_texts(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each class of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that small sources gain weight, in random order."""
    return mixing.mix(docs)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``n_tokens`` of every document of the mixture, in random order again.

    Long texts take another way through the encoder, so each row carries its random place.
    """
    place = F.xxhash64(F.monotonically_increasing_id(), "doc_id").alias("place")
    placed = docs.select(F.struct("doc_id", place).alias("doc_id"), "text")
    encoded = byte_bpe.encode(placed, byte_bpe.read_ranks()).select("doc_id.*", "ids")
    return (
        encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))
        .repartition("place")
        .sortWithinPartitions("place")
        .drop("place")
    )


STAGES = [
    ("quality rules", filter_quality),
    ("exact dedup", drop_equal),
    ("near-duplicate removal", drop_similar),
    ("mixing", mix_sources),
    ("tokenising", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
