"""Exact de-duplication by content-defined chunk recipes, in built-in DataFrame operations only.

A text is cut where its own content says so, each distinct chunk gets one verified
identifier, and two texts are equal if their ordered identifier lists (recipes) are equal.
Only digests and identifiers are shuffled, never a text, so long documents stay where they
were read.

Texts count as equal when they agree after each run of white space became one space.

Defined cases: a missing text equals an empty one.  Of equal texts the row with the
smallest ``doc_id`` stays; a missing ``doc_id`` comes last.  If that ``doc_id`` is repeated,
one of its rows stays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nowcast.llm.corpus import SPACE, read_corpus, stored, whole_text

#: A chunk ends after 512 characters or more, at the first "e" or "a" that ends a word and
#: has "n", "r", "s" or "t" before it; after 4096 characters it ends anyway.  An insertion
#: therefore moves only the cuts near it.
CHUNK = r"(?s).{512,4095}?[nrst][ea](?= )|.{1,4096}"


def normalised(text: Column) -> Column:
    """The text with each run of white space replaced by one space.

    The pattern runs only over texts that hold more than single spaces and line feeds.
    """
    lined = F.replace(text, F.lit("\n"), F.lit(" "))
    other = reduce(Column.__or__, [F.contains(lined, F.lit(s)) for s in ("  ", "\t", "\r", "\v", "\f")])
    return F.when(other, F.regexp_replace(lined, SPACE, " ")).otherwise(lined)


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_sha256`` and ``chunks`` (the digests of the text's chunks, in order)."""
    return docs.select("doc_id", normalised(whole_text()).alias("text")).select(
        "doc_id",
        F.sha2("text", 256).alias("text_sha256"),
        F.transform(F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)), _digest).alias("chunks"),
    )


def chunk_store(chunks: DataFrame) -> DataFrame:
    """One row per distinct chunk digest, with a compact identifier that no other chunk has.

    The identifier is the digest's 64-bit hash and a number, which is above 1 only where
    chunks share that hash.
    """
    same_hash = Window.partitionBy("hash").orderBy("chunk")
    return (
        chunks.groupBy("chunk")
        .agg(F.count("*").alias("uses"))
        .withColumn("hash", F.xxhash64("chunk"))
        .withColumn("id", F.struct("hash", F.row_number().over(same_hash).alias("n")))
        .select("chunk", "id", "uses")
    )


def recipes(prints: DataFrame) -> DataFrame:
    """Each different row once: ``doc_id``, ``text_sha256``, ``n_rows`` and ``recipe``, the ordered chunk identifiers."""
    placed = prints.select("doc_id", "text_sha256", F.posexplode_outer("chunks").alias("at", "chunk"))
    store = chunk_store(placed.where("chunk IS NOT NULL").select("chunk"))
    return (
        placed.join(store, "chunk", "left")
        .groupBy("doc_id", "text_sha256")
        .agg(
            F.count_if(F.coalesce(F.col("at"), F.lit(0)) == 0).alias("n_rows"),
            F.sort_array(F.collect_set(F.when(F.col("at").isNotNull(), F.struct("at", "id")))).alias("placed"),
        )
        .select("doc_id", "text_sha256", "n_rows", F.transform("placed", lambda p: p["id"]).alias("recipe"))
    )


def equal_texts(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    A text that a third of all rows share is counted before the shuffle, and adaptive
    execution splits its rows when they meet their group again.
    """
    rows = recipes(stored(fingerprints(docs), "fingerprints"))
    groups = rows.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.sum("n_rows").alias("group_size"))
    return (
        rows.join(groups, "recipe")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n_rows").cast("int"))))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
            "text_sha256",
        )
    )


def drop_equal_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, and their own columns."""
    kept = equal_texts(docs.select("doc_id", "text")).where("kept").select("doc_id", "text_sha256")
    rows = docs.select(
        F.col("doc_id").alias("_id"), F.sha2(normalised(whole_text()), 256).alias("_sha"), F.struct("*").alias("row")
    )
    # Rows with the same doc_id and text are the same document: the first of them stands for all.
    first = Window.partitionBy("_id", "_sha").orderBy("_sha")
    return (
        rows.join(kept, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_sha") == F.col("text_sha256")), "left_semi")
        .withColumn("_n", F.row_number().over(first))
        .where("_n = 1")
        .select("row.*")
    )


def document_equal_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of all documents with an equal text."""
    return equal_texts(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
