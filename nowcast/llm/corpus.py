"""Reading the text tables, their words, and keeping a step's result for the steps after it."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nowcast.session import checkpoint_root, use_utc

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored text table, with the columns that its files declare."""
    use_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text of a row; a missing text counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text: its maximal runs of characters that are not white space."""
    return F.array_remove(F.split(text, SPACE), "")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once to the shared checkpoint folder and read back.

    Later steps then read the result instead of computing it again, also after an executor
    was lost.  Each call writes a folder of its own, so no other reader is disturbed.
    """
    spark = rows.sparkSession
    path = f"{checkpoint_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


#: Longer texts are not drawn into a sample for fitting, so that its size is bounded.
LONGEST_FITTED = 50_000


def labelled_sample(docs: DataFrame, labels: DataFrame, kind: str, most: int) -> tuple[dict[int, int], pa.Table]:
    """How many labelled documents there are of each ``kind``, and whole texts (``text``, ``kind``) of up to ``most`` of each.

    Those with the lowest hash of their ``doc_id`` are drawn.  Only ids are joined and ranked;
    texts are read for the drawn ids alone.
    """
    known = docs.select("doc_id").distinct().join(labels.where(F.col(kind).isNotNull()).select("doc_id", F.col(kind).cast("int").alias("kind")), "doc_id")
    counts = {row["kind"]: row["count"] for row in known.groupBy("kind").count().collect()}
    rank = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("doc_id"), "doc_id"))
    drawn = F.broadcast(known.withColumn("rank", rank).where(F.col("rank") <= most).select("doc_id", "kind"))
    texts = docs.select("doc_id", whole_text().alias("text")).where(F.char_length("text") <= LONGEST_FITTED).join(drawn, "doc_id")
    return counts, texts.groupBy("doc_id", "kind").agg(F.min("text").alias("text")).orderBy("kind", "doc_id").select("text", "kind").toArrow()
