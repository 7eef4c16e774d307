"""Mixing sources to target weights by Poisson replication.

Every document is repeated k times, where k follows a Poisson distribution whose mean is
the repetition rate of its source.  The uniform number behind k is a hash of the seed and
the document, so a rerun or a recomputed partition draws the same mixture, and no task
needs to know what another has drawn.

Defined cases: a missing source is a source of its own; a source without text, or with
weight 0, contributes nothing.  Rows that agree in ``doc_id`` and source get the same count.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nowcast.llm.corpus import read_corpus, whole_text

SEED = 17
#: Without explicit weights a source weighs as its size to this power: below 1 small sources gain.
FLATTENING = 0.5
#: The rates table is broadcast up to this many sources (a few MB) and joined by shuffle beyond.
MOST_SOURCES_TO_BROADCAST = 10_000
#: A larger mean is drawn as a sum of equal parts, each at most this large.
LARGEST_PART = 16.0


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """``source``, ``bytes`` and ``rate``: mean repetitions that give each source its weight in an output as large as the input.

    ``weights`` maps a source to its relative weight; sources that it does not name get none.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.octet_length(whole_text())).alias("bytes"))
    if weights is None:
        weight = F.pow(F.col("bytes"), F.lit(FLATTENING))
    else:
        named = [F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))]
        by_name = F.create_map(*named) if named else F.create_map().cast("map<string,double>")
        weight = F.coalesce(F.when(F.col("source").isNotNull(), F.get(F.array(by_name[F.col("source")]), F.lit(0))), F.lit(0.0))
    sized = sizes.withColumn("weight", weight)
    total = sized.agg(F.sum("bytes").alias("all_bytes"), F.sum("weight").alias("all_weights"))
    rate = F.col("weight") / F.col("all_weights") * F.col("all_bytes") / F.col("bytes")
    return sized.join(F.broadcast(total)).select(
        "source",
        "bytes",
        F.when((F.col("bytes") > 0) & (F.col("all_weights") > 0), rate).otherwise(0.0).alias("rate"),
    )


def _distribution(mean: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... of a Poisson variable, until the rest is below double precision."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("cdf"))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(state["cdf"], F.array(F.element_at(state["cdf"], -1) + p)).alias("cdf"))

    longest = F.ceil(mean + 12 * F.sqrt(mean) + 12).cast("int")
    return F.aggregate(F.sequence(F.lit(1), longest), start, add, lambda state: state["cdf"])


def _uniform(*keys: Column) -> Column:
    """A number strictly between 0 and 1 from the top 52 bits of a hash of ``keys``."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + F.lit(0.5)) / F.lit(2.0**52)


def replicate(docs: DataFrame, weights: Mapping[str, float] | None = None, seed: int = SEED) -> DataFrame:
    """``row`` (the document as a struct) and ``copy`` (from 1), in random order over random partitions."""
    rates = (
        repetition_rates(docs, weights)
        .where("rate > 0")
        .withColumn("parts", F.ceil(F.col("rate") / LARGEST_PART).cast("int"))
        .select(F.col("source").alias("name"), "parts", _distribution(F.col("rate") / F.col("parts")).alias("cdf"))
    )
    if rates.limit(MOST_SOURCES_TO_BROADCAST + 1).count() <= MOST_SOURCES_TO_BROADCAST:
        rates = F.broadcast(rates)
    rows = docs.select(F.struct("*").alias("row"))

    def drawn(part: Column) -> Column:
        u = _uniform(F.lit(seed), part, F.col("row.doc_id"), F.col("row.source"))
        return F.size(F.filter("cdf", lambda below: below < u))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("parts")), F.lit(0), lambda n, part: n + drawn(part))
    place = F.xxhash64(F.lit(seed), F.col("row.doc_id"), F.col("copy"), F.lit("place"))
    return (
        rows.join(rates, F.col("row.source").eqNullSafe(F.col("name")))
        .select("row", copies.alias("copies"))
        .where("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .withColumn("place", place)
        .repartition("place")
        .sortWithinPartitions("place")
        .select("row", "copy")
    )


def mix(docs: DataFrame, weights: Mapping[str, float] | None = None, seed: int = SEED) -> DataFrame:
    """The mixture as documents: the columns of ``docs``, each row as often as drawn."""
    return replicate(docs, weights, seed).select("row.*")


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shuffled training mixture of all documents, small sources raised."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "source", "lang", "text")
    return replicate(docs).select("row.doc_id", "copy", "row.source", "row.lang", "row.text")
