"""Near-duplicate embeddings by lattice hashing, verified by cosine.

* Random rotations cut each unit vector into 16-dimensional parts, one for each table.  A
  part is decoded to the nearest point of the lattice E8 x E8, and the cells next to it that
  lie nearest are probed too.  Vectors of one label that share a cell are compared.
* A bucket's leader gathers the vectors within half the largest angle of a link.  Such a ball
  needs no comparisons: any two of its members are linked.  So a large group of copies costs
  one comparison for each copy.
* What lies in different balls is compared in blocks of bounded size.  A pair counts in the
  smallest of the buckets that it shares, so it counts once, and no pairs are written.

Two vectors just at the threshold of 0.93 meet with a probability of about 0.999, closer ones
nearly always.

Defined cases: a vector that is null, empty or zero, or that holds a null or a number that is
not finite, links with nothing, as do vectors without a label or of different lengths.  Equal
vectors of a label link with each other.  Repeated rows count as vectors of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nowcast.llm.corpus import read_corpus, stored
from nowcast.llm.near_duplicates import connected
from nowcast.llm.text_features import mixed

SIMILAR = 0.93
#: Vectors this close to one leader are linked with each other.
IN_BALL = float(np.cos(np.arccos(SIMILAR) / 2)) + 1e-9
TABLES, PART = 16, 16
#: Lattice points in each half of a part: the nearest one and the next.
PROBES = 2
#: Distance of the lattice's coordinates for vectors of 64 components; parts of longer vectors are shorter.
SCALE = 0.22
#: Vectors decoded at once: 4 million distances to neighbouring lattice points.
SKETCHED = 500
#: Vectors of a bucket in a slice; two slices are compared in one task.
SLICE = 1_000


@lru_cache(maxsize=1)
def lattice_steps() -> np.ndarray:
    """The 240 steps from a point of E8 to its nearest neighbours."""
    whole = [np.eye(8)[i] * a + np.eye(8)[j] * b for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    half = [np.array(signs) / 2 for signs in product((1, -1), repeat=8) if np.prod(signs) > 0]
    return np.array(whole + half)


def _even_point(x: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates of even sum."""
    point = np.rint(x)
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    rest = (x - point)[odd]
    worst = np.abs(rest).argmax(axis=1)
    point[odd, worst] += np.where(rest[np.arange(len(odd)), worst] >= 0, 1, -1)
    return point


def lattice_points(x: np.ndarray) -> np.ndarray:
    """For each row of 8 numbers the nearest point of E8, then its neighbours that lie nearest."""
    whole, half = _even_point(x), _even_point(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    point = np.where(nearer[:, None], whole, half)
    order = np.argsort(-((x - point) @ lattice_steps().T), axis=1, kind="stable")[:, : PROBES - 1]
    return np.concatenate([point[:, None], point[:, None] + lattice_steps()[order]], axis=1)


@lru_cache(maxsize=8)
def _rotations(size: int) -> np.ndarray:
    """For vectors of ``size`` components, an orthonormal projection to the part of each table."""
    random = np.random.default_rng(size)
    width = -(-max(size, PART) // PART) * PART
    columns = [np.linalg.qr(random.normal(size=(width, width)))[0] for _ in range(-(-TABLES * PART // width))]
    return np.concatenate(columns, axis=1)[:size, : TABLES * PART]


def cells(units: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """The buckets of each unit vector: ``PROBES`` squared in each table; vectors of another ``kind`` have others."""
    n, size = units.shape
    parts = units @ _rotations(size) / (SCALE * np.sqrt(64 / max(size, PART)))
    points = (2 * lattice_points(parts.reshape(-1, 8))).astype(np.int64).view(np.uint64)
    hashed = np.zeros(points.shape[:2], dtype=np.uint64)
    for k in range(8):
        hashed = mixed(hashed * np.uint64(0x9E3779B97F4A7C15) + points[:, :, k] + np.uint64(1))
    hashed = hashed.reshape(n, TABLES, 2, PROBES)
    table = (np.arange(TABLES, dtype=np.uint64) + np.uint64(size * TABLES))[None, :, None, None]
    both = mixed(hashed[:, :, 0, :, None] * np.uint64(0xD6E8FEB86659FD93) + hashed[:, :, 1, None, :] + table)
    return mixed(both.reshape(n, -1) ^ kind.view(np.uint64)[:, None]).view(np.int64)


def comparable(vector: str, label: str) -> Column:
    """Whether a row has a label and a vector with a direction."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(label).isNotNull() & F.col(vector).isNotNull() & sound & F.exists(vector, lambda x: x != 0)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch["vector"]
        sizes = vectors.value_lengths().to_numpy()
        values, ends, kind = vectors.flatten().to_numpy(), np.cumsum(sizes), batch["kind"].to_numpy()
        units, buckets = np.empty(len(sizes), dtype=object), np.empty(len(sizes), dtype=object)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            x = values[(ends[rows] - size)[:, None] + np.arange(size)]
            x = x / np.abs(x).max(axis=1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            for at in range(0, len(x), SKETCHED):
                part = slice(at, at + SKETCHED)
                for row, unit, own in zip(rows[part], x[part], cells(x[part], kind[rows[part]])):
                    units[row], buckets[row] = unit.tobytes(), own
        columns = [pa.array(units, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays([batch["node"], batch["n"], *columns], ["node", "n", "unit", "buckets"])


def _cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.frombuffer(a.as_buffer()) @ np.frombuffer(b.as_buffer()) for a, b in zip(batch["own"], batch["other"])]
        yield pa.RecordBatch.from_arrays([batch["node"], batch["leader"], pa.array(found, pa.float64())], ["node", "leader", "cosine"])


def balls(places: DataFrame, vectors: DataFrame) -> DataFrame:
    """``node`` and its ``ball``: a leader close enough that all of its ball are linked, or else the node itself."""
    sizes = places.groupBy("bucket").count()
    rank = places.join(sizes, "bucket").groupBy("node").agg(F.struct(F.sum("count"), "node").alias("leader"))
    leaders = places.join(rank, "node").groupBy("bucket").agg(F.max("leader").alias("leader"))
    pairs = places.join(leaders, "bucket").where("node != leader.node").select("node", "leader").distinct()
    compared = (
        pairs.join(vectors.select("node", F.col("unit").alias("own")), "node")
        .join(vectors.select(F.col("node").alias("other_node"), F.col("unit").alias("other")), F.col("leader.node") == F.col("other_node"))
        .select("node", "leader", "own", "other")
        .mapInArrow(_cosines, f"node binary, leader {pairs.schema['leader'].dataType.simpleString()}, cosine double")
    )
    nearest = compared.where(F.col("cosine") >= IN_BALL).groupBy("node").agg(F.max("leader")["node"].alias("leader"))
    return vectors.select("node", "n").join(nearest, "node", "left").select("node", "n", F.coalesce("leader", "node").alias("ball"))


def _blocks(places: DataFrame) -> DataFrame:
    """``bucket``, ``node``, ``ball`` dealt to blocks (``bucket``, ``low``, ``high``) in which any two of different balls meet.

    The largest ball of a bucket meets all others, but is not compared with itself.
    """
    held = places.groupBy("bucket", "ball").count()
    buckets = held.groupBy("bucket").agg(F.max(F.struct("count", "ball")).alias("main"), F.sum("count").alias("n")).where("n > main.count")
    others = F.ceil((F.col("n") - F.col("main.count")) / SLICE)
    counted = buckets.select("bucket", F.col("main.ball").alias("main"), others.alias("others"), F.ceil(F.col("main.count") / SLICE).alias("mains"))
    in_main = F.col("ball") == F.col("main")
    own = F.when(in_main, F.col("others") + F.pmod(F.xxhash64("node"), "mains")).otherwise(F.pmod(F.xxhash64("node"), "others"))
    partners = F.when(in_main, F.col("others")).otherwise(F.col("others") + F.col("mains"))
    dealt = places.join(counted, "bucket").select(
        "bucket", "node", "ball", own.alias("slice"), F.explode(F.sequence(F.lit(0).cast("long"), partners - 1)).alias("partner")
    )
    return dealt.select("bucket", F.least("slice", "partner").alias("low"), F.greatest("slice", "partner").alias("high"), "slice", "node", "ball")


def _link_block(block: pa.Table) -> pa.Table:
    """For each linked node: how many vectors it links with that count in this block, and a node of its class here."""
    units = np.frombuffer(b"".join(block["unit"].to_pylist())).reshape(len(block), -1)
    bucket = block["bucket"][0].as_py()
    ball = np.unique(block["ball"].to_numpy(), return_inverse=True)[1]
    part, n = block["slice"].to_numpy(), block["n"].to_numpy()
    own = np.concatenate(block["buckets"].to_numpy()).reshape(len(block), TABLES, -1)
    linked = (units @ units.T >= SIMILAR) & (ball[:, None] != ball)
    if (part != part[0]).any():  # two slices: each is compared with itself elsewhere
        linked &= part[:, None] != part
    one, other = np.nonzero(np.triu(linked))
    first = np.ones(len(one), dtype=bool)
    for at in range(0, len(one), 20_000):
        a, b = own[one[at : at + 20_000]], own[other[at : at + 20_000]]
        before = (a[:, :, :, None] == b[:, :, None, :]) & (a < bucket)[:, :, :, None]
        first[at : at + 20_000] = ~before.any(axis=(1, 2, 3))
    one, other = one[first], other[first]
    links = np.bincount(one, weights=n[other], minlength=len(n)) + np.bincount(other, weights=n[one], minlength=len(n))
    label, before = np.arange(len(n)), None
    while before is None or (label != before).any():
        before = label.copy()
        np.minimum.at(label, one, before[other])
        np.minimum.at(label, other, before[one])
        label = label[label]
    found = np.flatnonzero(links)
    return pa.table({
        "node": block["node"].take(pa.array(found)),
        "leader": block["node"].take(pa.array(label[found])),
        "links": pa.array(links[found].astype(np.int64)),
    })


def link_vectors(rows: DataFrame, vector: str = "embedding", label: str = "label", id: str = "vec_id") -> DataFrame:
    """``id``, ``n_links`` (other rows linked directly) and ``component_id`` (smallest id that links reach) of every row."""
    content = F.struct(F.col(label).alias("l"), F.col(vector).cast("array<double>").alias("v"))
    node = F.when(comparable(vector, label), F.unhex(F.md5(F.to_json(content))))
    named = stored(rows.select(F.col(id).alias("id"), node.alias("node"), F.xxhash64(label).alias("kind"), content["v"].alias("vector")), "vectors")
    nodes = named.where("node IS NOT NULL").groupBy("node").agg(F.count("*").alias("n"), F.first("kind").alias("kind"), F.first("vector").alias("vector"))
    sketched = stored(nodes.mapInArrow(_sketch, "node binary, n long, unit binary, buckets array<bigint>"), "cells")

    places = sketched.select("node", F.explode(F.array_distinct("buckets")).alias("bucket"))
    shared = places.groupBy("bucket").count().where("count > 1").select("bucket")
    places = stored(places.join(shared, "bucket", "left_semi"), "places")
    ball = stored(balls(places, sketched), "balls")
    dealt = _blocks(places.join(ball.select("node", "ball"), "node")).join(sketched, "node")
    found = dealt.groupBy("bucket", "low", "high").applyInArrow(_link_block, "node binary, leader binary, links long")
    found = stored(found, "links")

    classes = connected(found.select("node", "leader").union(ball.select("node", "ball")).where("node != leader"))
    inside = ball.join(ball.groupBy("ball").agg(F.sum("n").alias("inside")), "ball").select("node", "inside")
    outside = found.groupBy("node").agg(F.sum("links").alias("outside"))
    known = inside.join(outside, "node", "left").join(classes, "node", "left").select(
        "node", (F.col("inside") - 1 + F.coalesce("outside", F.lit(0))).alias("n_links"), F.coalesce("label", "node").alias("label")
    )
    joined = named.select("id", "node").join(known, "node", "left")
    least = joined.where("label IS NOT NULL").groupBy("label").agg(F.min("id").alias("least"))
    return joined.join(least, "label", "left").select(
        F.col("id").alias(id),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("label").isNull(), F.col("id")).otherwise(F.col("least")).alias("component_id"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, class and representative of every stored embedding."""
    linked = link_vectors(read_corpus(spark, data_dir, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
