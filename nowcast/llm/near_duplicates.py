"""Near-duplicate documents by improved consistent weighted sampling over TF-IDF word shingles.

* A document is the multiset of its 5-word shingles.  Repeats count as elements of their
  own; a shingle in more than a tenth of all documents weighs less than others, down to half.
  A group of copies counts about once in that share, however large it is, so its own size
  does not make the words that its members share weigh less than their edits.
* Each document draws samples that two documents share with a probability equal to their
  weighted Jaccard similarity.  Bands of samples put similar documents into common buckets.
* Each bucket is compared with one leader, and every link is verified by the exact weighted
  Jaccard similarity.  That similarity's complement is a metric, so distances to the leader
  settle most other pairs of the bucket.  Nodes with pairs left open are compared in blocks of
  bounded size, which give only the links that connect them.  No bucket is capped.
* Linked documents form classes.

Defined cases: documents with the same shingles are collapsed before any comparison, however
many they are.  Texts of one to four words are one shingle.  Missing texts and texts without
words are like nothing else, each a class of its own.  The class id is the smallest
``doc_id`` in the class.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nowcast.llm.corpus import read_corpus, stored, whole_text
from nowcast.llm.text_features import blocks, mixed, prefix_sums

SHINGLE = 5
SIMILAR = 0.8
BANDS, ROWS = 14, 4
#: Hash buckets in which document frequencies are counted.
FREQUENCY_BITS = 16
#: Shingles in a smaller share of the documents have full weight; no weight is below LEAST_WEIGHT.
COMMON, LEAST_WEIGHT = 0.1, 0.5
#: Each band's buckets are counted in this many bits, to tell how many copies a document has.
COPY_BITS = 12
#: What one document adds to a frequency, divided by its copies; whole numbers add up alike in any order.
UNIT = 1 << 30
#: Copies with edits spread over a few buckets, so a group adds up to this many units, which never count as common.
LARGEST_GROUP = 4
#: Rows of random draws; shingles choose theirs by hash.
DRAWS = 1 << 16

#: Nodes of a bucket, and bytes of their elements, in a slice; two slices are compared in one task.
SLICE_NODES, SLICE_BYTES = 1_000, 8_000_000


def shingle_sets(texts: list[str]) -> Iterator[np.ndarray]:
    """For each text its elements, sorted: 32 bits each, of which the upper 16 are the shingle's frequency bucket."""
    for _, codes, ends in blocks(texts):
        codes = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
        space = (codes == 32) | ((codes >= 9) & (codes <= 13))
        edge = np.ones(len(codes) + 1, dtype=bool)
        edge[1:-1] = space[1:] != space[:-1]
        edge[ends] = True
        cuts = np.flatnonzero(edge)
        word = ~space[cuts[:-1]] if len(codes) else np.empty(0, dtype=bool)
        starts, stops = cuts[:-1][word], cuts[1:][word]
        sums, inverses = prefix_sums(codes)
        words = mixed((sums[stops] - sums[starts]) * inverses[starts])
        first = np.searchsorted(starts, np.concatenate([[0], ends]))
        sums, inverses = prefix_sums(words)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            width = min(SHINGLE, b - a)
            if width == 0:
                yield np.empty(0, dtype=np.uint32)
                continue
            shingles = np.sort(mixed((sums[a + width : b + 1] - sums[a : b + 1 - width]) * inverses[a : b + 1 - width]))
            bucket = shingles >> np.uint64(48) << np.uint64(16)
            # The n-th occurrence of a shingle is an element of its own, so weights need no counts.
            run = np.concatenate([[True], shingles[1:] != shingles[:-1]])
            index = np.arange(len(run))
            nth = index - np.maximum.accumulate(np.where(run, index, 0))
            rest = mixed(shingles + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
            yield np.unique((bucket | rest).astype(np.uint32))


def document_key() -> Column:
    """Tells documents apart and orders them by ``doc_id``, a missing one last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.xxhash64(whole_text()).alias("text"))


def shingled(docs: DataFrame) -> DataFrame:
    """``key``, ``node`` (a digest of its elements; null without words), ``elements`` and ``slots`` of each row.

    ``slots`` are the first bits of the row's bucket in each band when all shingles weigh alike.
    """
    alike = np.ones(1 << FREQUENCY_BITS)

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, slots = [], []
            for elements in shingle_sets(batch["text"].to_pylist()):
                sets.append(elements.tobytes())
                slots.append((band_keys(elements, alike).view(np.uint64) >> np.uint64(64 - COPY_BITS)).astype(np.uint32).tobytes())
            nodes = [hashlib.md5(elements).digest() if elements else None for elements in sets]
            columns = [pa.array(nodes, pa.binary()), pa.array(sets, pa.binary()), pa.array(slots, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch["key"], *columns], ["key", "node", "elements", "slots"])

    rows = docs.select(document_key().alias("key"), whole_text().alias("text"))
    return rows.mapInArrow(shingle, f"key {rows.schema['key'].dataType.simpleString()}, node binary, elements binary, slots binary")


def _arrays(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """The elements of each row, without copying them."""
    return [np.frombuffer(elements.as_buffer(), dtype=np.uint32) for elements in column]


def _added_up(rows: DataFrame, size: int, count: Callable[[pa.RecordBatch, np.ndarray], None]) -> np.ndarray:
    """The sum of ``size`` whole numbers over all ``rows``; ``count`` adds a batch's share to them."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            count(batch, total)
        yield pa.RecordBatch.from_pydict({"counts": pa.array([total.tobytes()], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for counts in batch["counts"]:
                total += np.frombuffer(counts.as_buffer(), dtype=np.int64)
        yield pa.RecordBatch.from_pydict({"counts": pa.array([total.tobytes()], pa.binary())})

    # Half a megabyte from each task, added up in a few tasks before the sum reaches the Spark driver.
    parts = rows.mapInArrow(each, "counts binary").repartition(8).mapInArrow(add, "counts binary")
    return sum((np.frombuffer(row.counts, dtype=np.int64) for row in parts.collect()), np.zeros(size, dtype=np.int64))


def _places(slots: pa.Array) -> np.ndarray:
    """For each row, where its slot of each band stands in the counts of all bands."""
    return np.array(_arrays(slots), dtype=np.int64).reshape(-1, BANDS) + (np.arange(BANDS) << COPY_BITS)


def shingle_weights(rows: DataFrame) -> np.ndarray:
    """The inverse document frequency of every frequency bucket, scaled to at most 1, over all ``rows`` of ``shingled``.

    A row counts as one divided by the rows in its fullest slot.  Nearly every copy shares a
    slot with a good part of its group, so the group as a whole counts as a few documents.
    """
    size = 1 << FREQUENCY_BITS

    def count_slots(batch: pa.RecordBatch, total: np.ndarray) -> None:
        total += np.bincount(_places(batch["slots"]).ravel(), minlength=len(total))

    filled = _added_up(rows.select("slots"), BANDS << COPY_BITS, count_slots)

    def count_shingles(batch: pa.RecordBatch, total: np.ndarray) -> None:
        units = UNIT // filled[_places(batch["slots"])].max(axis=1, initial=1)
        for elements, unit in zip(_arrays(batch["elements"]), units):
            held = elements >> np.uint32(16)
            total[held[np.diff(held, prepend=np.uint32(size)) != 0]] += unit
            total[size] += unit

    total = _added_up(rows.select("elements", "slots"), size + 1, count_shingles)
    share = np.maximum(total[:size], LARGEST_GROUP * UNIT) / max(total[size], LARGEST_GROUP * UNIT)
    return np.clip(np.log(np.minimum(share, 1.0)) / np.log(COMMON), LEAST_WEIGHT, 1.0)


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, ...]:
    """r ~ Gamma(2, 1), log c with c ~ Gamma(2, 1), b ~ U(0, 1), and the sampling value at weight 1."""
    random = np.random.default_rng(20)
    shape = (DRAWS, BANDS * ROWS)
    r = random.gamma(2.0, size=shape).astype(np.float32)
    c = np.log(random.gamma(2.0, size=shape)).astype(np.float32)
    b = random.random(size=shape, dtype=np.float32)
    return r, c, b, c + r * b - r


def band_keys(elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The document's bucket in each band.

    A sample is the element with the smallest value log c - r (t - b) - r, where
    t = floor(log(weight) / r + b); equal smallest values mean equal samples.
    """
    r, c, b, plain = _draws()
    weight = weights[elements >> np.uint32(16)]
    row = (elements * np.uint32(0x9E3779B1)) >> np.uint32(16)
    least = np.full(BANDS * ROWS, np.inf, dtype=np.float32)
    for at in range(0, len(elements), 4_096):
        part, w = row[at : at + 4_096], weight[at : at + 4_096]
        np.minimum(least, plain[part[w == 1]].min(axis=0, initial=np.inf), out=least)
        if (w < 1).any():
            part, w = part[w < 1], np.log(w[w < 1]).astype(np.float32)[:, None]
            t = np.floor(w / r[part] + b[part])
            np.minimum(least, (c[part] - r[part] * (t - b[part]) - r[part]).min(axis=0), out=least)
    sums = np.arange(BANDS, dtype=np.uint64)
    for samples in least.view(np.uint32).reshape(BANDS, ROWS).T:
        sums = mixed(sums * np.uint64(0x9E3779B97F4A7C15) + samples)
    return sums.view(np.int64)


def bucket_places(nodes: DataFrame, weights: np.ndarray) -> DataFrame:
    """``bucket``, ``node`` and the ``size`` of its elements in bytes: each node once in every band's bucket."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = pa.array([band_keys(elements, weights) for elements in _arrays(batch["elements"])], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["node"], batch["size"], buckets], ["node", "size", "buckets"])

    rows = nodes.select("node", F.octet_length("elements").alias("size"), "elements")
    sampled = rows.mapInArrow(sample, "node binary, size int, buckets array<bigint>")
    return sampled.select(F.explode("buckets").alias("bucket"), "node", "size").distinct()


def similarities(pairs: DataFrame, elements: DataFrame, weights: np.ndarray) -> DataFrame:
    """``node``, ``leader`` and their exact weighted Jaccard ``similarity``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for own, other in zip(batch["own"], batch["other"]):
                both = np.concatenate([np.frombuffer(x.as_buffer(), dtype=np.uint32) for x in (own, other)])
                both.sort()
                total = weights[both >> np.uint32(16)].sum()
                shared = weights[both[1:][both[1:] == both[:-1]] >> np.uint32(16)].sum()
                found.append(shared / (total - shared))
            yield pa.RecordBatch.from_arrays([batch["node"], batch["leader"], pa.array(found, pa.float64())], ["node", "leader", "similarity"])

    own = elements.select("node", F.col("elements").alias("own"))
    other = elements.select(F.col("node").alias("leader"), F.col("elements").alias("other"))
    return pairs.join(own, "node").join(other, "leader").select("node", "leader", "own", "other").mapInArrow(
        compare, "node binary, leader binary, similarity double"
    )


def _first_round(places: DataFrame, elements: DataFrame, weights: np.ndarray) -> tuple[DataFrame, DataFrame]:
    """Compare each bucket (``bucket``, ``node``) with one leader: the similarities, and what they leave open.

    The leader is the node that meets most others over all its buckets.  Among copies with
    edits of their own that is the original, which is closer to each than they are to each other.

    Distances obey the triangle inequality.  So a node linked to the leader can only be
    linked to one that is not if the two distances to the leader differ by little.
    """
    sizes = places.groupBy("bucket").count()
    met = places.join(sizes, "bucket").groupBy("node").agg(F.struct(F.sum("count"), "node").alias("rank"))
    leaders = places.join(met, "node").groupBy("bucket").agg(F.max("rank")["node"].alias("leader"))
    led = places.join(leaders, "bucket").where("node != leader")
    found = stored(similarities(led.select("node", "leader").distinct(), elements, weights), "similarities")
    known = led.join(found, ["node", "leader"]).select("bucket", "node", "size", "similarity")
    apart = known.where(F.col("similarity") < SIMILAR).groupBy("bucket").agg(F.max("similarity").alias("nearest"))
    still = known.join(apart, "bucket").where(
        (F.col("similarity") < SIMILAR) | (F.col("similarity") <= F.col("nearest") + (1 - SIMILAR) + 1e-9)
    )
    return found, still.select("bucket", "node", "size", (F.col("similarity") >= SIMILAR).alias("joined"))


def _blocks(places: DataFrame) -> DataFrame:
    """``places`` dealt to blocks of bounded size (``bucket``, ``low``, ``high``), so that any two of a bucket meet in one.

    A bucket that is too large for one block is sliced, and a block holds two of its slices.
    """
    needed = F.ceil(F.greatest(F.count("*") / SLICE_NODES, F.sum("size") / SLICE_BYTES))
    buckets = places.groupBy("bucket").agg(needed.alias("slices"), F.count_if(~F.col("joined")).alias("apart"), F.count("*").alias("n"))
    sliced = places.join(buckets.where("apart > 0 AND n > 1"), "bucket").withColumn("slice", F.pmod(F.xxhash64("node"), "slices"))
    dealt = sliced.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
    return dealt.where("slices = 1 OR other != slice").select(
        "bucket", F.least("slice", "other").alias("low"), F.greatest("slice", "other").alias("high"), "node", "joined"
    )


def _block_links(weights: np.ndarray):
    """Compares the nodes of a block that have not joined with all others; gives links that connect what is similar."""

    def link(block: pa.Table) -> pa.Table:
        sets = _arrays(block["elements"])
        ends = np.cumsum([len(elements) for elements in sets])
        starts = np.concatenate([[0], ends[:-1]])
        found, ids = np.unique(np.concatenate(sets), return_inverse=True)
        weight = weights[found >> np.uint32(16)]
        total = np.add.reduceat(weight[ids], starts)
        joined = block["joined"].to_numpy()
        label = np.where(joined, len(sets), np.arange(len(sets)))
        links = [np.empty((0, 2), dtype=np.int64)]
        for i in np.flatnonzero(~joined):
            own = ids[starts[i] : ends[i]]
            held = np.zeros(len(found))
            held[own] = weight[own]
            shared = np.add.reduceat(held[ids], starts)
            similar = np.flatnonzero(shared / (total + total[i] - shared) >= SIMILAR)
            # One link to each class that this node is not yet connected with.
            classes, first = np.unique(label[similar], return_index=True)
            others = similar[first[classes != label[i]]]
            links.append(np.column_stack([np.full(len(others), i), others]))
            label[np.isin(label, classes)] = label[i]
        one, other = np.concatenate(links).T
        return pa.table({"node": block["node"].take(pa.array(one)), "leader": block["node"].take(pa.array(other))})

    return link


def links(nodes: DataFrame, weights: np.ndarray) -> DataFrame:
    """``node`` and ``leader`` of verified links that connect every class of similar nodes."""
    places = stored(bucket_places(nodes, weights), "buckets")
    shared = places.groupBy("bucket").count().where("count > 1").select("bucket")
    places = stored(places.join(shared, "bucket", "left_semi"), "places")
    candidates = places.select("node").distinct()
    elements = stored(nodes.select("node", "elements").join(candidates, "node", "left_semi").dropDuplicates(["node"]), "elements")
    found, still = _first_round(places, elements, weights)
    blocks = _blocks(stored(still, "open-places")).join(elements, "node")
    rest = blocks.groupBy("bucket", "low", "high").applyInArrow(_block_links(weights), "node binary, leader binary")
    return found.where(F.col("similarity") >= SIMILAR).select("node", "leader").union(rest)


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``label``, its class's smallest node, for the classes that ``node``-``leader`` edges connect."""
    both = edges.union(edges.select("leader", "node")).toDF("node", "other")
    both = stored(both.distinct(), "edges")
    labels = stored(both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("label")), "labels")
    while True:
        near = both.join(labels.select(F.col("node").alias("other"), "label"), "other").groupBy("node").agg(F.min("label").alias("near"))
        nearer = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        # Follow the label's own label, so that long chains shorten by half.
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        step = nearer.join(jump, "label", "left").select("node", "old", F.least("label", "further").alias("label"))
        step = stored(step, "labels")
        labels = step.select("node", "label")
        if step.where("label != old").isEmpty():
            return labels


def classify(docs: DataFrame) -> DataFrame:
    """``key``, ``class_key`` (the key that stays) and ``class_size`` of every row."""
    sketched = stored(shingled(docs), "shingles")
    weights = shingle_weights(sketched)
    labels = connected(links(sketched.where("node IS NOT NULL"), weights))
    alone = F.coalesce("label", "node", F.unhex(F.md5(F.to_json("key"))))
    rows = sketched.select("key", "node").join(labels, "node", "left").select("key", alone.alias("label"))
    classes = rows.groupBy("label").agg(F.min("key").alias("class_key"), F.count("*").alias("class_size"))
    return rows.join(classes, "label").select("key", "class_key", "class_size")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of near duplicates, and their own columns."""
    kept = classify(docs).where("key <=> class_key").select(F.col("key").alias("kept_key")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.to_json(document_key()).alias("_key"))
    first = Window.partitionBy("_key").orderBy("_key")
    return (
        rows.join(kept.select(F.to_json("kept_key").alias("_key")), "_key", "left_semi")
        .withColumn("_n", F.row_number().over(first))
        .where("_n = 1")
        .select("row.*")
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document; its smallest ``doc_id`` is kept."""
    return classify(read_corpus(spark, data_dir, "documents").select("doc_id", "text")).select(
        "key.doc_id",
        F.col("class_key.doc_id").alias("class_id"),
        "class_size",
        F.col("key").eqNullSafe(F.col("class_key")).alias("kept"),
    )
