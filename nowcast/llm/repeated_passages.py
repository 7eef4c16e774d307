"""Removal of passages that repeat anywhere in a corpus, by prefix-free parsing and suffix arrays.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts somewhere else.

* Parse: every window of ``LENGTH`` bytes is led by its trigger, the smallest rolling hash of
  the short grams in it.  Neighbouring windows with one trigger form a phrase.  Equal windows
  have equal triggers wherever they stand, so only phrases of one trigger need comparing, and
  a trigger that occurs once ends the matter for its phrase.
* Dictionary: each distinct phrase is kept once.  A phrase that occurs twice is repeated whole.
* Order: what is left, phrases that share a trigger but differ, is put in suffix order by
  prefix doubling.  Windows that start equal stand side by side there.

A trigger with very many phrases, such as the edges of a passage that a third of all
documents share, is sliced; its slices are ordered apart and their windows merged by hash.

Defined cases: a missing text is empty.  Matches lie within documents, never across them, and
may overlap.  Repeated rows count as occurrences of their own, so both lose what they share.
Rows are told apart by a 64-bit hash of ``doc_id`` and text, triggers and phrases by 64 bits each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nowcast.llm.corpus import read_corpus, stored, whole_text
from nowcast.llm.text_features import mixed, prefix_sums, window_hashes

LENGTH = 200
#: Bytes of the grams that triggers are chosen from, and how many of them a window holds.
GRAM = 40
GRAMS = LENGTH - GRAM + 1
#: Phrases of one trigger that are ordered together (about 6 MB).
SLICE = 20_000
#: Bytes of phrases that are put in order at once.
CHUNK = 4_000_000


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value in each run of ``width`` neighbours, by doubling."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def phrases(text: np.ndarray) -> tuple[np.ndarray, ...] | None:
    """The parse of one text's bytes: trigger, digest, start and size of each phrase, and whether it may repeat in itself.

    A phrase covers its windows whole, so neighbours overlap by ``LENGTH`` - 1 bytes.
    """
    if len(text) < LENGTH:
        return None
    grams = window_hashes(text, GRAM)
    least = sliding_minimum(grams, GRAMS)
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    ends = np.append(starts[1:], len(least))
    # Equal windows within a phrase mean periodic text.  Then the first place where the
    # trigger opens a window lies before the last where it closes one.
    opened, closed = np.full((2, len(starts)), -1)
    at = np.flatnonzero(grams[: len(least)] == least)
    opened[np.searchsorted(starts, at[::-1], side="right") - 1] = at[::-1]
    at = np.flatnonzero(grams[GRAMS - 1 :] == least)
    closed[np.searchsorted(starts, at, side="right") - 1] = at + GRAMS - 1
    periodic = (opened >= 0) & (closed >= 0) & (opened != closed)
    sums, inverses = prefix_sums(text)
    sizes = ends - starts + LENGTH - 1
    digests = mixed((sums[starts + sizes] - sums[starts]) * inverses[starts] + sizes.astype(np.uint64))
    return least[starts].view(np.int64), digests.view(np.int64), starts, sizes, periodic


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["trigger", "digest", "start", "size", "periodic"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_()]
    for batch in batches:
        for at in range(0, len(batch), 500):
            keys, found = [], []
            for key, text in zip(batch["key"][at : at + 500].to_pylist(), batch["bytes"][at : at + 500]):
                parsed = phrases(np.frombuffer(text.as_buffer(), dtype=np.uint8))
                if parsed:
                    keys.append(np.full(len(parsed[0]), key))
                    found.append(parsed)
            if found:
                columns = [pa.array(np.concatenate(c), t) for c, t in zip(zip(*found), types)]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), *columns], ["key", *names])


def suffix_ranks(text: np.ndarray) -> np.ndarray:
    """The rank of every window of ``LENGTH`` bytes in suffix order; equal windows share a rank.

    Prefix doubling: ranks of 8-byte prefixes give those of 16 bytes, and so on up to 128;
    two of these, 72 bytes apart, rank 200.
    """
    words = np.lib.stride_tricks.sliding_window_view(text, 8)
    ranks = np.unique(np.ascontiguousarray(words).view(">u8").ravel().astype(np.uint64), return_inverse=True)[1]
    reach = 8
    while reach < LENGTH:
        step = min(reach, LENGTH - reach)
        ranks = np.unique((ranks[:-step].astype(np.uint64) << np.uint64(32)) | ranks[step:].astype(np.uint64), return_inverse=True)[1]
        reach += step
    return ranks


def _ordered(rows: list[tuple]) -> pa.RecordBatch:
    """The spans that repeated windows cover in phrases (trigger, digest, bytes, sliced).

    Phrases of a sliced trigger also tell the hashes of their windows, to meet the other slices.
    """
    sizes = np.array([len(row[2]) for row in rows])
    text = np.frombuffer(b"".join(row[2] for row in rows), dtype=np.uint8)
    ranks = suffix_ranks(text)
    offsets = np.cumsum(sizes) - sizes
    # Only windows that end within their phrase count.
    windows = np.concatenate([np.arange(at, at + n - LENGTH + 1) for at, n in zip(offsets, sizes)])
    repeated = np.zeros(len(text), dtype=bool)
    repeated[windows] = (np.bincount(ranks[windows]) > 1)[ranks[windows]]
    spans, hashes = [], []
    for at, size, (_, _, piece, sliced) in zip(offsets, sizes, rows):
        edges = np.flatnonzero(np.diff(np.concatenate([[0], repeated[at : at + size - LENGTH + 1], [0]])))
        edges[1::2] += LENGTH - 1
        spans.append(edges)
        hashes.append(window_hashes(np.frombuffer(piece, dtype=np.uint8), LENGTH).view(np.int64) if sliced else [])
    columns = {
        "trigger": pa.array([row[0] for row in rows], pa.int64()),
        "digest": pa.array([row[1] for row in rows], pa.int64()),
        "spans": pa.array(spans, pa.list_(pa.int32())),
        "hashes": pa.array(hashes, pa.list_(pa.int64())),
    }
    return pa.RecordBatch.from_pydict(columns)


def _order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Order phrases group by group; a chunk ends only where the next trigger or slice begins."""
    rows, size, last = [], 0, None
    for batch in batches:
        for trigger, part, digest, piece, sliced in zip(*(column.to_pylist() for column in batch.columns)):
            if size >= CHUNK and (trigger, part) != last:
                yield _ordered(rows)
                rows, size = [], 0
            last = trigger, part
            rows.append((trigger, digest, piece, sliced))
            size += len(piece)
    if rows:
        yield _ordered(rows)


def differing_phrases(texts: DataFrame, entries: DataFrame) -> DataFrame:
    """``trigger``, ``digest`` and ``spans`` of dictionary entries that share windows with other entries.

    ``entries`` tell where each phrase stands: ``key``, ``start`` and ``size``.
    """
    pieces = entries.join(texts, "key").select(
        "trigger",
        F.pmod(F.xxhash64("digest"), F.ceil(F.col("variants") / SLICE)).alias("part"),
        "digest",
        F.substring("bytes", F.col("start") + 1, F.col("size")).alias("piece"),
        (F.col("variants") > SLICE).alias("sliced"),
    )
    ordered = stored(
        pieces.repartition("trigger", "part")
        .sortWithinPartitions("trigger", "part")
        .mapInArrow(_order, "trigger long, digest long, spans array<int>, hashes array<long>"),
        "ordered",
    )
    windows = ordered.select("trigger", "digest", F.posexplode("hashes").alias("at", "hash"))
    common = windows.groupBy("trigger", "hash").count().where("count > 1").select("trigger", "hash")
    merged = windows.join(common, ["trigger", "hash"]).select(
        "trigger", "digest", F.array(F.col("at"), F.col("at") + LENGTH).alias("spans")
    )
    return ordered.select("trigger", "digest", "spans").where(F.size("spans") > 0).unionByName(merged)


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``key`` and ``spans``: where bytes of the texts (``key``, ``bytes``) repeat, as starts and ends in turn."""
    parse = stored(
        texts.mapInArrow(_parse, "key long, trigger long, digest long, start int, size int, periodic boolean"), "parse"
    )
    shared = parse.groupBy("trigger").agg(F.count("*").alias("n"), F.max("periodic").alias("periodic"))
    shared = shared.where("n > 1 OR periodic").select("trigger")
    parse = stored(parse.join(shared, "trigger", "left_semi"), "shared-phrases")
    dictionary = parse.groupBy("trigger", "digest").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "start", "size")).alias("home"), F.max("periodic").alias("periodic")
    )
    variants = dictionary.groupBy("trigger").agg(F.count("*").alias("variants"), F.max("periodic").alias("unsettled"))
    entries = dictionary.join(variants.where("variants > 1 OR unsettled"), "trigger")
    whole = dictionary.where("n > 1").select("trigger", "digest", F.array(F.lit(0), F.col("home.size")).alias("spans"))
    found = whole.unionByName(differing_phrases(texts, entries.select("trigger", "digest", "variants", "home.*")))
    return (
        parse.join(found, ["trigger", "digest"])
        .select("key", F.transform("spans", lambda at: at + F.col("start")).alias("spans"))
        .groupBy("key")
        .agg(F.flatten(F.collect_list("spans")).alias("spans"))
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_spans, kept = [], []
        for text, spans in zip(batch["bytes"], batch["spans"]):
            data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
            edges = np.array(spans.as_py() or [], dtype=np.int64)
            depth = np.bincount(edges[::2], minlength=len(data) + 1) - np.bincount(edges[1::2], minlength=len(data) + 1)
            gone = np.cumsum(depth)[:-1] > 0
            n_spans.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum()))
            kept.append(data[~gone].tobytes())
        columns = [batch["doc_id"], pa.array([len(x.as_buffer()) for x in batch["bytes"]], pa.int64())]
        columns += [pa.array(n_spans, pa.int64()), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_spans", "kept_bytes"])


def _key() -> Column:
    return F.xxhash64("doc_id", whole_text())


def remove_repeated(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_spans`` (maximal removed runs) and ``kept_bytes`` of every row."""
    texts = docs.select(_key().alias("key"), whole_text().cast("binary").alias("bytes"))
    spans = repeated_spans(texts)
    rows = docs.select("doc_id", _key().alias("key"), whole_text().cast("binary").alias("bytes"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.join(spans, "key", "left").select("doc_id", "bytes", "spans").mapInArrow(
        _cut, f"doc_id {id_type}, n_bytes long, n_spans long, kept_bytes binary"
    )


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that the corpus holds more than once."""
    return remove_repeated(read_corpus(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        "n_spans",
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
