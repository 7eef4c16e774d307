"""Byte-level BPE encoding and decoding, with long texts cut where pre-tokens resynchronise.

A long text is cut into overlapping chunks, which are split into pre-tokens in parallel.
Two neighbouring chunks agree on a pre-token boundary somewhere in their overlap, and from
an agreed boundary on both split alike.  The text is cut at those boundaries; the pieces
are encoded in parallel and their ids joined in order.  That gives the ids of the whole
text, because no merge crosses a pre-token.  Decoding concatenates the tokens' raw bytes.

Defined cases: a missing or empty text has no ids.  Where two chunks agree nowhere (one
pre-token longer than the overlap), the text from there on stays one piece.  Repeated rows
are encoded alike; repeated long texts once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nowcast.llm.corpus import read_corpus, whole_text

#: How the vocabulary's texts are split before merging: contractions, letters, numbers, other signs, white space.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"

#: Characters from one chunk's start to the next, and by how many a chunk reaches into the next.
CHUNK, OVERLAP = 32_768, 1_024
#: Bytes of texts or ids that a Python worker turns into Python objects at once.
PART = 1_000_000


def read_ranks(folder: str | None = None) -> bytes:
    """The vocabulary file: a token in base64 and its rank on each line (under 1 MB)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def _codec(ranks: bytes) -> tiktoken.Encoding:
    """One codec for all tasks of a Python worker."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("byte_bpe", pat_str=PRE_TOKEN, mergeable_ranks=table, special_tokens={})


def boundaries(chunk: str) -> tuple[list[int], list[int]]:
    """The pre-token starts of a chunk in its first ``OVERLAP`` characters, and those in the next chunk's.

    The chunk's end may cut the last pre-token short but cannot move its start.
    """
    starts = [token.start() for token in regex.finditer(PRE_TOKEN, chunk)]
    return [at for at in starts if at < OVERLAP], [at for at in starts if at >= CHUNK]


def _pre_tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [boundaries(chunk) for chunk in batch["chunk"].to_pylist()]
        first = [n * CHUNK for n in batch["n"].to_pylist()]
        columns = [pa.array([[at + s for at in f[side]] for f, s in zip(found, first)], pa.list_(pa.int32())) for side in (0, 1)]
        yield pa.RecordBatch.from_arrays([batch["key"], batch["n"], *columns], ["key", "n", "heads", "tails"])


def cut_long_texts(texts: DataFrame) -> DataFrame:
    """``key``, ``n`` and ``piece``: the texts of ``key``, ``text`` in pieces that encode independently."""
    chunks = texts.select(
        "key", "text", F.posexplode(F.sequence(F.lit(0), F.char_length("text") - 1, F.lit(CHUNK))).alias("n", "start")
    ).select("key", "n", F.substring("text", F.col("start") + 1, F.lit(CHUNK + OVERLAP)).alias("chunk"))
    marks = chunks.repartition("key", "n").mapInArrow(_pre_tokenise, "key string, n int, heads array<int>, tails array<int>")
    in_order = marks.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("n", "heads", "tails"))).alias("chunks"))
    agreed = in_order.select(
        "key",
        F.transform(
            F.slice("chunks", 1, F.size("chunks") - 1),
            lambda chunk, i: F.array_min(F.array_intersect(chunk["tails"], F.get("chunks", i + 1)["heads"])),
        ).alias("cuts"),
    )
    # After a joint without agreement nothing further on is proven.
    lost = F.array_position(F.transform("cuts", lambda cut: cut.isNull()), F.lit(True)).cast("int")
    proven = F.when(lost > 0, F.slice("cuts", 1, lost - 1)).otherwise(F.col("cuts"))
    starts = agreed.select("key", F.concat(F.array(F.lit(0)), proven).alias("starts"))
    return (
        texts.join(starts, "key")
        .select("key", "text", "starts", F.posexplode("starts").alias("n", "start"))
        .withColumn("end", F.coalesce(F.get("starts", F.col("n") + 1), F.char_length("text")))
        .select("key", "n", F.substring("text", F.col("start") + 1, F.col("end") - F.col("start")).alias("piece"))
    )


def in_parts(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, in order, in batches with up to ``PART`` bytes in a text or binary column, or a single longer row."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).to_numpy(zero_copy_only=False))
        first, before = 0, 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(ends, before + PART, "right")))
            yield batch.slice(first, last - first)
            first, before = last, ends[last - 1]


def _encoder(text_at: int, column: str, ranks: bytes):
    """Replaces the text column at ``text_at`` by its ids as little-endian unsigned 32-bit integers."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        for batch in in_parts(batches, column):
            ids = [np.array(codec.encode_ordinary(text), dtype="<u4").tobytes() for text in batch[text_at].to_pylist()]
            columns = [*batch.columns[:text_at], pa.array(ids, pa.binary()), *batch.columns[text_at + 1 :]]
            yield pa.RecordBatch.from_arrays(columns, ["ids" if i == text_at else n for i, n in enumerate(batch.schema.names)])

    return encode


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id`` and ``ids`` of every row: the token ids as little-endian unsigned 32-bit integers."""
    rows = docs.select("doc_id", whole_text().alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    short = rows.where(F.char_length("text") <= CHUNK).mapInArrow(_encoder(1, "text", ranks), f"doc_id {id_type}, ids binary")
    long = rows.where(F.char_length("text") > CHUNK).withColumn("key", F.sha2("text", 256))
    pieces = cut_long_texts(long.select("key", "text").dropDuplicates(["key"])).repartition("key", "n")
    encoded = pieces.mapInArrow(_encoder(2, "piece", ranks), "key string, n int, ids binary")
    joined = encoded.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("n", F.hex("ids").alias("ids")))).alias("pieces"))
    whole = joined.select("key", F.unhex(F.array_join("pieces.ids", "")).alias("ids"))
    return short.unionByName(long.select("doc_id", "key").join(whole, "key").select("doc_id", "ids"))


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` with the column ``bytes``: the raw bytes of each row's ``ids``, joined in order."""

    def decoder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        for batch in in_parts(batches, "ids"):
            decoded = [codec.decode_bytes(np.frombuffer(ids, "<u4").tolist()) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], [*batch.schema.names, "bytes"])

    fields = [f"{f.name} {f.dataType.simpleString()}" for f in encoded.schema]
    return encoded.mapInArrow(decoder, ", ".join([*fields, "bytes binary"]))


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id``, ``n_tokens``, and SHA-256 digests of the ids and of the bytes that they decode to."""
    return decode(encode(docs, ranks), ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document, for checking an encoded corpus."""
    return token_digests(read_corpus(spark, data_dir, "documents"), read_ranks())
