"""Which tokens of two tokenizers cover the same bytes, for moving per-token data from one to the other.

The first tokenizer is a byte-level BPE of the tokenizers library, the second a sentencepiece
model, which puts a space before a text; the first gets that space too.

* The character offsets of the one and the text spans of the other say where most tokens end.
  Tokens that end inside a character, or that stand for single bytes, are placed by their
  decoded bytes.
* Where tokens of both end together, the text is cut into groups.  Tokens that share a byte
  are linked.
* No token of either crosses from one word into the space before the next, so words are
  aligned once and remembered for a while.
* A link's weight is the number of documents with it.  The most frequent links are looked up
  in the tasks; the others, which are rare each, are joined.

Defined cases: a missing or empty text has no tokens, and neither has one that a tokenizer
does not give back byte for byte.  Repeated rows count as documents of their own.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from nowcast.llm.corpus import read_corpus, stored, whole_text
from nowcast.llm.text_features import runs
from nowcast.llm.token_store import byte_level, read_tokenizer

PIECES_FILE = "piece_bpe_32k.model"
#: Words that a Python worker remembers before it starts afresh (about 130 MB).
REMEMBERED = 400_000
#: Links whose weights every task holds (8 MB).
FREQUENT = 500_000


def read_pieces(folder: str | None = None) -> bytes:
    """The sentencepiece model (under 1 MB)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECES_FILE), "rb") as f:
        return f.read()


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The whole numbers of each range, one range after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


def exact_ends(ends: np.ndarray, known: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each token ends, in bytes: as in ``ends`` where ``known``, elsewhere by its bytes from the last known end on."""
    total = np.cumsum(sizes)
    last = np.maximum.accumulate(np.where(known, np.arange(len(ends)), -1))
    anchor = np.where(last >= 0, ends[last] - total[last], 0)
    return np.where(known, ends, anchor + total)


class Aligner:
    """Aligns texts word by word and remembers the words."""

    #: A space between words; both tokenizers always cut before it.
    CUT = re.compile(r"(?<! ) (?=\S)")

    def __init__(self, definition: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core for a task
        self.one = Tokenizer.from_str(definition)
        self.one.encode_special_tokens = True
        self.other = SentencePieceProcessor(model_proto=pieces)
        bytes_of, vocabulary = byte_level(), self.one.get_vocab()
        self.one_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.one_bytes[i] = bytes(bytes_of[c] for c in token) if all(c in bytes_of for c in token) else b""
        model = self.other
        self.other_bytes = [
            bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("\u2581", " ").encode()
            for i in range(model.get_piece_size())
        ]
        self.sizes = [np.array([len(b) for b in table]) for table in (self.one_bytes, self.other_bytes)]
        self.numbers = [str(i) for i in range(max(map(len, self.sizes)))]
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.groups: list[str] = []
        #: For each word: tokens of both, groups, links, where its links start, and whether its bytes come back.
        self.counts = np.zeros((0, 6), dtype=np.int64)
        self.links = np.zeros(0, dtype=np.uint32)

    def _first_tokens(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """Ids of the first tokenizer, where they end in the joined bytes, and how many each word has."""
        encoded = self.one.encode_batch([" " + w for w in words], add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in encoded), dtype=np.int64)
        counts = np.array([len(e.ids) for e in encoded])
        offsets = np.fromiter(chain.from_iterable(chain.from_iterable(e.offsets for e in encoded)), dtype=np.int64).reshape(-1, 2)
        codes = np.frombuffer("".join([" " + w for w in words]).encode("utf-32-le"), dtype="<u4")
        at = np.concatenate([[0], np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))])
        chars = np.array([len(w) + 1 for w in words])
        starts, ends = (offsets + np.repeat(np.cumsum(chars) - chars, counts)[:, None]).T
        # A token that ends inside a character has that character in common with the next token.
        whole = np.append(starts[1:] >= ends[:-1], True)
        return ids, exact_ends(at[ends], whole, self.sizes[0][ids]), counts

    def _second_tokens(self, words: list[str], sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """The same for the second tokenizer; ``sizes`` are the bytes of each word with its space."""
        spans = [text.pieces for text in self.other.encode(words, return_type="proto", num_threads=1)]
        counts = np.array([len(pieces) for pieces in spans])
        tokens = chain.from_iterable((p.id, p.begin, p.end) for pieces in spans for p in pieces)
        ids, starts, ends = np.fromiter(tokens, dtype=np.int64, count=3 * counts.sum()).reshape(-1, 3).T
        # Spans leave out the space before a word.  Of a character's single bytes, only the last has a span.
        known = ends > starts
        ends = ends + np.repeat(np.cumsum(sizes) - sizes, counts) + 1
        return ids, exact_ends(ends, known, self.sizes[1][ids]), counts

    def _returned(self, ids: np.ndarray, counts: np.ndarray, which: int, data: list[bytes]) -> np.ndarray:
        """Which words the decoded tokens give back."""
        table = (self.one_bytes, self.other_bytes)[which]
        decoded = b"".join([table[i] for i in ids.tolist()])
        ends = np.concatenate([[0], np.cumsum(self.sizes[which][ids])])[np.cumsum(counts)]
        starts = np.concatenate([[0], ends[:-1]])
        return np.array([decoded[a:b] == d for a, b, d in zip(starts.tolist(), ends.tolist(), data)])

    def learn(self, words: list[str]) -> None:
        """Align each word with the space before it."""
        data = [(" " + w).encode() for w in words]
        sizes = np.array([len(d) for d in data])
        (a, a_ends, a_counts), (b, b_ends, b_counts) = self._first_tokens(words), self._second_tokens(words, sizes)
        good = self._returned(a, a_counts, 0, data) & self._returned(b, b_counts, 1, data)
        if not good.all():
            self._remember([w for w, g in zip(words, good) if not g], None)
            if good.any():
                self.learn([w for w, g in zip(words, good) if g])
            return

        word_ends = np.cumsum(sizes)
        cuts = a_ends[b_ends[np.searchsorted(b_ends, a_ends)] == a_ends]
        groups = np.diff(np.searchsorted(cuts, word_ends, side="right"), prepend=0)
        # The tokens of each group, first those of one tokenizer, then those of the other.
        place = np.concatenate([2 * np.searchsorted(cuts, a_ends), 2 * np.searchsorted(cuts, b_ends) + 1])
        order = np.argsort(place, kind="stable")
        place, ids = place[order], np.concatenate([a, b])[order]
        after = np.where(np.append(place[1:] == place[:-1], False), 0, np.where(place % 2 == 0, 1, 2))
        after[np.cumsum(a_counts + b_counts) - 1] = 3
        text = "".join([self.numbers[i] + ",|;\n"[k] for i, k in zip(ids.tolist(), after.tolist())])

        first = np.searchsorted(b_ends, np.concatenate([[0], a_ends[:-1]]), side="right")
        met = np.searchsorted(b_ends, a_ends) - first + 1
        links = (np.repeat(a, met) << 16 | b[_spread(first, met)]).astype(np.uint32)
        ends = np.concatenate([[0], np.cumsum(met)])[np.cumsum(a_counts)]
        counts = np.column_stack([a_counts, b_counts, groups, np.diff(ends, prepend=0)])
        self._remember(words, (text.split("\n")[:-1], counts, links))

    def _remember(self, words: list[str], found: tuple | None) -> None:
        """``found`` is None for words that do not come back."""
        self.index.update(zip(words, range(len(self.index), len(self.index) + len(words))))
        groups, counts, links = found or ([""] * len(words), np.zeros((len(words), 4), dtype=np.int64), self.links[:0])
        self.groups += groups
        starts = len(self.links) + np.cumsum(counts[:, 3]) - counts[:, 3]
        self.counts = np.concatenate([self.counts, np.column_stack([counts, starts, np.full(len(words), found is not None)])])
        self.links = np.concatenate([self.links, links])

    def align(self, texts: list[str]) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
        """For each text: its groups, numbers of tokens of both, groups and links, the different links, and how often each occurs."""
        if len(self.index) > REMEMBERED:
            self.forget()
        split = []
        for text in texts:
            words = self.CUT.split(" " + text)
            split.append(words[1:] if not words[0] else [words[0][1:], *words[1:]])
        new = set().union(*split).difference(self.index)
        if new:
            self.learn(sorted(new))
        for text, words in zip(texts, split):
            at = np.fromiter(map(self.index.__getitem__, words), dtype=np.int64, count=len(words))
            counts = self.counts[at]
            if not text or not counts[:, 5].all():
                yield "", np.zeros(4, dtype=np.int64), self.links[:0], at[:0]
                continue
            links, times = np.unique(self.links[_spread(counts[:, 4], counts[:, 3])], return_counts=True)
            yield ";".join(map(self.groups.__getitem__, at.tolist())), counts[:, :4].sum(axis=0), links, times


@lru_cache(maxsize=1)
def _aligner(definition: str, pieces: bytes) -> Aligner:
    """One aligner, with what it remembers, for all tasks of a Python worker."""
    return Aligner(definition, pieces)


def align(docs: DataFrame, definition: str, pieces: bytes) -> DataFrame:
    """How the tokens of each document's ``text`` meet.

    Columns: ``doc_id``; ``groups`` (the ids of both tokenizers between common ends, as in
    ``a1,a2|b1;a3|b2,b3``); ``n_a``, ``n_b``, ``n_groups``, ``n_links``; ``links`` (each
    different pair of ids once, ``a << 16 | b`` as little-endian unsigned 32-bit integers, in
    ascending order) and ``times`` (how often each occurs, likewise).
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(definition, pieces)
        for batch in batches:
            texts = batch["text"].to_pylist()
            for first, part in runs(texts):
                groups, counts, links, times = zip(*aligner.align(part))
                columns = [
                    batch["doc_id"].slice(first, len(part)),
                    pa.array(groups, pa.string()),
                    *(pa.array(column) for column in np.array(counts).T.copy()),
                    pa.array([x.astype("<u4").tobytes() for x in links], pa.binary()),
                    pa.array([x.astype("<u4").tobytes() for x in times], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "groups", "n_a", "n_b", "n_groups", "n_links", "links", "times"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(
        aligned, f"doc_id {id_type}, groups string, n_a long, n_b long, n_groups long, n_links long, links binary, times binary"
    )


def _codes(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), dtype="<u4") for x in column]


def link_weights(aligned: DataFrame) -> DataFrame:
    """``link``, its ``weight`` (documents that hold it), and whether it is the ``best`` of its first token, ties included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, weights = np.unique(np.concatenate([np.zeros(0, dtype="<u4"), *_codes(batch["links"])]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(links.astype(np.int64)), pa.array(weights)], ["link", "weight"])

    weights = aligned.select("links").mapInArrow(count, "link long, weight long").groupBy("link").agg(F.sum("weight").alias("weight"))
    weights = stored(weights, "link-weights")
    token = F.shiftright("link", 16)
    highest = weights.groupBy(token.alias("token")).agg(F.max("weight").alias("highest"))
    return weights.join(highest, token == F.col("token")).select("link", "weight", (F.col("weight") == F.col("highest")).alias("best"))


def weigh(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` (links that are their first token's best) and ``weight`` (summed over links)."""
    numbered = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "alignments")
    weights = stored(link_weights(numbered), "weighed-links")
    known = weights.orderBy(F.desc("weight"), "link").limit(FREQUENT).toArrow().sort_by("link")
    links, weight, best = (known[c].to_numpy() for c in ("link", "weight", "best"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for own, times in zip(_codes(batch["links"]), _codes(batch["times"])):
                at = np.minimum(np.searchsorted(links, own), max(len(links) - 1, 0))
                hit = links[at] == own if len(links) else np.zeros(len(own), dtype=bool)
                at, n = at[hit], times[hit].astype(np.int64)
                rare = [{"link": int(a), "times": int(b)} for a, b in zip(own[~hit], times[~hit])]
                found.append((int(n[best[at]].sum()), int(n @ weight[at]), rare))
            columns = [pa.array(x, t) for x, t in zip(zip(*found), (pa.int64(), pa.int64(), rare_type))]
            yield pa.RecordBatch.from_arrays([batch["row"], *columns], ["row", "n_best", "weight", "rare"])

    rare_type = pa.list_(pa.struct([("link", pa.int64()), ("times", pa.int64())]))
    looked_up = stored(
        numbered.select("row", "links", "times").mapInArrow(
            look_up, "row long, n_best long, weight long, rare array<struct<link: bigint, times: bigint>>"
        ),
        "known-weights",
    )
    rare = looked_up.select("row", F.explode("rare").alias("rare")).select("row", "rare.link", "rare.times").join(weights, "link")
    added = rare.select("row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("times") * F.col("weight")).alias("weight"))
    total = looked_up.select("row", "n_best", "weight").union(added).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("weight").alias("weight"))
    return numbered.join(total, "row").drop("row")


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the tokens of two public vocabularies match in every document."""
    found = align(read_corpus(spark, data_dir, "documents"), read_tokenizer(), read_pieces())
    digest = F.when(F.col("n_groups") == 0, "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "links", "times", digest)
    return weigh(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", F.col("weight").alias("count_sum"), "groups_sha256"
    )
