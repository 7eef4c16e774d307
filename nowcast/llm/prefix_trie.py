"""The trie of turn prefixes that conversations share, for planning which prefixes to compute once.

* A conversation is the path of its turns' digests.  Conversations with the same turns are
  brought together first, with a digest of their ids, so that copies weigh no more than one.
* The paths are cut into ranges at splitters from a sample.  Only a node on the way to a
  splitter can have members in two ranges; these nodes form the skeleton, whose size is
  bounded by the sample, and which every task knows.
* A task reads its ranges in path order and finishes all other nodes when their last member
  has passed.  Of skeleton nodes it returns partial sums, which are then added up.

Defined cases: turns are ordered by ``turn``, a missing one first, then by role and the first
characters of the text.  A missing role or text is empty.  Turns without a ``conv_id`` are left out.  Without any
conversation there is no node, not even the root.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nowcast.llm.corpus import stored, whole_text, words_of

#: Bytes of a turn's digest in a path.
TURN = 16
#: Characters of a text that order turns of the same number and role.
ORDERED_BY = 64
#: Paths sampled for splitters; each counts with at most this many turns, so the sample stays below 64 MB.
SAMPLE, SPLITTER_TURNS = 4_000, 1_000
NO_ENDS = hashlib.sha256(b"").hexdigest()

#: Columns of the result: the smallest member, the node's depth, its parent's smallest member, members, children,
#: childless nodes below, words in turns that members repeat, and a digest of the ids of those that end here.
NODES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def conversation_turns(turns: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` in order, each with a ``digest`` of role and text and its number of ``words``."""
    role, text = whole_text("role"), whole_text()
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    turn = F.struct(
        "turn",
        role.alias("role"),
        F.substring(text, 1, ORDERED_BY).alias("start"),
        F.substring(F.sha2(content, 256), 1, 2 * TURN).alias("digest"),
        F.size(words_of(text)).alias("words"),
    )
    return (
        turns.where("conv_id IS NOT NULL")
        .select(F.col("conv_id").cast("long"), turn.alias("turn"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["words"].alias("words"))).alias("turns"))
    )


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by path and id become one row for each path."""
    path, found = None, []

    def row() -> tuple:
        return path, words, first, n, ends.hexdigest()

    for batch in batches:
        for own, own_words, conv_id in zip(*(batch[c].to_pylist() for c in ("path", "words", "conv_id"))):
            if own != path:
                if path is not None:
                    found.append(row())
                path, words, first, n, ends = own, own_words, conv_id, 0, hashlib.sha256()
            ends.update(b",%d" % conv_id if n else b"%d" % conv_id)
            n += 1
        yield _batch(found, PATHS)
        found = []
    if path is not None:
        yield _batch([row()], PATHS)


PATHS = pa.schema([("path", pa.binary()), ("words", pa.list_(pa.int32())), ("first", pa.int64()), ("n", pa.int64()), ("ends", pa.string())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def distinct_paths(conversations: DataFrame) -> DataFrame:
    """One row for each sequence of turns: ``path``, ``words`` of each turn, ``first`` id, ``n`` and a digest of the ids (``ends``)."""
    rows = conversations.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.words").alias("words"))
    return rows.repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(
        _together, "path binary, words array<int>, first long, n long, ends string"
    )


@dataclass(frozen=True)
class Skeleton:
    """The splitters in order, and the trie of their paths: ``below[node, digest]`` is a child; 0 is the root."""

    splitters: list[bytes]
    below: dict[tuple[int, bytes], int]

    def range_of(self, path: bytes) -> int:
        return bisect_right(self.splitters, path)


def skeleton_of(sample: list[bytes]) -> Skeleton:
    """Splitters at every fourth path of a sample, each cut to the turns that tell it from the one before."""
    splitters, below = [], {}
    for path in sorted(set(sample))[::4]:
        last, depth = splitters[-1] if splitters else b"", 0
        while depth < len(path) and last[depth : depth + TURN] == path[depth : depth + TURN]:
            depth += TURN
        splitters.append(path[: depth + TURN])
        node = 0
        for at in range(0, len(splitters[-1]), TURN):
            node = below.setdefault((node, splitters[-1][at : at + TURN]), len(below) + 1)
    return Skeleton(splitters, below)


@dataclass
class Node:
    """An open node, what has passed of it, and its finished children that wait for its smallest member."""

    digest: bytes
    words: int
    skeleton: int | None
    first: int | None = None
    n: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str = NO_ENDS
    waiting: list[tuple] = field(default_factory=list)

    def add(self, first: int, n: int) -> None:
        self.first = first if self.first is None else min(self.first, first)
        self.n += n


#: ``skeleton`` is a skeleton node's number, and ``above`` the number of a parent in the skeleton.
PARTS = pa.schema(
    [(c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [("ends_sha256", pa.string()), ("skeleton", pa.int32()), ("above", pa.int32()), ("words", pa.int64())]
)


def _trie_of_ranges(skeleton: Skeleton):
    """Reads paths in order; gives finished nodes, and partial sums of skeleton nodes."""

    def close(stack: list[Node], done: list[tuple]) -> None:
        node, depth = stack.pop(), len(stack)
        if node.skeleton is not None:
            # What lies below other skeleton nodes is added when all partial sums are known.
            done.append((node.first, depth, None, node.n, node.children, node.leaves, node.saved, node.ends, node.skeleton, None, node.words))
            return
        leaves, saved = node.leaves or 1, node.saved + (node.n - 1) * node.words
        done.extend((*child[:2], node.first, *child[3:]) for child in node.waiting)
        up = stack[-1]
        own = (node.first, depth, None, node.n, node.children, leaves, saved, node.ends, None, up.skeleton, None)
        (up.waiting if up.skeleton is None else done).append(own)
        up.add(node.first, node.n)
        up.children += 1
        up.leaves += leaves
        up.saved += saved

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack, done = [Node(b"", 0, 0)], []
        for batch in batches:
            for path, words, first, n, ends in zip(*(batch[c].to_pylist() for c in PATHS.names)):
                depth = 1
                while depth < len(stack) and stack[depth].digest == path[(depth - 1) * TURN : depth * TURN]:
                    depth += 1
                while len(stack) > depth:
                    close(stack, done)
                for k in range(depth - 1, len(path) // TURN):
                    digest = path[k * TURN : (k + 1) * TURN]
                    stack.append(Node(digest, words[k], skeleton.below.get((stack[-1].skeleton, digest))))
                stack[-1].add(first, n)
                stack[-1].ends = ends
            yield _batch(done, PARTS)
            done = []
        while stack and (len(stack) > 1 or stack[0].first is not None):
            close(stack, done)
        yield _batch(done, PARTS)

    return build


def _whole_skeleton(parts: list, skeleton: Skeleton) -> list[tuple]:
    """Skeleton nodes with all that lies below them: rows of the result, each with its number."""
    found = {row["skeleton"]: row.asDict() for row in parts}
    up = {node: parent for (parent, _), node in skeleton.below.items()}
    for node in sorted(up, reverse=True):  # children have larger numbers than their parents
        if node not in found:
            continue
        own = found[node]
        own["n_leaves"] = own["n_leaves"] or 1
        own["saved_tokens"] += (own["n_convs"] - 1) * own["words"]
        parent = found.setdefault(up[node], dict.fromkeys(own, 0) | {"conv_id": None, "depth": own["depth"] - 1, "ends_sha256": NO_ENDS})
        parent["conv_id"] = own["conv_id"] if parent["conv_id"] is None else min(parent["conv_id"], own["conv_id"])
        for total in ("n_convs", "n_leaves", "saved_tokens"):
            parent[total] += own[total]
        parent["n_children"] += 1
    if 0 in found:
        found[0]["n_leaves"] = found[0]["n_leaves"] or 1
    for node, own in found.items():
        own["parent_conv_id"] = found[up[node]]["conv_id"] if node else None
    return [(*(own[c] for c in PARTS.names[:8]), node) for node, own in found.items()]


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The nodes of the trie (see ``NODES``) of ``conversations``, which have the columns of ``conversation_turns``."""
    spark = conversations.sparkSession
    paths = stored(distinct_paths(conversations), "paths")
    sample = paths.select(F.substring("path", 1, TURN * SPLITTER_TURNS).alias("path")).orderBy(F.xxhash64("path")).limit(SAMPLE)
    skeleton = skeleton_of([bytes(row.path) for row in sample.collect()])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = pa.array([skeleton.range_of(path) for path in batch["path"].to_pylist()], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, ranges], [*batch.schema.names, "range"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in paths.schema)
    ranges = paths.mapInArrow(deal, f"{fields}, range int").repartition("range").sortWithinPartitions("range", "path")
    parts = stored(ranges.mapInArrow(_trie_of_ranges(skeleton), f"{NODES}, skeleton int, above int, words long"), "trie")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    # A node's conversations end in one range, so at most one part has their digest.
    ends = F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))), F.lit(NO_ENDS)).alias("ends_sha256")
    shared = parts.where("skeleton IS NOT NULL").groupBy("skeleton")
    totals = shared.agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *sums, ends, F.max("words").alias("words"))
    whole = spark.createDataFrame(_whole_skeleton(totals.collect(), skeleton), f"{NODES}, skeleton int")
    above = F.broadcast(whole.select(F.col("skeleton").alias("above"), F.col("conv_id").alias("above_conv_id")))
    rest = parts.where("skeleton IS NULL").join(above, "above", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above_conv_id"))
    columns = PARTS.names[:8]
    return whole.select(columns).unionByName(rest.select(columns))
