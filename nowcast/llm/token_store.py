"""Token ids on disk as Arrow stream files of equal-length sequences and masks.

Documents are laid end to end in ascending ``doc_id`` order, each followed by an end id, and
cut into sequences of one length.  A file holds the sequences of one range of documents as
fixed-size lists: 16-bit ids and a mask that is false for the padding of the last sequence.
Batches are uncompressed, so a mapped file gives any sequence without copying.

Tasks write whole files under names of their own and report them only when complete; a
repeated task leaves an unreported file, which no reader opens.

Defined cases: a missing or empty text is its end id alone.  A missing ``doc_id`` comes
first; repeated ids are ordered by their text.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nowcast.llm.corpus import read_corpus, stored, whole_text
from nowcast.session import checkpoint_root

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
SEQUENCE = 2_048
#: Sequences in one record batch: 4 MB of ids.
BATCH = 1_024
#: Pre-tokens whose ids a Python worker remembers before it starts afresh (about 60 MB).
REMEMBERED = 300_000

_SCHEMA = pa.schema([("ids", pa.list_(pa.uint16(), SEQUENCE)), ("mask", pa.list_(pa.bool_(), SEQUENCE))])


def read_tokenizer(folder: str | None = None) -> str:
    """The tokenizer's definition (under 2 MB)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def byte_level() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


#: Letters and numbers whose class no Unicode version has changed; texts of these, ASCII signs and plain white space are split here.
_LETTERS, _NUMBERS = "A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f", "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"


class Remembered(dict):
    """The ids of each part of a text that was asked for, found by ``ids_of`` the first time."""

    def __init__(self, ids_of: Callable[[str], list[int]]):
        self.ids_of = ids_of

    def __missing__(self, part: str) -> bytes:
        ids = self[part] = array("H", self.ids_of(part)).tobytes()
        return ids


class WordEncoder:
    """Encodes texts by their pre-tokens and remembers the ids of each.

    No merge crosses pre-tokens, so each is encoded once, by the tokenizer's model alone, and
    looked up from then on.  A text with characters that are not known to be split alike
    everywhere is cut into words instead, which the whole tokenizer encodes: a space before a
    character that is not white space always starts a pre-token.
    """

    _SETTLED = re.compile(r"[\t-\r -~\u00a1-\u024f]*")
    _PRE_TOKEN = re.compile(
        rf"'(?:s|t|re|ve|m|ll|d)| ?[{_LETTERS}]+| ?[{_NUMBERS}]+| ?[^\t-\r {_LETTERS}{_NUMBERS}]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
    )
    #: Up to the next space that starts a word.
    _WORD = re.compile(r"(?s:.)[^ ]*(?: (?=\s|$)[^ ]*)*")

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        #: Of each byte, read as a code point: the character that stands for it in the vocabulary.
        self.letters = {byte: char for char, byte in byte_level().items()}
        self.pre_tokens, self.words = Remembered(self._pre_token_ids), Remembered(self._word_ids)

    def _pre_token_ids(self, pre_token: str) -> list[int]:
        return [token.id for token in self.model.tokenize(pre_token.encode().decode("latin-1").translate(self.letters))]

    def _word_ids(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 16-bit integers."""
        settled = self._SETTLED.fullmatch(text)
        pattern, known = (self._PRE_TOKEN, self.pre_tokens) if settled else (self._WORD, self.words)
        if len(known) > REMEMBERED:
            known.clear()
        return b"".join(map(known.__getitem__, pattern.findall(text)))


@lru_cache(maxsize=1)
def _word_encoder(definition: str) -> WordEncoder:
    """One encoder, with what it remembers, for all tasks of a Python worker."""
    return WordEncoder(definition)


def _open(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system that holds ``folder``, and the folder's path in it."""
    return pafs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


class SequenceWriter:
    """Appends ids to one stream file and cuts them into sequences."""

    def __init__(self, sink: pa.NativeFile):
        self.stream = pa.ipc.new_stream(sink, _SCHEMA)
        self.parts: list[bytes] = []
        self.size = 0

    def append(self, ids: bytes) -> None:
        self.parts.append(ids)
        self.size += len(ids)
        if self.size >= 2 * SEQUENCE * BATCH:
            self._flush(self.size // (2 * SEQUENCE) * SEQUENCE)

    def _flush(self, full: int) -> None:
        """Write the first ``full`` ids as whole sequences."""
        ids = np.frombuffer(b"".join(self.parts), "<u2")
        self._write(ids[:full], full)
        self.parts = [ids[full:].tobytes()]
        self.size = len(self.parts[0])

    def _write(self, ids: np.ndarray, used: int) -> None:
        step = SEQUENCE * BATCH
        for at in range(0, len(ids), step):
            part = ids[at : at + step]
            mask = np.arange(at, at + len(part)) < used
            arrays = [pa.FixedSizeListArray.from_arrays(pa.array(x), SEQUENCE) for x in (part, mask)]
            self.stream.write_batch(pa.RecordBatch.from_arrays(arrays, schema=_SCHEMA))

    def close(self) -> None:
        ids = np.frombuffer(b"".join(self.parts), "<u2")
        self._write(np.pad(ids, (0, -len(ids) % SEQUENCE)), len(ids))
        self.stream.close()


def _writer(folder: str, definition: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        encoder = _word_encoder(definition)
        end = np.array([END_ID], dtype="<u2").tobytes()
        name = f"{part:06d}-{uuid.uuid4().hex}.arrows"
        system, path = _open(folder)
        doc_ids, sizes = [], []
        with system.open_output_stream(f"{path}/{name}") as sink:
            writer = SequenceWriter(sink)
            for batch in batches:
                doc_ids.append(batch["doc_id"])
                for text in batch["text"]:
                    ids = encoder.encode(text.as_py())
                    writer.append(ids + end)
                    sizes.append(len(ids) // 2 + 1)
            writer.close()
        if sizes:
            n = np.array(sizes, dtype=np.int64)
            columns = {
                "doc_id": pa.chunked_array(doc_ids).combine_chunks(),
                "part": pa.array(np.full(len(n), part, dtype=np.int32)),
                "file": pa.array([name]).take(pa.array(np.zeros(len(n), dtype=np.int8))),
                "at": pa.array(np.cumsum(n) - n),
                "n_tokens": pa.array(n),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return write


def write_tokens(docs: DataFrame, folder: str, definition: str) -> DataFrame:
    """Write the ids of ``docs`` to ``folder``; returns where each document lies.

    Columns: ``doc_id``, ``part`` and ``file`` that hold it, ``at`` (its first id in the file),
    ``start`` (ids of all documents before it) and ``n_tokens`` with the end id.
    """
    system, path = _open(folder)
    system.create_dir(path, recursive=True)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", whole_text().alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = f"doc_id {id_type}, part int, file string, at long, n_tokens long"
    index = stored(rows.mapInArrow(_writer(folder, definition), schema), "token-index")
    # One row for each file, so this window and this broadcast stay small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    offsets = files.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    return index.join(F.broadcast(offsets), "part").withColumn("start", F.col("offset") + F.col("at")).drop("offset")


class SequenceReader:
    """Access to the ids of one stream file, without copying them where it can be mapped.

    Holds the batches of the ids read last.  Reading on takes the next ones, and reading
    further back starts afresh.
    """

    def __init__(self, folder: str, name: str):
        self.system, path = _open(folder)
        self.path = f"{path}/{name}"
        self._start()

    def _start(self) -> None:
        local = isinstance(self.system, pafs.LocalFileSystem)
        self.batches = iter(pa.ipc.open_stream(pa.memory_map(self.path) if local else self.system.open_input_stream(self.path)))
        self.first, self.last, self.held = 0, 0, []

    def read(self, at: int, n: int) -> np.ndarray:
        if at < self.first:
            self._start()
        while self.last < at + n:
            self.held.append(next(self.batches)["ids"].flatten().to_numpy())
            self.last += len(self.held[-1])
            while self.first + len(self.held[0]) <= at and len(self.held) > 1:
                self.first += len(self.held.pop(0))
        parts, start = [], self.first
        for ids in self.held:
            parts.append(ids[max(0, at - start) : max(0, at + n - start)])
            start += len(ids)
        parts = [part for part in parts if len(part)]
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def read_tokens(index: DataFrame, folder: str) -> DataFrame:
    """``index`` with the column ``ids``: each document's ids, read from its file, as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, reader = None, None
        for batch in batches:
            ids = []
            for file, at, n in zip(*(batch[c].to_pylist() for c in ("file", "at", "n_tokens"))):
                if file != name:
                    name, reader = file, SequenceReader(folder, file)
                ids.append(reader.read(at, n).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], [*batch.schema.names, "ids"])

    fields = [f"{f.name} {f.dataType.simpleString()}" for f in index.schema]
    return index.mapInArrow(read, ", ".join([*fields, "ids binary"]))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and report place, length and checksum of each."""
    folder = f"{checkpoint_root(spark)}/corpus/tokens-{uuid.uuid4().hex}"
    index = write_tokens(read_corpus(spark, data_dir, "documents"), folder, read_tokenizer())
    return read_tokens(index, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
