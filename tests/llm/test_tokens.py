"""Encoding, token files, mixing and the rows they keep."""

from __future__ import annotations

import json
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from nowcast.llm import byte_bpe, mixing, token_store
from tests.llm.conftest import SCHEMA


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks()


def test_long_texts_encode_as_a_whole(docs, odd_texts, ranks):
    codec = byte_bpe._codec(ranks)
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert len(rows) == len(odd_texts) + 1
    for r in rows:
        text = odd_texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == codec.encode_ordinary(text)
        assert bytes(r.bytes) == text.encode()


def test_large_batches_are_taken_in_parts():
    texts = ["x" * (byte_bpe.PART // 3)] * 7 + [""] * 3 + ["y" * (byte_bpe.PART + 1)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(11)), "text": texts})
    parts = list(byte_bpe.in_parts(iter([batch, batch.slice(0, 0), batch.slice(8)]), "text"))
    assert [part["doc_id"].to_pylist() for part in parts] == [[0, 1, 2], [3, 4, 5], [6, 7, 8, 9], [10], [8, 9], [10]]


def test_token_files_hold_the_ids_in_order(spark, docs, odd_texts, tmp_path):
    definition = token_store.read_tokenizer()
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    index = token_store.write_tokens(docs, str(tmp_path), definition)
    rows = sorted(token_store.read_tokens(index, str(tmp_path)).collect(), key=lambda r: r.start)
    start = 0
    for r, i in zip(rows, sorted([*range(len(odd_texts)), 3]), strict=True):
        ids = tokenizer.encode(odd_texts[i] or "", add_special_tokens=False).ids + [token_store.END_ID]
        assert (r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) == (i, start, ids)
        start += len(ids)


def test_no_documents(no_docs, ranks, tmp_path):
    assert byte_bpe.encode(no_docs, ranks).count() == 0
    assert token_store.write_tokens(no_docs, str(tmp_path), token_store.read_tokenizer()).count() == 0
    assert mixing.mix(no_docs).count() == 0


def test_special_tokens_are_ordinary_text():
    definition = token_store.read_tokenizer()
    assert "<|endoftext|>" in json.dumps(json.loads(definition)["added_tokens"])
    assert len(token_store.WordEncoder(definition).encode("<|endoftext|>")) > 2


def test_texts_in_parts_have_the_ids_of_the_whole(odd_texts):
    definition = token_store.read_tokenizer()
    tokenizer, encoder = Tokenizer.from_str(definition), token_store.WordEncoder(definition)
    tokenizer.encode_special_tokens = True
    # Made-up texts: every character up to U+024F in turn, next to letters, numbers, signs and white space.
    characters = [f"a{c}b {c}1{c}{c}.{c} '{c} \n {c}" for c in map(chr, range(1, 0x250))]
    spaces = ["it's 'S  x \n\n y\t z  ", "  ", " 漢字 \u00a0x  é\u2028 y ", "I'll'll ' s 12a½b", *[t or "" for t in odd_texts]]
    texts = [*characters, *spaces]
    found = [encoder.encode(text) for text in texts]
    assert [np.frombuffer(ids, "<u2").tolist() for ids in found] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_plain_texts_pass_only_new_pre_tokens_to_the_model():
    encoder = token_store.WordEncoder(token_store.read_tokenizer())
    asked, ids_of = [], encoder.pre_tokens.ids_of
    encoder.pre_tokens.ids_of = lambda pre_token: asked.append(pre_token) or ids_of(pre_token)
    for text in ("one two, two.\nThree", "one two.\nThree three"):
        encoder.encode(text)
    assert sorted(asked) == sorted(["one", " two", ",", ".", "\n", "Three", " three"])


def test_mixture_follows_poisson_counts_and_weights(spark):
    rows = [(i, "x" * 10, "en", "big" if i % 4 else "small", 0, "", 0) for i in range(8_000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix(docs, {"big": 1.0, "small": 1.0})
    assert mixed.columns == docs.columns
    copies = Counter(r.doc_id for r in mixed.select("doc_id").collect())
    small = [copies[i] for i in range(0, 8_000, 4)]
    assert abs(np.mean(small) - 2) < 0.15
    for k in range(5):
        assert abs(small.count(k) / len(small) - math.exp(-2) * 2**k / math.factorial(k)) < 0.04


def test_unnamed_sources_drop_out_and_missing_ones_are_sources(docs):
    assert {r.source for r in mixing.mix(docs, {"s1": 1.0}).collect()} <= {"s1"}
    assert "source" in mixing.mix(docs).columns
