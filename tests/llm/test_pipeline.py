"""The corpus pipeline from stored documents to token ids."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from nowcast.llm import byte_bpe
from tests.llm.conftest import prose


def test_pipeline_filters_mixes_and_keeps_random_order(spark, tmp_path):
    """Made-up prose with copies, near copies, junk and texts too long for one chunk of the encoder."""
    texts = [prose(i, 8_000 if i % 5 == 0 else 120) for i in range(60)]
    dropped = [None, "", "too short", "### $$$ %%% " * 80, texts[1], texts[2].replace(" the ", " a ", 1)]
    rows = [(i, t, "web", "en") for i, t in enumerate([*texts, *dropped])]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()

    codec = byte_bpe._codec(byte_bpe.read_ranks())
    assert found and {r.doc_id for r in found} <= set(range(len(texts)))
    for row in found:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert codec.decode(ids) == texts[row.doc_id] and row.n_tokens == len(ids)
    long = [len(texts[r.doc_id]) > byte_bpe.CHUNK for r in found]
    assert any(long) and long != sorted(long) and long != sorted(long, reverse=True)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
