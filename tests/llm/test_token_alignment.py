"""Links between two tokenizers' tokens against whole texts encoded one by one."""

from __future__ import annotations

from collections import Counter

import pytest

from nowcast.llm import token_alignment
from nowcast.llm.token_store import read_tokenizer


def spans(ids: list[int], decoded: list[bytes]) -> list[tuple[int, int, int]]:
    found, at = [], 0
    for i in ids:
        found.append((at, at + len(decoded[i]), i))
        at = found[-1][1]
    return found


def whole_text(aligner: token_alignment.Aligner, text: str | None) -> tuple[str, list[int]] | None:
    """The groups and links of a text, by comparing all tokens with each other."""
    a = aligner.one.encode(f" {text}", add_special_tokens=False).ids if text else []
    b = aligner.other.encode(text) if text else []
    decoded = [b"".join(table[i] for i in ids) for table, ids in ((aligner.one_bytes, a), (aligner.other_bytes, b))]
    if not text or any(d != f" {text}".encode() for d in decoded):
        return None
    one, other = spans(a, aligner.one_bytes), spans(b, aligner.other_bytes)
    links = [x << 16 | y for s, e, x in one for t, f, y in other if s < f and t < e]
    groups, last = [], 0
    for cut in sorted({e for _, e, _ in one} & {e for _, e, _ in other}):
        groups.append("|".join(",".join(str(i) for _, e, i in side if last < e <= cut) for side in (one, other)))
        last = cut
    return ";".join(groups), links


@pytest.fixture(scope="module")
def texts(odd_texts):
    """Made-up texts with awkward white space, signs outside the vocabularies and a space sign of its own."""
    more = [" two  spaces", "end ", "a\n b\t c", "x▁y and more", "ｆｕｌｌ", "\U0001f9ff\U0001f9ff กุ", " a  b", "\0 0"]
    return [t if t is None else t[:3_000] for t in odd_texts] + more


@pytest.mark.parametrize("frequent", [3, 500_000])
def test_alignment_equals_that_of_whole_texts(spark, monkeypatch, texts, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    definition, pieces = read_tokenizer(), token_alignment.read_pieces()
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id int, text string, links string")
    found = token_alignment.weigh(token_alignment.align(docs, definition, pieces)).collect()

    aligner = token_alignment.Aligner(definition, pieces)
    expected = [whole_text(aligner, t) for t in texts]
    weights = Counter(link for own in expected if own for link in set(own[1]))
    best = {link >> 16: 0 for link in weights}
    for link, n in weights.items():
        best[link >> 16] = max(best[link >> 16], n)
    assert len(found) == len(texts)
    for row in found:
        groups, links = expected[row.doc_id] or ("", [])
        assert (row.groups, row.n_links, row.weight) == (groups, len(links), sum(weights[link] for link in links))
        assert row.n_best == sum(weights[link] == best[link >> 16] for link in links)


def test_no_documents(spark, no_docs):
    aligned = token_alignment.align(no_docs, read_tokenizer(), token_alignment.read_pieces())
    assert token_alignment.weigh(aligned).count() == 0
