"""Hashed character n-grams of whole batches of texts, as NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: Characters handled at once, so that the arrays stay in a processor's cache; a text is never split.
BLOCK = 1_000_000


def runs(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Runs of consecutive texts that fit a block: the first one's index, and the texts."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BLOCK or i + 1 == len(texts):
            yield first, texts[first : i + 1]
            first, size = i + 1, 0


def blocks(texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of consecutive texts: the first one's index, their code points end to end, and where each ends."""
    for first, part in runs(texts):
        codes = np.frombuffer("".join(part).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        yield first, codes, np.cumsum([len(t) for t in part])


def ngram_hashes(codes: np.ndarray, n: int, bits: int) -> np.ndarray:
    """For each position with ``n`` code points from it on, their hash in ``bits`` bits."""
    if len(codes) < n:
        return np.empty(0, dtype=np.uint32)
    last = len(codes) - n + 1
    hashed = np.full(last, 2166136261 + n, dtype=np.uint32)
    for k in range(n):
        hashed ^= codes[k : k + last]
        hashed *= np.uint32(16777619)
        hashed ^= hashed >> np.uint32(15)
    hashed *= np.uint32(0x85EBCA6B)
    return hashed >> np.uint32(32 - bits)


@lru_cache(maxsize=2)
def _powers(log_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the rolling hash's base and of its inverse, modulo 2**64."""
    found = []
    for base in (0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)):
        factors = np.full(1 << log_size, base, dtype=np.uint64)
        factors[0] = 1
        found.append(np.cumprod(factors))
    return found[0], found[1]


def prefix_sums(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of ``codes`` weighted by powers of a base, and the factors that undo a start's power."""
    powers, inverses = _powers(max(20, len(codes).bit_length()))
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * powers[: len(codes)], out=sums[1:])
    return sums, inverses


def mixed(hashed: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    hashed = (hashed ^ (hashed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashed ^ (hashed >> np.uint64(32))


def window_hashes(codes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit rolling hash of every window of ``n`` codes, at the same cost for any ``n``."""
    if len(codes) < n:
        return np.empty(0, dtype=np.uint64)
    sums, inverses = prefix_sums(codes)
    return mixed((sums[n:] - sums[:-n]) * inverses[: len(codes) - n + 1])


def owners(ends: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The text that holds each position, and whether the ``n`` code points from there on stay in it."""
    text = np.searchsorted(ends, at, side="right")
    return text, at + n <= ends[text]


def shapes(codes: np.ndarray) -> np.ndarray:
    """Code points with small letters as ``a``, capitals as ``A`` and digits as ``0``; other signs stay."""
    table = np.array([ord("A" if chr(c).isupper() else "a" if chr(c).isalpha() else "0" if chr(c).isdigit() else chr(c)) for c in range(0x250)], dtype=np.uint32)
    return np.where(codes < len(table), table[np.minimum(codes, len(table) - 1)], np.uint32(ord("a")))


def distinct(sorted_values: np.ndarray) -> np.ndarray:
    """Each of the sorted values once."""
    return sorted_values[np.append(True, sorted_values[1:] != sorted_values[:-1])[: len(sorted_values)]]


def present(
    texts: list[str], ngrams: tuple[int, ...], bits: int, wanted: np.ndarray | None = None, shaped: bool = False
) -> np.ndarray:
    """The hashed n-grams of each text, each once, as ``text << bits | hash``; only those flagged in ``wanted`` if given."""
    found = []
    for first, codes, ends in blocks(texts):
        codes = shapes(codes) if shaped else codes
        block = []
        for n in ngrams:
            grams = ngram_hashes(codes, n, bits)
            at = np.arange(len(grams)) if wanted is None else np.flatnonzero(wanted[grams])
            text, inside = owners(ends, at, n)
            block.append(((first + text[inside]) << bits) | grams[at[inside]])
        found.append(distinct(np.sort(np.concatenate(block))))
    return np.concatenate(found) if found else np.empty(0, dtype=np.int64)


def repeated_share(texts: list[str], n: int = 24) -> np.ndarray:
    """How much of each text repeats itself: the share of its ``n``-character windows that stand in it before."""
    share = np.zeros(len(texts))
    for first, codes, ends in blocks(texts):
        grams = (window_hashes(codes, n) >> np.uint64(33)).astype(np.int64)
        text, inside = owners(ends, np.arange(len(grams)), n)
        keys = distinct(np.sort((text[inside] << 31) | grams[inside]))
        windows = np.bincount(text[inside], minlength=len(ends))
        share[first : first + len(ends)] = 1 - np.bincount(keys >> 31, minlength=len(ends)) / np.maximum(windows, 1)
        share[first : first + len(ends)][windows == 0] = 0
    return share
