"""Word and shingle hashes of whole batches of texts as flat numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

#: Odd, so it has an inverse modulo 2**64 and the hash of a word does not depend on its position.
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1
#: Bytes that are neither ASCII letters and digits nor part of another character.
MARKS = np.array([c < 0x80 and not chr(c).isalnum() for c in range(256)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so different values stay different)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """Words of a batch: their hashes in order, and where each text's words begin and end."""

    hashes: np.ndarray
    bounds: np.ndarray  # of text i: hashes[bounds[i]:bounds[i + 1]]


def word_hashes(
    texts: Sequence[str | None], lower: bool = True, letters_only: bool = False, stem: int = 0
) -> Words:
    """Hash every word (a run without ASCII white space) of every text; a null text has no words.

    With `lower`, the letters A-Z count as a-z. With `letters_only`, words also end at ASCII marks.
    With `stem`, a hash of its first `stem` bytes follows each word's own.
    """
    raw = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
    ends = np.cumsum([len(r) + 1 for r in raw], dtype=np.int64)
    data = np.frombuffer(b" ".join(raw) + b" ", dtype=np.uint8)
    space = np.empty(len(data) + 1, dtype=bool)
    space[0] = True
    if letters_only:
        np.take(MARKS, data, out=space[1:])
    else:
        np.logical_or(data == 0x20, data - np.uint8(0x09) < 5, out=space[1:])
    edge = np.flatnonzero(space[1:] != space[:-1])
    starts, stops = edge[0::2], edge[1::2]
    size = 1 << max(16, int(len(data)).bit_length())
    if lower:
        data = data + (data - np.uint8(0x41) < 26).view(np.uint8) * np.uint8(32)
    letters = data.astype(np.uint64)
    letters += np.uint64(1)
    letters *= _powers(BASE, size)[: len(data)]
    total = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(letters, dtype=np.uint64)))
    bounds = np.concatenate(([0], np.searchsorted(starts, ends)))
    if stem:
        starts, bounds = np.repeat(starts, 2), bounds * 2
        stops = np.repeat(stops, 2)
        stops[1::2] = np.minimum(stops[1::2], starts[1::2] + stem)
    h = total[stops] - total[starts]
    h *= _powers(pow(BASE, -1, 1 << 64), size)[starts]
    return Words(mix(h + (stops - starts).astype(np.uint64)), bounds)


def shingles(words: Words, size: int) -> Words:
    """Hashes of each run of `size` words; a shorter text with words has one, of all its words."""
    h, bounds = words.hashes, words.bounds
    counts = np.diff(bounds)
    if not len(h):
        return Words(h, bounds)
    padded = np.concatenate((h, np.zeros(size - 1, dtype=np.uint64)))
    out = np.zeros(len(h), dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(BASE) + padded[k : k + len(h)]
    short = np.flatnonzero((counts > 0) & (counts < size))
    for i in short:
        one = size + int(counts[i])
        for x in h[bounds[i] : bounds[i + 1]].tolist():
            one = (one * BASE + x) & MASK
        out[bounds[i]] = one
    number = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate(([0], np.cumsum(number)))
    at = np.arange(offsets[-1]) + np.repeat(bounds[:-1] - offsets[:-1], number)
    return Words(mix(out[at]), offsets)


def distinct(h: np.ndarray) -> np.ndarray:
    """Sorted distinct values (for short arrays much faster than np.unique)."""
    h = np.sort(h)
    return h[np.concatenate((h[:1] == h[:1], h[1:] != h[:-1]))]


def pieces(texts: Sequence[str | None], most: int = 300_000) -> Iterator[slice]:
    """Cut a batch into runs of whole texts with about `most` characters, to bound the arrays."""
    start, held = 0, 0
    for i, t in enumerate(texts):
        held += len(t or "")
        if held >= most:
            yield slice(start, i + 1)
            start, held = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
