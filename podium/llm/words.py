"""Words of many texts at once, as flat arrays of 64-bit hashes.

The functions work on the raw UTF-8 bytes of a chunk of texts. A word is a run
of bytes other than space, tab, newline, vertical tab, form feed and carriage
return. Every step is a pass of numpy over the whole chunk, so the cost does
not depend on how many words or texts the chunk holds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

#: Texts are worked on in chunks of about this many bytes, which bounds the
#: memory of a task whatever the number of rows in a batch.
CHUNK_BYTES = 1_000_000

_SPACES = b" \t\n\x0b\x0c\r"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def _byte_values(lower: bool) -> np.ndarray:
    """A fixed random 64-bit value per byte; 0 for white space."""
    values = np.random.default_rng(20_240_229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if lower:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(_SPACES)] = 0
    return values


_VALUES = {lower: _byte_values(lower) for lower in (False, True)}
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < size:
        size = max(size, CHUNK_BYTES + 200_000)
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers = tuple(tables)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of a chunk of texts in order."""

    buffer: np.ndarray  # the texts' bytes, each text followed by a newline
    starts: np.ndarray  # first byte of each word in the buffer
    ends: np.ndarray  # the byte after each word
    hashes: np.ndarray  # 64-bit hash of each word
    offsets: np.ndarray  # text i holds the words offsets[i]:offsets[i + 1]
    text_starts: np.ndarray  # first byte of each text in the buffer


def hash_words(texts: Sequence[bytes], lower: bool) -> Words:
    """Find and hash the words of ``texts``; ``lower`` folds A-Z first."""
    joined = b"\n".join(texts) + b"\n"
    buffer = np.frombuffer(joined, np.uint8)
    values = _VALUES[lower][buffer]
    inside = values != 0
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    text_ends = np.cumsum(lengths)
    powers, inverses = _power_tables(len(buffer))
    if len(starts):
        hashes = mix(np.add.reduceat(values * powers[:len(buffer)], starts) * inverses[starts])
    else:
        hashes = np.zeros(0, np.uint64)
    offsets = np.concatenate([[0], np.searchsorted(starts, text_ends)])
    return Words(buffer, starts, ends, hashes, offsets, text_ends - lengths)


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` consecutive words. A shorter non-empty sequence
    counts as one shingle, apart from those of full length."""
    if len(hashes) == 0:
        return hashes
    width = min(n, len(hashes))
    out = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        out = (out + hashes[k:len(hashes) - width + 1 + k]) * np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
    return mix(out)


def chunks(texts: Sequence[bytes], size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts have about ``size`` bytes together."""
    begin = total = 0
    for i, text in enumerate(texts):
        total += len(text) + 1
        if total >= size:
            yield begin, i + 1
            begin, total = i + 1, 0
    if begin < len(texts):
        yield begin, len(texts)


def take_runs(values: np.ndarray, begins: np.ndarray, lengths: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbered ``runs`` of ``values`` one after another, and where each
    ends in the result, with a 0 in front."""
    lengths = lengths[runs]
    ends = np.cumsum(lengths)
    at = np.repeat(begins[runs] - (ends - lengths), lengths) + np.arange(lengths.sum())
    return values[at], np.concatenate([[0], ends])
