"""Hashes of words and of any stretch of a text, for whole blocks of text at once.

A text is taken as its UTF-8 bytes. One running sum over the bytes gives the hash
of any stretch from two lookups, wherever it stands, so equal stretches of two
texts hash alike. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Texts are handled together until they reach this many bytes.
BLOCK_BYTES = 1 << 20

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**i modulo 2**64 for i below n (at least)."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all of them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def running_sums(data: np.ndarray) -> np.ndarray:
    """Sums that ``stretch_hashes`` reads; one more than there are bytes."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE_INVERSE, len(data)), out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each stretch [start, end) of the bytes behind ``sums``."""
    return mix((sums[ends] - sums[starts]) * powers(BASE, len(sums))[starts])


def blocks(texts: Iterable[bytes | None], most: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The texts in order, gathered until they hold ``most`` bytes; null counts as empty."""
    held: list[bytes] = []
    size = 0
    for text in texts:
        held.append(text or b"")
        size += len(held[-1])
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and each text's number of words.

    Words are runs of bytes other than space and tab to carriage return.
    """
    data = np.frombuffer(b" ".join([*texts, b""]), dtype=np.uint8)
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts), dtype=np.int64)
    edges = np.flatnonzero(np.diff(SPACE[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    limits = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, limits), prepend=0)
    hashes = np.empty(len(starts), dtype=np.uint64)
    # A part at a time, since the sums take many times the memory of the text.
    cuts = np.unique(np.searchsorted(starts, np.arange(0, len(data) + BLOCK_BYTES, BLOCK_BYTES)))
    for a, b in zip(cuts, cuts[1:]):
        first, last = starts[a], ends[b - 1]
        hashes[a:b] = stretch_hashes(running_sums(data[first:last]), starts[a:b] - first, ends[a:b] - first)
    return hashes, counts
