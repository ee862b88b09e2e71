"""Word and word-sequence hashes of whole texts, computed with numpy.

A word is a run of letters, digits and underscores, compared without case.
Characters outside ASCII count as letters, except for general punctuation
and symbols. Hashes are stable between processes and machines.
"""

from __future__ import annotations

import functools
import re

import numpy as np

#: Text longer than this is hashed in blocks, cut between words.
BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_PUNCTUATION = re.compile("[\u0080-\u00a9\u00ab-\u00b4\u00b6-\u00b9\u00bb-\u00bf\u2000-\u206f\u3000-\u303f]+")
_WORD_BYTES = np.array([b >= 0x80 or chr(b).isalnum() or b == 0x5F for b in range(256)])


@functools.lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    n = BLOCK_BYTES + 8
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def _blocks(data: np.ndarray) -> list[np.ndarray]:
    """Pieces of at most BLOCK_BYTES, cut between words; only a longer word is cut itself."""
    out = []
    while len(data) > BLOCK_BYTES:
        gaps = np.flatnonzero(~_WORD_BYTES[data[:BLOCK_BYTES]])
        at = int(gaps[-1]) + 1 if len(gaps) else BLOCK_BYTES
        out.append(data[:at])
        data = data[at:]
    return [*out, data]


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the words of ``text`` in order; empty for null."""
    if not text:
        return np.zeros(0, np.uint64)
    lowered = text.lower()
    if not lowered.isascii():
        lowered = _PUNCTUATION.sub(" ", lowered)
    up, down = _powers()
    found = []
    for data in _blocks(np.frombuffer(lowered.encode("utf-8", "replace"), np.uint8)):
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = _WORD_BYTES[data]
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
        found.append(mix((sums[ends] - sums[starts]) * down[starts]))
    return np.concatenate(found)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one run."""
    size = min(size, len(words))
    if size == 0:
        return np.zeros(0, np.uint64)
    n = len(words) - size + 1
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = (total + words[i : i + n]) * np.uint64(_BASE)
    return mix(total)


def number_repeats(hashes: np.ndarray) -> np.ndarray:
    """Make equal hashes distinct by their occurrence number (first, second, ...)."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    same = np.concatenate(([False], ranked[1:] == ranked[:-1]))
    if not same.any():
        return hashes
    run_start = np.maximum.accumulate(np.where(same, 0, np.arange(len(ranked))))
    number = (np.arange(len(ranked)) - run_start).astype(np.uint64)
    out = hashes.copy()
    out[order] = np.where(number > 0, mix(ranked + number * np.uint64(_BASE)), ranked)
    return out
