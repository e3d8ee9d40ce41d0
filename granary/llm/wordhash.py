"""64-bit hashes of words and of word windows, a whole text at a time.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.
"""

from __future__ import annotations

import functools

import numpy as np

CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@functools.lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _INVERSE):
        p = np.full(length, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p))
    return out[0], out[1]


def join_words(text: str | None, fold: bool = False) -> bytes:
    """The words of a text joined by one space; ``fold`` lower-cases A-Z."""
    raw = (text or "").encode()
    return b" ".join((raw.lower() if fold else raw).split())


def _chunk_hashes(joined: bytes) -> np.ndarray:
    codes = np.frombuffer(joined, np.uint8)
    breaks = np.flatnonzero(codes == _SPACE)
    starts = np.concatenate(([0], breaks + 1))
    size = max(CHUNK * 2, 1 << (len(codes) - 1).bit_length())
    up, down = _powers(size)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[codes] * up[: len(codes)])))
    ends = np.concatenate((breaks, [len(codes)]))
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(joined: bytes) -> np.ndarray:
    """One hash per word of ``join_words``' result; long texts go in chunks
    that end between words."""
    if not joined:
        return np.empty(0, np.uint64)
    if len(joined) <= CHUNK:
        return _chunk_hashes(joined)
    parts, at = [], 0
    while at < len(joined):
        end = joined.find(b" ", at + CHUNK)
        end = len(joined) if end < 0 else end
        parts.append(_chunk_hashes(joined[at:end]))
        at = end + 1
    return np.concatenate(parts)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words, in text order."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    h = words[:n].copy()
    for k in range(1, size):
        h ^= h >> np.uint64(29)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        h += words[k:k + n]
    return mix(h)
