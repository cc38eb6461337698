"""Fingerprints of words and byte windows, computed on whole arrays.

Text is handled as UTF-8 bytes in NumPy arrays, so a task spends its time in
array operations and not in a Python loop over words.  A range of bytes has
the fingerprint  sum(R[byte] * K**offset) mod 2**64  with a random value R per
byte and an odd K; prefix sums give it for any range in constant time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_K = np.uint64(0x9E3779B97F4A7C15)
_K_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20).integers(
    1, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """K**i and K**-i for i below ``n``; kept for the next call."""
    if _POWERS.get("up", np.empty(0)).size < n:
        size = 1 << max(16, (n - 1).bit_length())
        for name, base in (("up", _K), ("down", _K_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def lowered(text: bytes) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[np.frombuffer(text, np.uint8)]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`range_hash` takes any range."""
    up, _ = _powers(data.size + 1)
    sums = np.zeros(data.size + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:-1], out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) \
        -> np.ndarray:
    """Fingerprints of the byte ranges [start, end)."""
    _, down = _powers(sums.size)
    return mix((sums[end] - sums[start]) * down[start])


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes that are not ASCII white space."""
    solid = np.zeros(data.size + 2, np.int8)
    solid[1:-1] = ~_IS_SPACE[data]
    edges = np.flatnonzero(np.diff(solid))
    return edges[0::2], edges[1::2]


def word_hashes(data: np.ndarray) -> np.ndarray:
    """One fingerprint per word, in order."""
    start, end = word_bounds(data)
    return range_hash(prefix_sums(data), start, end)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of runs of ``size`` words, in order.  A text with fewer
    words has one run, all its words; a text without words has none."""
    if words.size == 0:
        return words
    size = min(size, words.size)
    total = np.zeros(words.size - size + 1, np.uint64)
    for i in range(size):
        total = total * _K + words[i:i + total.size]
    return mix(total)


def encoded(text: str | None) -> bytes:
    """UTF-8 bytes of a text; null is empty."""
    return text.encode("utf-8", "surrogatepass") \
        if isinstance(text, str) else b""


def pieces(texts: Iterable[str | bytes | None], most: int = 1 << 18) \
        -> Iterator[list[bytes]]:
    """The texts as UTF-8, a few at a time that together hold about ``most``
    bytes, so that working memory doesn't depend on how many texts a batch
    has."""
    held, size = [], 0
    for text in texts:
        raw = text if isinstance(text, bytes) else encoded(text)
        if held and size + len(raw) > most:
            yield held
            held, size = [], 0
        held.append(raw)
        size += len(raw) + 1
    if held:
        yield held


class Words:
    """The words of several texts, as arrays.

    ``words[first[i]:first[i + 1]]`` are the fingerprints of the words of text
    i, ``start`` and ``end`` their places in ``data``, where text i begins at
    ``offset[i]``.
    """

    def __init__(self, texts: list[bytes], lower: bool = False,
                 letters_only: bool = False):
        joined = b"\n".join(texts)
        self.data = lowered(joined) if lower else np.frombuffer(
            joined, np.uint8)
        spaced = _TO_SPACE[self.data] if letters_only else self.data
        self.start, self.end = word_bounds(spaced)
        self._sums = prefix_sums(spaced)
        self.words = range_hash(self._sums, self.start, self.end)
        self.offset = np.zeros(len(texts) + 1, np.int64)
        np.cumsum([len(t) + 1 for t in texts], out=self.offset[1:])
        self.first = np.searchsorted(self.start, self.offset)

    def prefixes(self, size: int) -> np.ndarray:
        """Fingerprints of the first ``size`` bytes of every word."""
        short = range_hash(self._sums, self.start,
                           np.minimum(self.end, self.start + size))
        return mix(short + np.uint64(size))

    def of(self, i: int) -> np.ndarray:
        return self.words[self.first[i]:self.first[i + 1]]


#: ASCII other than letters and digits becomes a space.
_TO_SPACE = np.arange(256, dtype=np.uint8)
_TO_SPACE[[b for b in range(128) if not chr(b).isalnum()]] = 32
