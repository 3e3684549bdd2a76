"""Hashes of word windows, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Bytes of text hashed together; a longer text is hashed on its own.
CHUNK_BYTES = 2_000_000

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_FACTOR = 0x5851F42D4C957F2D
_INVERSE = pow(_FACTOR, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers; different inputs stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(factor: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``factor``, modulo 2**64."""
    if factor not in _powers or len(_powers[factor]) < size:
        steps = np.full(max(size, CHUNK_BYTES + 1), factor, dtype=np.uint64)
        steps[0] = 1
        _powers[factor] = np.multiply.accumulate(steps)
    return _powers[factor][:size]


def chunks(texts: Iterable[str | None], most: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """The texts as bytes, null as empty, in lists of up to ``most`` bytes or one text."""
    chunk: list[bytes] = []
    size = 0
    for text in texts:
        raw = (text or "").encode()
        if chunk and size + len(raw) > most:
            yield chunk
            chunk, size = [], 0
        chunk.append(raw)
        size += len(raw) + 1
    if chunk:
        yield chunk


def shingle_hashes(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``width`` words, and the end of each text's hashes.

    A-Z count as a-z, and words are runs of anything but space and ``\\t`` to
    ``\\r``.  A text with fewer words has one hash, of all its words; a text
    without words has none.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    edges = np.diff(_SPACE[data].astype(np.int8), prepend=np.int8(1))
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER[data] + np.uint64(1)) * powers(_FACTOR, len(data)), out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(data))[starts])

    last_word = np.searchsorted(starts, text_ends)  # words before the end of each text
    counts = np.diff(last_word, prepend=0)
    left = np.repeat(last_word, counts) - np.arange(len(words))  # words from here to the text's end
    total = np.zeros(len(words), dtype=np.uint64)
    for k in range(width):
        there = left > k
        part = np.roll(words, -k) * np.uint64(2 * k + 3) + np.uint64(k + 1)
        total += np.where(there, mix(part), np.uint64(0))
    first = np.zeros(len(words), dtype=bool)
    first[(last_word - counts)[counts > 0]] = True
    whole = (left >= width) | first
    return mix(total[whole]), np.cumsum(np.where(counts == 0, 0, np.maximum(counts - width + 1, 1)))
