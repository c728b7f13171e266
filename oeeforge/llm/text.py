"""Words and word hashes of UTF-8 text, computed with numpy over bytes.

A sequence hash is a polynomial over 64-bit integers (wrapping), mixed at
the end: the hash of any stretch follows from prefix sums, so all stretches
of a text cost one pass.
"""

from __future__ import annotations

import numpy as np

#: Bytes of words keep their value, with A-Z in lower case; all others become a space.
FOLDED = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = np.ones((2, 1), np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> np.ndarray:
    """Powers of the base and of its inverse, for exponents below ``n``."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.ones((2, 2 * n), np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, _INVERSE
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """What :func:`hashes_between` needs to know of a sequence."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(np.multiply(values, _powers_to(n + 1)[0, :n], dtype=np.uint64), out=sums[1:])
    return sums


def hashes_between(sums: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash of the values from start to before stop, for every pair."""
    return mix((sums[stops] - sums[starts]) * _powers_to(len(sums))[1, starts])


def stretch_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:stop]`` for every pair of positions."""
    return hashes_between(prefix_sums(values), starts, stops)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive values (none if there are fewer)."""
    starts = np.arange(max(0, len(words) - size + 1))
    return stretch_hashes(words, starts, starts + size)


def spaced_words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, start, stop) of the words between ASCII white space, with
    positions in bytes."""
    raw = np.frombuffer(data, np.uint8)
    space = np.ones(len(raw) + 2, bool)
    space[1:-1] = _SPACES[raw]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return stretch_hashes(raw, edges[::2], edges[1::2]), edges[::2], edges[1::2]


def folded_words(text: str) -> list[bytes]:
    """Words of letters and digits (every non-ASCII character counts as a
    letter), with A-Z in lower case, as UTF-8."""
    return text.encode("utf-8", "replace").translate(FOLDED).split()
