"""Hash all words of many texts at once with NumPy.

Words are runs of bytes other than space and 0x09 to 0x0D. A word's 64-bit hash
is a polynomial over a random value per byte, mixed at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CHUNK_BYTES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, _STEP | np.uint64(1), dtype=np.uint64))


_SHORT = _powers(1024)


def _hash(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in ``data`` and the byte offsets where they start."""
    raw = np.frombuffer(data, np.uint8)
    space = np.concatenate([[True], _SPACE[raw], [True]])
    starts = np.flatnonzero(space[:-1] & ~space[1:])
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    sizes = np.flatnonzero(~space[:-1] & space[1:]) - starts
    letters = np.flatnonzero(~space[1:-1])
    firsts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    inside = np.arange(len(letters)) - np.repeat(firsts, sizes)
    powers = _SHORT if sizes.max() <= len(_SHORT) else _powers(int(sizes.max()))
    return mix(np.add.reduceat(_BYTES[raw[letters]] * powers[inside], firsts)), starts


def hashed_words(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order. Short texts are hashed together."""
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) <= CHUNK_BYTES):
            size += len(texts[end]) + 1
            end += 1
        hashes, starts = _hash(b"\n".join(texts[at:end]))
        bounds = np.cumsum([0] + [len(t) + 1 for t in texts[at:end]])
        cuts = np.searchsorted(starts, bounds)
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield hashes[a:b]
        at = end


def runs_of(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive words, by doubling the run length."""
    out, size, power, done, shift = None, 1, words, 0, n
    while shift:
        if shift & 1:
            part = power[done:done + len(words) - n + 1]
            out = part.copy() if out is None else mix(out * _STEP + part)
            done += size
        shift >>= 1
        if shift:
            power = mix(power[:-size] * _STEP + power[size:])
            size *= 2
    return out
