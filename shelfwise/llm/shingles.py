"""Sets of hashed word shingles, computed on arrays for a whole batch of texts."""

from __future__ import annotations

import numpy as np

WORDS = 5

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole 64-bit number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(max(1, n), _FACTOR, np.uint64), dtype=np.uint64)


def shingle_sets(texts: list[str], words: int = WORDS) -> list[np.ndarray]:
    """The sorted distinct 64-bit hashes of every text's shingles.

    A-Z are lower-cased and words are what white space (U+0020, U+0009 to U+000D) separates.  A text
    with fewer words than a shingle has its whole sequence as one shingle; one without words has none.
    """
    data = b"\n".join([t.encode("utf-8", "surrogatepass").lower() for t in texts] + [b""])
    codes = np.frombuffer(data, np.uint8)
    inside = ~((codes == 32) | ((codes >= 9) & (codes <= 13)))
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return [np.zeros(0, np.uint64) for _ in texts]
    ends = np.flatnonzero(inside & ~np.append(inside[1:], False)) + 1
    lengths = ends - starts
    letters = codes[inside]
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    hashes = _mix(np.add.reduceat(_BYTES[letters] * _powers(int(lengths.max()))[place], first))
    text_ends = np.cumsum([len(t.encode("utf-8", "surrogatepass")) + 1 for t in texts])
    bounds = np.searchsorted(starts, np.concatenate([[0], text_ends]))
    weights = _powers(2 * words)[words:]
    rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        rolled += hashes[k: k + len(rolled)] * weights[k]
    rolled = _mix(rolled)
    out = []
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= words:
            out.append(np.unique(rolled[a: b - words + 1]))
        elif b > a:
            out.append(_mix((hashes[a:b] * weights[: b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
