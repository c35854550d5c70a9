"""Hashed word shingles of whole texts, computed over arrays of bytes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tidemark.llm.pretokens import hash_spans

_LOWER = np.arange(256)
_LOWER[65:91] += 32
_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64)[_LOWER] * np.uint64(2) + np.uint64(1)
_GAP = np.zeros(256, bool)
_GAP[[0x20, *range(0x09, 0x0E)]] = True
_WORD = 0x9E3779B97F4A7C15


def word_hashes(texts: Sequence[str], gaps: np.ndarray = _GAP) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word (A-Z in lower case, split at white space or at the bytes that `gaps` marks) and the number of words per text."""
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
    gap = gaps[data]
    edges = np.flatnonzero(np.diff(gap, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    limits = np.cumsum([len(t) + 1 for t in raw])
    return hash_spans(_VALUES[data], starts, ends), np.bincount(np.searchsorted(limits, starts, side="right"), minlength=len(raw))


def shingle_sets(texts: Sequence[str], width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the shingles of `width` words of each text.

    A text with fewer words has its whole word sequence as one shingle; without words it has none.
    """
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    joined = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        joined = joined * np.uint64(_WORD) + words[k : k + len(joined)]
    joined ^= joined >> np.uint64(32)
    joined *= np.uint64(0xD6E8FEB86659FD93)
    joined ^= joined >> np.uint64(29)
    sets = []
    for end, count in zip(ends.tolist(), counts.tolist()):
        if count >= width:
            one = np.sort(joined[end - count : end - width + 1])
            sets.append(one[np.concatenate([[True], one[1:] != one[:-1]])])
        elif count:
            whole = count
            for word in words[end - count : end].tolist():
                whole = (whole * 0x5851F42D4C957F2D + word) % 2**64
            sets.append(np.array([whole], np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
