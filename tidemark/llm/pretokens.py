"""Exact token ids of whole texts, encoding each distinct word-like piece only once per worker.

A byte-pair tokenizer first splits a text into pieces and then encodes each piece by itself.  Here
the split runs over arrays of code points and the pieces are looked up by hash in a worker-wide
cache; only pieces not seen before go through the tokenizers library.  Texts with characters
outside a small, stable range, or with a possible special token, go to the library whole, so the
ids always equal the library's own.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from tidemark.llm.hashtable import HashTable

CHUNK_CHARS = 1_000_000
CACHED_PIECES = 1_500_000

_END, _LETTER, _NUMBER, _SPACE, _OTHER, _RARE = range(6)
_TOP = 0x2030


@lru_cache(1)
def _classes() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class, lower case and hash value of each code point below _TOP; the last entry stands for all above."""
    kinds = np.full(_TOP + 1, _RARE, np.uint8)
    lower = np.arange(_TOP + 1, dtype=np.uint32)
    for code in [*range(0x20, 0x7F), *range(0xA0, 0x180), *range(0x2010, 0x2028), 9, 10, 11, 12, 13]:
        char = chr(code)
        kind = unicodedata.category(char)[0]
        kinds[code] = _SPACE if char.isspace() else {"L": _LETTER, "N": _NUMBER}.get(kind, _OTHER)
        if len(char.lower()) == 1:
            lower[code] = ord(char.lower())
        else:
            kinds[code] = _RARE
    kinds[0] = _END
    return kinds, lower, np.random.default_rng(7).integers(1, 2**63, _TOP + 1, np.uint64) * np.uint64(2) + np.uint64(1)


_BASE = 0x5851F42D4C957F2D


@lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        x = np.full(size, base, np.uint64)
        x[0] = 1
        out.append(np.multiply.accumulate(x))
    return out[0], out[1]


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each values[start:end], equal for equal content anywhere in the array."""
    size = max(1 << 19, 1 << int(len(values)).bit_length())
    power, inverse = _powers(size)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    h = (total[ends] - total[starts]) * inverse[starts]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _split(codes: np.ndarray, kinds: np.ndarray, words: bool) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the pieces; words: white space is dropped and digits stand alone."""
    runs = np.flatnonzero(np.concatenate([[True], kinds[1:] != kinds[:-1]]))
    ends = np.append(runs[1:], len(codes))
    kind, after = kinds[runs], np.append(kinds[runs[1:]], _END)
    starts = np.zeros(len(codes) + 1, bool)
    starts[runs] = True
    joined = np.zeros(len(runs), bool)
    if words:
        starts[:-1] |= kinds == _NUMBER
    else:
        space = np.flatnonzero((kind == _SPACE) & (after != _END))
        starts[ends[space] - 1] = True
        own = space[codes[ends[space] - 1] == 0x20]
        joined[own + 1] = True
        starts[ends[own]] = False
    quote = np.flatnonzero((kind == _OTHER) & (after == _LETTER) & ~joined & (ends - runs == 1) & (codes[runs] == 0x27))
    if quote.size:
        first = ends[quote]
        a, b = codes[first], codes[np.minimum(first + 1, len(codes) - 1)]
        taken = np.isin(a, [ord(c) for c in "stmd"]).astype(np.int64)
        taken += 2 * (((a == ord("r")) | (a == ord("v"))) & (b == ord("e")) | (a == ord("l")) & (b == ord("l")))
        first, taken = first[taken > 0], taken[taken > 0]
        starts[first] = False
        starts[first + taken] = True
    at = np.flatnonzero(starts[:-1])
    to = np.append(at[1:], len(codes))
    keep = kinds[at] != _END
    if words:
        keep &= kinds[at] != _SPACE
    return at[keep], to[keep]


@dataclass
class Encoded:
    """Token ids of a few texts, one after another; counts: ids per text."""

    counts: np.ndarray
    ids: np.ndarray


class PieceEncoder:
    """Encodes texts as the tokenizers library does for one vocabulary file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        self.words = spec["pre_tokenizer"]["type"] != "ByteLevel"
        self.clear()

    def clear(self) -> None:
        self.table = HashTable(18)
        self.begin, self.length = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.store, self.used = np.zeros(1 << 18, np.uint32), 0

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        length = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for one in ids for i in one), np.uint32, int(length.sum()))
        while self.used + len(flat) > len(self.store):
            self.store = np.concatenate([self.store, np.zeros_like(self.store)])
        self.store[self.used : self.used + len(flat)] = flat
        self.table.add(keys, np.arange(len(keys)) + len(self.begin))
        self.begin = np.concatenate([self.begin, self.used + np.cumsum(length) - length])
        self.length = np.concatenate([self.length, length])
        self.used += len(flat)

    def _pieces(self, texts: Sequence[str]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[int]]:
        """The joined texts; start, end, hash and text number of each piece; the texts left to the library."""
        whole = [i for i, t in enumerate(texts) if "\0" in t or "<|" in t]
        kinds_of, lower, value_of = _classes()
        while True:
            skip = set(whole)
            joined = "\0".join("" if i in skip else t for i, t in enumerate(texts)) + "\0"
            codes = np.minimum(np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32), _TOP)
            kinds = kinds_of[codes]
            breaks = np.flatnonzero(kinds == _END)
            rare = np.unique(np.searchsorted(breaks, np.flatnonzero(kinds == _RARE)))
            if not rare.size:
                break
            whole += rare.tolist()
        if self.words:
            codes = lower[codes]
        starts, ends = _split(codes, kinds, self.words)
        keys = hash_spans(value_of[codes], starts, ends)
        return joined, starts, ends, keys, np.searchsorted(breaks, starts), whole

    def _entries(self, joined: str, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The cache's entry for each piece; unknown pieces are encoded first."""
        if len(self.begin) > CACHED_PIECES:
            self.clear()
        found = self.table.get(keys)
        new = np.flatnonzero(found < 0)
        if new.size:
            fresh, first = np.unique(keys[new], return_index=True)
            at = new[first]
            self._learn(fresh, [joined[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            found[new] = self.table.get(keys[new])
        return found

    def lengths(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Hash and token count of every piece of the texts."""
        joined, starts, ends, keys, _, _ = self._pieces(texts)
        found = self._entries(joined, starts, ends, keys)
        return keys, self.length[found]

    def count(self, texts: Sequence[str], frequent: HashTable | None = None) -> np.ndarray:
        """Tokens of each text; frequent: token counts of common pieces, looked up before the cache."""
        joined, starts, ends, keys, owner, whole = self._pieces(texts)
        length = frequent.get(keys) if frequent else np.full(len(keys), -1)
        rest = np.flatnonzero(length < 0)
        found = self._entries(joined, starts[rest], ends[rest], keys[rest])
        length[rest] = self.length[found]
        counts = np.bincount(owner, length, len(texts)).astype(np.int64)
        for i in whole:
            counts[i] = len(self.tokenizer.encode(texts[i], add_special_tokens=False).ids)
        return counts

    def encode(self, texts: Sequence[str], end_id: int) -> Encoded:
        """Ids of each text, followed by end_id."""
        joined, starts, ends, keys, owner, whole = self._pieces(texts)
        found = self._entries(joined, starts, ends, keys)
        length = self.length[found]
        cached = np.bincount(owner, length, len(texts)).astype(np.int64)
        direct = {i: np.array(self.tokenizer.encode(texts[i], add_special_tokens=False).ids, np.uint32) for i in whole}
        counts = cached + 1
        for i, ids in direct.items():
            counts[i] = len(ids) + 1
        begin = np.cumsum(counts) - counts
        out = np.full(int(counts.sum()), end_id, np.uint32)
        before = np.cumsum(length) - length
        steps = np.arange(int(length.sum())) - np.repeat(before, length)
        place = before + (begin - np.cumsum(cached) + cached)[owner]
        out[np.repeat(place, length) + steps] = self.store[np.repeat(self.begin[found], length) + steps]
        for i, ids in direct.items():
            out[begin[i] : begin[i] + len(ids)] = ids
        return Encoded(counts, out)


@lru_cache(2)
def encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a vocabulary file, kept between tasks."""
    return PieceEncoder(path)


def chunks(texts: pa.Array, most: int = CHUNK_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts (null: empty) of about `most` characters together, with the place of the first."""
    start, size, held = 0, 0, []
    for i, text in enumerate(texts):
        text = text.as_py() or ""
        if held and size + len(text) > most:
            yield start, held
            start, size, held = i, 0, []
        held.append(text)
        size += len(text) + 1
    if held:
        yield start, held
