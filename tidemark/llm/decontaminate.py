"""Finding copies of benchmark passages in documents, allowing a few edits.

A copy with at most k edits still shares most of its character q-grams with the passage, all on
nearby diagonals (place in the document minus place in the passage).  Shared q-grams are counted in
overlapping diagonal bands; bands with at least length + 1 - q * (k + 1) of them are aligned, and
the copy counts if its edit distance is within k.  Passages under FUZZY characters are common enough
as parts of other words that only exact copies between word boundaries count.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.hashtable import HashTable
from tidemark.llm.pretokens import chunks

Q = 9
FUZZY = 24
_FILTER_BITS = 22
_HITS = 4_000_000


def _codes(texts: list[str]) -> np.ndarray:
    """Code points of the texts with A-Z in lower case, each text followed by a value outside Unicode."""
    codes = np.frombuffer("\0".join(texts).encode("utf-32-le", "surrogatepass") + bytes(4), np.uint32).copy()
    codes[(codes >= 65) & (codes <= 90)] += 32
    codes[np.cumsum([len(t) + 1 for t in texts]) - 1] = 0x110000
    return codes


def _grams(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the Q code points from each place on."""
    base, mix = 0x5851F42D4C957F2D, np.uint64(0x9E3779B97F4A7C15)
    h = codes * mix
    h ^= h >> np.uint64(31)
    last, width = h[Q - 1 :], 1
    while width < Q - 1:  # Q - 1 is a power of two
        h = h[:-width] * np.uint64(pow(base, width, 2**64)) + h[width:]
        width *= 2
    out = h[: len(last)] * np.uint64(base) + last
    return out ^ (out >> np.uint64(32))


class Passages:
    """Q-gram index of benchmark passages; passages under Q characters are left out."""

    def __init__(self, ids: list[int], texts: list[str], edits: float):
        kept = [(i, t) for i, t in zip(ids, texts) if len(t) >= Q]
        self.ids = np.array([i for i, _ in kept], np.int64)
        self.codes = _codes([t for _, t in kept]) if kept else np.zeros(0, np.uint32)
        self.length = np.array([len(t) for _, t in kept], np.int64)
        self.begin = np.cumsum(self.length + 1) - self.length - 1
        self.budget = np.minimum(self.length * edits, (self.length - Q) // Q).astype(np.int64)
        self.budget[self.length < FUZZY] = 0
        self.needed = self.length + 1 - Q * (self.budget + 1)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.table = HashTable(4)
        if not kept:
            return
        grams = _grams(self.codes)
        owner = np.repeat(np.arange(len(kept)), self.length + 1)[: len(grams)]
        place = np.arange(len(grams)) - self.begin[owner]
        inside = place + Q <= self.length[owner]
        grams, owner, place = grams[inside], owner[inside], place[inside]
        order = np.argsort(grams, kind="stable")
        self.owner, self.place = owner[order], place[order]
        keys, self.first, self.times = np.unique(grams[order], return_index=True, return_counts=True)
        self.table.add(keys, np.arange(len(keys)))
        self.filter[keys >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text number, passage number, start and edit distance of each copy found (the best of each text and passage)."""
        none = (np.zeros(0, np.int64),) * 4
        codes = _codes(texts)
        if len(codes) < Q or not len(self.ids):
            return none
        grams = _grams(codes)
        at = np.flatnonzero(self.filter[grams >> np.uint64(64 - _FILTER_BITS)])
        entry = self.table.get(grams[at])
        at, entry = at[entry >= 0], entry[entry >= 0]
        if not at.size:
            return none
        ends = np.cumsum([len(t) + 1 for t in texts])
        regions = []
        step = max(1, int(_HITS // self.times[entry].mean()))
        for low in range(0, len(at), step):  # bounds memory where q-grams are common
            regions.append(self._bands(at[low : low + step], entry[low : low + step], ends, low > 0, low + step < len(at)))
        text, item, band, count = (np.concatenate(x) for x in zip(*regions))
        _, first, group = np.unique(np.stack([text, item, band]), axis=1, return_index=True, return_inverse=True)
        total = np.bincount(group.ravel(), count)
        keep = first[total >= self.needed[item[first]]]
        return self._align(codes, ends, text[keep], item[keep], band[keep])

    def _bands(self, at: np.ndarray, entry: np.ndarray, ends: np.ndarray, before: bool, after: bool) -> tuple[np.ndarray, ...]:
        """Text, passage, diagonal band and count of shared q-grams; before, after: more of them lie on that side.

        Bands with a single q-gram are left out, unless a copy there could reach across a side with more.
        """
        first, last = at[0], at[-1]
        times = self.times[entry]
        slot = np.repeat(self.first[entry] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item = self.owner[slot]
        at = np.repeat(at, times)
        text = np.searchsorted(ends, at, side="right")
        band = (at - self.place[slot]) // (self.budget[item] + 1)
        low = int(band.min()) - 1
        span, items = int(band.max()) - low + 1, len(self.ids)
        key = (text * items + item) * span + band - low
        keys, count = np.unique(np.concatenate([key, key - 1]), return_counts=True)
        pair, band = np.divmod(keys, span)
        likely = count >= np.minimum(self.needed[pair % items], 2)
        if before or after:
            reach = self.length[item] + self.budget[item]
            cut = key[(before & (at - reach <= first)) | (after & (at + reach >= last))]
            likely |= np.isin(keys, np.concatenate([cut, cut - 1]))
        pair, band, count = pair[likely], band[likely], count[likely]
        return pair // items, pair % items, band + low, count

    @staticmethod
    def _whole_words(codes: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether no word goes on across the start or the end of each stretch."""
        def in_word(at: np.ndarray) -> np.ndarray:
            return np.array([c < 0x110000 and chr(c).isalnum() for c in codes[np.clip(at, 0, len(codes) - 1)].tolist()], bool)

        end = start + length
        return ~(in_word(start - 1) & (start > 0) & in_word(start)) & ~(in_word(end - 1) & in_word(end))

    def _align(self, codes: np.ndarray, ends: np.ndarray, text: np.ndarray, item: np.ndarray, band: np.ndarray) -> tuple[np.ndarray, ...]:
        """Edit distance of each passage to the best stretch of text on the 2 * (budget + 1) diagonals of its band."""
        best, where = np.zeros(len(text), np.int64), np.zeros(len(text), np.int64)
        order = np.argsort(self.length[item], kind="stable")
        for low in range(0, len(order), 512):
            rows = order[low : low + 512]
            it, width = item[rows], self.budget[item[rows]] + 1
            diagonals = np.arange(2 * int(width.max()))
            start = band[rows] * width
            begin = (ends[text[rows]] - np.diff(ends, prepend=0)[text[rows]])[:, None]
            end = (ends[text[rows]] - 1)[:, None]
            far = 1 << 20
            cost = np.where(diagonals < 2 * width[:, None], 0, far)
            done = np.zeros((len(rows), len(diagonals)), np.int64)
            for i in range(int(self.length[it].max())):
                place = start[:, None] + diagonals + i
                inside = (place >= begin) & (place < end)
                here = codes[np.clip(place, 0, len(codes) - 1)]
                want = self.codes[np.minimum(self.begin[it] + i, len(self.codes) - 1)][:, None]
                step = np.where(inside, cost + (here != want), cost + 1)
                step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
                cost = np.minimum.accumulate(step - diagonals, axis=1) + diagonals
                last = self.length[it] == i + 1
                done[last] = cost[last]
            done[diagonals >= 2 * width[:, None]] = far
            best[rows], where[rows] = done.min(1), start + done.argmin(1)
        good = np.flatnonzero(best <= self.budget[item])
        good = good[(self.length[item[good]] >= FUZZY) | self._whole_words(codes, where[good], self.length[item[good]])]
        good = good[np.lexsort((where[good], best[good], item[good], text[good]))]
        text, item, best, where = text[good], item[good], best[good], where[good]
        first = np.ones(len(good), bool)
        first[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1])
        text, item, best, where = text[first], item[first], best[first], where[first]
        return text, item, np.maximum(where - (ends - np.diff(ends, prepend=0))[text], 0), best


def unsearchable_passages(benchmark: DataFrame) -> DataFrame:
    """The rows of `benchmark` whose text has under Q characters, too few to search for."""
    return benchmark.where(F.length("text") < Q)


def _items(benchmark: DataFrame) -> DataFrame:
    return benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null").distinct()


def find_passages(docs: DataFrame, benchmark: DataFrame, edits: float = 0.08, most_chars: int = 1 << 26) -> DataFrame:
    """Documents that hold a copy of a benchmark passage: doc_id, item_id, start, edits.

    One row per row of `docs` and passage found; start is the copy's first character, give or take
    its edits.  `edits` is the edit budget as a share of the passage's length.  Letter case A-Z
    is ignored.  Passages under FUZZY characters must be copied exactly, between word boundaries.
    Those of `unsearchable_passages` match nothing and are counted in a warning; nulls match nothing.  Passages are
    sent to every task; above `most_chars` characters they are searched for in several passes.
    """
    items = _items(benchmark)
    found = None
    for index in _indexes(items, edits, most_chars):
        one = _find(docs, index)
        found = found.unionAll(one) if found else one
    return found


def _indexes(items: DataFrame, edits: float, most_chars: int) -> Iterator[Broadcast]:
    """Indexes of the passages, each of about `most_chars` characters at most and sent to every task."""
    chars, short = items.agg(F.sum(F.length("text")), F.count_if(F.length("text") < Q)).first()
    if short:
        logging.getLogger(__name__).warning("%d passages under %d characters are not searched for", short, Q)
    passes = -(-(chars or 0) // most_chars) or 1
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).toPandas()
        yield items.sparkSession.sparkContext.broadcast(Passages(part["item_id"].tolist(), part["text"].tolist(), edits))


def _find(docs: DataFrame, index: Broadcast) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch.column(1)):
                text, item, start, best = index.value.find(texts)
                yield pa.record_batch({
                    "doc_id": batch.column(0).take(pa.array(first + text)), "item_id": index.value.ids[item],
                    "start": start, "edits": best.astype(np.int32),
                })

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(find, "doc_id long, item_id long, start long, edits int")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, edits: float = 0.08, most_chars: int = 1 << 26) -> DataFrame:
    """The rows of `docs` whose text holds no copy of a benchmark passage, as `find_passages` finds them, whatever their doc_id.

    Rows are dropped where they are searched, so nothing is shuffled.
    """
    def without(index: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for first, texts in chunks(batch.column("text")):
                    keep[first + index.value.find(texts)[0]] = False
                yield batch.filter(pa.array(keep))

        return clean

    for index in _indexes(_items(benchmark), edits, most_chars):
        docs = docs.mapInArrow(without(index), docs.schema)
    return docs
