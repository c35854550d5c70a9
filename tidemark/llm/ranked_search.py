"""The documents that match each of a set of queries best, by term weights and frequencies.

Each task ranks its own documents in blocks.  In a block every query term has an impact list: its documents by
what the term adds to their score, highest first.  A query reads its lists from the top; each document
met is looked up in all other lists at once, which marks its places there as seen.  The best position of a list is
the end of its unbroken seen part.  No document still unseen can score more than the impacts at
the best positions add up to, so a query stops once that sum is below its lowest ranked score; not when equal, as ties
go by document id.  The ranking is carried from block to block, so later blocks stop early.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.words import term_table, terms
from tidemark.workspace import new_folder

_PLACES = 4_000_000
_STEP = 16


class Ranking:
    """The best documents of one query so far, highest score first."""

    def __init__(self, most: int):
        self.most, self.scores, self.ids = most, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def lowest(self) -> int:
        """What a document has to reach to be ranked."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.lowest
        if good.any():
            scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
            order = np.lexsort((ids, -scores))[: self.most]
            self.scores, self.ids = scores[order], ids[order]


class ImpactLists:
    """Impact lists of a block of documents, and for each document its places in them."""

    def __init__(self, ids: np.ndarray, begin: np.ndarray, term: np.ndarray, impact: np.ndarray, n_terms: int):
        self.ids, self.begin, self.term, self.impact = ids, begin, term, impact
        owner = np.repeat(np.arange(len(ids)), np.diff(begin))
        order = np.lexsort((-impact, term))
        self.listed, self.listed_impact = owner[order], impact[order]
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.list_begin = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.marked = np.zeros(len(order) + 1, bool)  # the last one stays unmarked and ends every search for a gap
        self.met = np.zeros(len(ids), bool)
        self.wanted = np.zeros(n_terms, bool)

    def search(self, query: np.ndarray, ranking: Ranking) -> int:
        """Adds the block's best documents for the terms of `query` to `ranking`; returns how many it looked up."""
        begin, end = self.list_begin[query], self.list_begin[query + 1]
        query, begin, end = query[end > begin], begin[end > begin], end[end > begin]
        self.wanted[query] = True
        best, read, step, looked_up = begin.copy(), begin.copy(), _STEP, []
        while True:
            bound = int(self.listed_impact[np.maximum(best - 1, begin)][best < end].sum())
            if (best == end).all() or (bound < ranking.lowest and (best > begin).all()):
                break
            upto = np.minimum(read + step, end)
            found = np.unique(np.concatenate([self.listed[a:b] for a, b in zip(read.tolist(), upto.tolist())]))
            read, step = upto, step * 2
            found = found[~self.met[found]]
            if len(found):
                self.met[found] = True
                looked_up.append(found)
                self._look_up(found, ranking)
            for i in np.flatnonzero(best < end).tolist():
                gap = int(self.marked[best[i] : end[i] + 1].argmin())
                best[i] = min(best[i] + gap, end[i]) if not self.marked[best[i] + gap] else end[i]
        for found in looked_up:
            self.met[found] = False
        for a, b in zip(begin.tolist(), end.tolist()):
            self.marked[a:b] = False
        self.wanted[query] = False
        return sum(map(len, looked_up))

    def _look_up(self, found: np.ndarray, ranking: Ranking) -> None:
        """Scores documents over all their terms in the query and marks their places in its lists."""
        size = self.begin[found + 1] - self.begin[found]
        at = np.repeat(self.begin[found] - np.cumsum(size) + size, size) + np.arange(size.sum())
        row, at = (x[self.wanted[self.term[at]]] for x in (np.repeat(np.arange(len(found)), size), at))
        self.marked[self.place[at]] = True
        first = np.flatnonzero(np.diff(row, prepend=-1))
        ranking.add(np.add.reduceat(self.impact[at], first), self.ids[found])


def _index(docs: DataFrame, words: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms, and the query terms it holds with their frequencies."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = term_table(digits=True)
        for batch in batches:
            lengths, sizes, found, times = [], [], [], []
            for text in batch.column(1).to_pylist():
                all_terms = terms(text, table)
                term, count = np.unique(np.array([words[t] for t in all_terms if t in words], np.int32), return_counts=True)
                lengths.append(len(all_terms))
                sizes.append(len(term))
                found.append(term)
                times.append(count)
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            lists = (pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int64), *x]), k))
                     for x, k in ((found, pa.int32()), (times, pa.int64())))
            yield pa.record_batch([batch.column(0), pa.array(lengths, pa.int64()), *lists], names=["doc_id", "length", "terms", "times"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(index, "doc_id long, length long, terms array<int>, times array<long>")


def _search(index: DataFrame, queries: list[tuple[int, np.ndarray]], weights: np.ndarray, total: tuple[int, int], most: int) -> DataFrame:
    documents, all_terms = total

    def block(held: list[pa.RecordBatch]) -> ImpactLists:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        term, times = (rows[c].flatten().to_numpy() for c in ("terms", "times"))
        begin = rows["terms"].offsets.to_numpy().astype(np.int64)
        length = np.array([50 + 50 * n * documents // all_terms for n in rows["length"].to_pylist()], np.int64)
        impact = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * np.repeat(length, np.diff(begin))))
        return ImpactLists(rows["doc_id"].to_numpy(), begin - begin[0], term, impact, len(weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rankings = [Ranking(most) for _ in queries]

        def add(held: list[pa.RecordBatch]) -> None:
            lists = block(held)
            for (_, query), ranking in zip(queries, rankings):
                lists.search(query, ranking)

        held, places = [], 0
        for batch in batches:
            held.append(batch)
            places += len(batch["terms"].flatten())
            if places > _PLACES:
                add(held)
                held, places = [], 0
        if places:
            add(held)
        sizes = [len(r.ids) for r in rankings]
        yield pa.record_batch([
            pa.array(np.repeat(np.array([i for i, _ in queries], np.int64), sizes)),
            pa.array(np.concatenate([np.zeros(0, np.int64), *(r.ids for r in rankings)])),
            pa.array(np.concatenate([np.zeros(0, np.int64), *(r.scores for r in rankings)])),
        ], names=["item_id", "doc_id", "score"])

    return index.mapInArrow(search, "item_id long, doc_id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, most: int = 50, most_chars: int = 1 << 24) -> DataFrame:
    """The `most` best documents for each query: item_id, rank, doc_id, score.

    `docs` has doc_id and text, `queries` item_id and text.  Terms are runs of letters, digits and
    characters outside ASCII, A-Z in lower case.  A term found in few documents weighs more; a term's share
    in a score grows ever more slowly with its frequency and shrinks with the document's length.  Only scores above 0 are
    ranked; equal scores rank by doc_id.  Queries with the same item_id are one query with the terms of all.  Null or empty
    queries, and queries with null item_id, find nothing; documents with null or empty text or null doc_id are never
    found, though the latter count in the statistics.  Rows that repeat a document rank as documents of their own.  Queries are sent to every task;
    above `most_chars` characters they are answered in several passes over the documents.
    """
    spark = docs.sparkSession
    items = queries.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    passes = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // most_chars) or 1
    found = None
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect()
        one = _answer(docs, [(r["item_id"], r["text"].encode()) for r in part], most, new_folder(spark, "ranked-search"))
        found = found.unionAll(one) if found else one
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def _answer(docs: DataFrame, items: list[tuple[int, bytes]], most: int, folder: str) -> DataFrame:
    table, by_item = term_table(digits=True), {}
    for item, text in items:
        by_item.setdefault(item, set()).update(terms(text, table))
    words = {word: i for i, word in enumerate(sorted(set().union(*by_item.values())))}
    _index(docs, words).write.parquet(folder)
    index = docs.sparkSession.read.parquet(folder)
    documents, all_terms = index.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(words))], np.int64)
    queries = [(item, np.array(sorted(words[w] for w in found), np.int64)) for item, found in sorted(by_item.items()) if found]
    return _search(index.where("doc_id is not null and length > 0"), queries, weights, (documents, all_terms), most)
