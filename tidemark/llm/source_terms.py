"""Where a source's word use differs from its language's, and which sources of a language differ most.

The frequencies come from an index built in a single pass: each task gathers postings (the documents and
the count per source of every term) in a block of bounded size and writes the full block as a run in term
order.  Runs are dealt by term over hash shards; Spark's sort merges a shard's runs, spilling where
they exceed memory, and each term's postings are added up as they stream by.  Divergences follow in a second stream
over the frequencies.  A pair of sources starts at its divergence over all terms as if neither used any, and
only terms that one of them uses correct it.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.words import term_table, terms
from tidemark.workspace import new_folder

SCALE = 1_000_000_000
_POSTINGS = "lang int, term binary, documents long, sources array<int>, counts array<long>"
_BLOCK = 1_000_000
_CELLS = 2_000_000


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(values))


def _run(counts: dict[tuple[int, int], Counter], documents: dict[int, Counter]) -> Iterator[pa.RecordBatch]:
    """The block's postings in order of language and term."""
    for lang in sorted(documents):
        of_lang = sorted((source, c) for (at, source), c in counts.items() if at == lang)
        ordered = sorted(documents[lang])
        step = max(1, _CELLS // len(of_lang))
        for low in range(0, len(ordered), step):
            part = ordered[low : low + step]
            found = np.array([[c.get(t, 0) for t in part] for _, c in of_lang], np.int64).T
            row, column = np.nonzero(found)
            sources = np.array([source for source, _ in of_lang], np.int32)[column]
            sizes = np.bincount(row, minlength=len(part))
            yield pa.record_batch([
                pa.array(np.full(len(part), lang, np.int32)), pa.array(part, pa.binary()),
                pa.array([documents[lang][t] for t in part], pa.int64()), _lists(sources, sizes), _lists(found[row, column], sizes),
            ], names=["lang", "term", "documents", "sources", "counts"])


def _postings(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Runs of postings from rows of (lang, source, text); a new block starts once one has `most` postings."""
    table = term_table(digits=False)
    counts, documents, size = {}, {}, 0
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            found = terms(text, table)
            here, there = counts.setdefault((lang, source), Counter()), documents.setdefault(lang, Counter())
            size -= len(here) + len(there)
            here.update(found)
            there.update(set(found))
            size += len(here) + len(there)
            if size > most:
                yield from _run(counts, documents)
                counts, documents, size = {}, {}, 0
    yield from _run(counts, documents)


def _merge(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Adds up neighbouring postings of the same term, keeping terms in at least `least` documents."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        held, whole = _added(table.to_batches()[0]) if table.num_rows else (None, None)
        if whole is not None:
            yield whole.filter(pa.array(whole["documents"].to_numpy() >= least))
    if held is not None:
        yield held.filter(pa.array(held["documents"].to_numpy() >= least))


def _added(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """The last term's postings, which may go on in the next batch, and those of the terms before it."""
    lang, term = batch["lang"].to_numpy(), batch["term"].to_pylist()
    new = np.array([True, *(a != b for a, b in zip(term, term[1:]))])
    new[1:] |= lang[1:] != lang[:-1]
    first = np.flatnonzero(new)
    group = np.repeat(np.cumsum(new) - 1, np.diff(batch["sources"].offsets.to_numpy()))
    source, count = batch["sources"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()
    order = np.lexsort((source, group))
    group, source, count = group[order], source[order], count[order]
    start = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]) | (source[1:] != source[:-1])])) if len(group) else np.zeros(0, np.int64)
    sizes = np.bincount(group[start], minlength=len(first))
    total = np.add.reduceat(count, start) if len(start) else count
    out = pa.record_batch([
        pa.array(lang[first]), pa.array([term[i] for i in first.tolist()], pa.binary()),
        pa.array(np.add.reduceat(batch["documents"].to_numpy(), first)), _lists(source[start], sizes), _lists(total, sizes),
    ], names=["lang", "term", "documents", "sources", "counts"])
    return out.slice(len(first) - 1), out.slice(0, len(first) - 1)


def term_frequencies(docs: DataFrame, least: int, block: int = _BLOCK) -> DataFrame:
    """Documents and counts per source of each term in at least `least` documents of its language.

    `docs` has lang and source as numbers, and text as UTF-8 bytes.
    """
    runs = docs.select("lang", "source", "text").mapInArrow(lambda batches: _postings(batches, block), _POSTINGS)
    merged = runs.repartition("lang", "term").sortWithinPartitions("lang", "term")
    return merged.mapInArrow(lambda batches: _merge(batches, least), _POSTINGS)


def _share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * (count + 2) / total) in whole numbers of 64 bits, by long division in steps of 1000."""
    whole, rest = np.divmod(count + 2, total)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digit
    return whole + 1


def _apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _corrections(batches: Iterator[pa.RecordBatch], totals: dict[int, tuple[np.ndarray, np.ndarray, int]],
                 top: int) -> Iterator[pa.RecordBatch]:
    """Per pair of sources, what the terms seen here add to their divergence; per source, its `top` terms here.

    `totals` holds each language's sources, the denominators of their shares, and that of the language's.
    """
    added, best = {}, {}
    for batch in batches:
        langs, words = batch["lang"].to_numpy(), batch["term"].to_pylist()
        offsets = batch["sources"].offsets.to_numpy()
        source, count = batch["sources"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()
        for lang in np.unique(langs).tolist():
            sources, total, whole = totals[lang]
            rows = np.flatnonzero(langs == lang)
            step = max(1, _CELLS // len(sources))
            for part in np.split(rows, range(step, len(rows), step)):
                size = offsets[part + 1] - offsets[part]
                at = np.repeat(offsets[part] - np.cumsum(size) + size, size) + np.arange(size.sum()) - offsets[0]
                found = np.zeros((len(part), len(sources)), np.int64)
                found[np.repeat(np.arange(len(part)), size), np.searchsorted(sources, source[at])] = count[at]
                share, general = _share(found, total), _share(found.sum(1), np.int64(whole))
                unused = _share(np.zeros(len(sources), np.int64), total)
                sums = added.setdefault(lang, np.zeros((len(sources), len(sources)), np.int64))
                for i, one in enumerate(sources.tolist()):
                    used = np.flatnonzero(found[:, i])
                    change = _apart(share[used, i, None], share[used]) - _apart(unused[i], unused)
                    shared = found[used] > 0  # these terms come up for the other source as well
                    sums[i] += change.sum(0)
                    sums[:, i] += (change * ~shared).sum(0)
                    more = used[share[used, i] > general[used]]
                    value = _apart(share[more, i], general[more])
                    if len(more) > top:
                        likely = value >= np.partition(value, -top)[-top]
                        more, value = more[likely], value[likely]
                    new = [(-v, words[part[r]]) for v, r in zip(value.tolist(), more.tolist())]
                    best[one] = heapq.nsmallest(top, best.get(one, []) + new)
    rows = [(a, b, None, int(v)) for lang, sums in added.items() for a, line in zip(totals[lang][0].tolist(), sums)
            for b, v in zip(totals[lang][0].tolist(), line) if a != b]
    rows += [(one, None, word, -v) for one, found in best.items() for v, word in found]
    columns = list(zip(*rows)) or [[]] * 4
    kinds = [pa.int32(), pa.int32(), pa.binary(), pa.int64()]
    yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["source", "other", "term", "value"])


def audit_sources(docs: DataFrame, least: int = 10, top: int = 10) -> DataFrame:
    """How far apart the sources of each language are, and the terms that set each source apart.

    `docs` has text, lang and source; nulls count as empty text.  A term is a run of letters and characters outside
    ASCII, A-Z in lower case; each language keeps those in at least `least` of its documents.  Per
    language and source, part `pair` ranks all other sources by divergence, and part `term` the `top` terms
    that the source uses more than its language.  Returns lang, source, part, item, value, rank; equal values rank
    by item.  A source without terms is compared as well; a language without kept terms has divergences
    of 0.  The list of sources, whose pairs the result holds, is sent to every task.
    """
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "source-terms")
    named = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    groups = sorted(tuple(r) for r in named.select("lang", "source").distinct().collect())
    langs = {lang: i for i, lang in enumerate(sorted({lang for lang, _ in groups}))}
    numbers = spark.createDataFrame([(lang, source, langs[lang], i) for i, (lang, source) in enumerate(groups)],
                                    "lang_name string, source_name string, lang int, source int")
    numbered = named.withColumnsRenamed({"lang": "lang_name", "source": "source_name"}).join(
        F.broadcast(numbers), ["lang_name", "source_name"]).select("lang", "source", F.col("text").cast("binary").alias("text"))
    term_frequencies(numbered, least).write.parquet(f"{folder}/frequencies")
    frequencies = spark.read.parquet(f"{folder}/frequencies")

    kept = {r["lang"]: r["terms"] for r in frequencies.groupBy("lang").agg(F.count("*").alias("terms")).collect()}
    used = frequencies.select(F.explode(F.arrays_zip("sources", "counts")).alias("one")).groupBy("one.sources").agg(F.sum("one.counts").alias("used"))
    used = {r["sources"]: r["used"] for r in used.collect()}
    of_lang = {}
    for i, (lang, _) in enumerate(groups):
        of_lang.setdefault(langs[lang], []).append(i)
    totals = {lang: (np.array(sources), np.array([used.get(i, 0) + 2 * kept[lang] for i in sources], np.int64),
                     sum(used.get(i, 0) for i in sources) + 2 * kept[lang]) for lang, sources in of_lang.items() if lang in kept}
    found = frequencies.mapInArrow(lambda batches: _corrections(batches, totals, top), "source int, other int, term binary, value long")
    found.write.parquet(f"{folder}/corrections")
    found = spark.read.parquet(f"{folder}/corrections")

    sizes = spark.createDataFrame(
        [(lang, source, langs[lang], i, used.get(i, 0), kept.get(langs[lang], 0)) for i, (lang, source) in enumerate(groups)],
        "lang string, source string, number int, id int, used long, terms long")
    unused = 1 + F.expr(f"if(terms = 0, 0, {2 * SCALE} div (used + 2 * terms))")
    one = sizes.withColumn("p", unused)
    two = one.select("number", F.col("id").alias("other"), F.col("source").alias("item"), F.col("p").alias("q"))
    corrections = found.where("other is not null").groupBy(F.col("source").alias("id"), "other").agg(F.sum("value").alias("change"))
    pairs = one.join(two, "number").where("id != other").join(corrections, ["id", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item",
        F.expr("terms * ((p - q) * (p - q) div (p + q)) + coalesce(change, 0)").alias("value"))
    marked = found.where("term is not null").join(sizes.select("lang", F.col("source").alias("name"), "id"), F.col("source") == F.col("id")).select(
        "lang", F.col("name").alias("source"), F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), "value")

    def ranked(rows: DataFrame) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))

    return ranked(pairs).unionAll(ranked(marked).where(F.col("rank") <= top))
