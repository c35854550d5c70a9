"""URL filtering by host and path rules, looked up in a memory-mapped sorted array of digests.

The rule file holds the sorted 64-bit xxhash of each rule's text (host followed by path), the
texts themselves and their verdicts.  For a URL, every parent domain combined with every path
prefix of a length that some rule has is hashed and searched; a hit counts only if the stored text
is equal, so colliding digests never decide.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}


def write_rules(rules: Iterable[tuple[str, str, str]], path: str) -> None:
    """Writes (host, path, verdict) rules as one file; verdict is ``allow`` or ``block``, the last of equal rules counts."""
    rules = [(host.translate(_UPPER_TO_LOWER), path, verdict) for host, path, verdict in rules]
    last = {host + path: (len(path), verdict == "block") for host, path, verdict in rules}
    labels = sorted({host.count(".") + 1 for host, _, _ in rules})
    rows = sorted((xxhash.xxh64_intdigest(text.encode()), text.encode(), *rest) for text, rest in last.items())
    texts = [text for _, text, _, _ in rows]
    lengths = sorted({n for _, _, n, _ in rows})
    with open(path, "wb") as out:
        out.write(np.array([len(rows), len(lengths), len(labels), *lengths, *labels], "<u8").tobytes())
        out.write(np.array([digest for digest, *_ in rows], "<u8").tobytes())
        out.write(np.cumsum([0, *map(len, texts)]).astype("<u8").tobytes())
        out.write(np.array([block for *_, block in rows], np.uint8).tobytes() + b"".join(texts))


class Rules:
    """A memory-mapped rule file."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        count, lengths, labels = map(int, data[:24].view("<u8"))
        at = 24 + 8 * (lengths + labels)
        sizes = data[24:at].view("<u8").tolist()
        self.path_lengths, self.host_labels = sizes[:lengths], sizes[lengths:]
        self.digests = data[at : at + 8 * count].view("<u8")
        at += 8 * count
        self.begin = data[at : at + 8 * count + 8].view("<u8")
        at += 8 * count + 8
        self.block, self.texts = data[at : at + count], data[at + count :]

    def match(self, hosts: list[str], paths: list[str]) -> tuple[list[str | None], list[bool]]:
        """The longest fitting rule of each URL (or None) and whether it blocks."""
        owner, texts = [], []
        for i, (host, path) in enumerate(zip(hosts, paths)):
            # Only the parent domains with as many labels as some rule's host.
            cuts = [(n, host.rsplit(".", n)) for n in self.host_labels]
            parents = [host[len(parts[0]) + 1 :] if len(parts) > n else host for n, parts in cuts if len(parts) >= n]
            for length in self.path_lengths:
                if length <= len(path):
                    texts += [parent + path[:length] for parent in parents]
                    owner += [i] * len(parents)
        digests = np.fromiter((xxhash.xxh64_intdigest(t.encode("utf-8", "surrogatepass")) for t in texts), np.uint64, len(texts))
        at = np.searchsorted(self.digests, digests)
        rule: list[str | None] = [None] * len(hosts)
        block = [False] * len(hosts)
        for k in np.flatnonzero(at < len(self.digests)).tolist():
            slot = int(at[k])
            while slot < len(self.digests) and self.digests[slot] == digests[k]:
                if bytes(self.texts[int(self.begin[slot]) : int(self.begin[slot + 1])]) == texts[k].encode("utf-8", "surrogatepass"):
                    i = owner[k]
                    if rule[i] is None or len(texts[k]) > len(rule[i]):
                        rule[i], block[i] = texts[k], bool(self.block[slot])
                slot += 1
        return rule, block


@lru_cache(4)
def _shipped(name: str) -> Rules:
    return Rules(SparkFiles.get(name))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """page_id, host, path, rule and verdict for every row of `pages`.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with A-Z in
    lower case; the path from there to ``?``, ``#`` or the end.  A null URL, or one without
    ``://``, has an empty host and path.  A rule fits its host and all subdomains when the path
    starts with the rule's path; the longest one decides, and a URL without a rule is allowed.
    Other columns are ignored.
    """
    name = f"url-rules-{uuid.uuid4().hex}"
    local = os.path.join(tempfile.mkdtemp(), name)
    write_rules(rules, local)
    pages.sparkSession.sparkContext.addFile(local)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rule, block = _shipped(name).match(batch.column(1).to_pylist(), batch.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(rule, pa.string()), pa.array(["block" if b else "allow" for b in block], pa.string())],
                names=["page_id", "host", "path", "rule", "verdict"],
            )

    rest = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    split = pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path"))
    return split.mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string")
