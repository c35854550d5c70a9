"""Licence notices in documents, found by a trained classifier and confirmed by templates.

A sparse logistic regression over words and word pairs labels every stretch of STRETCH
words with a licence family, ``unknown`` (licence language of no known family) or no licence.  It
is trained here on the templates set in sentences of the corpus, and its probabilities are
calibrated on examples kept apart.  It proposes every family that is likelier than no licence, and a
template has to confirm each; a notice without a confirmed family is reported as ``unknown``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.hashtable import HashTable
from tidemark.llm.pretokens import chunks
from tidemark.llm.shingles import word_hashes
from tidemark.llm.training import Adam, sample



def _gnu(name: str) -> list[str]:
    """What the notices of all GNU licences say, with the licence's name."""
    return [
        f"licensed under the {name}", f"under the terms of the {name}", f"See the {name} for more details",
        f"You should have received a copy of the {name}", f"the {name} as published by the Free Software Foundation, either version",
    ]


def _creative_commons(code: str, name: str) -> list[str]:
    return [f"Licensed under CC {code} 4.0", f"licensed under a Creative Commons {name} 4.0 International License"]


#: Usual notices of each licence family.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License", "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "ISC": [
        "Released under the ISC License", "Licensed under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License",
        "software distributed under the License is distributed on an AS IS BASIS",
        "See the License for the specific language governing permissions and limitations under the License",
    ],
    "GPL": _gnu("GNU General Public License"),
    **{
        f"GPL-{version}.0": [
            f"licensed under the GNU General Public License, version {version}",
            f"under the terms of the GNU General Public License version {version}",
            f"the GNU General Public License as published by the Free Software Foundation, either version {version} of the License",
        ]
        for version in (2, 3)
    },
    "LGPL": _gnu("GNU Lesser General Public License"),
    "AGPL": _gnu("GNU Affero General Public License"),
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted", "Licensed under the BSD License"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License", "the Simplified BSD License"],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License",
        "contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    ],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC0-1.0": ["Released under CC0 1.0", "licensed under the CC0 1.0 Universal Public Domain Dedication"],
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
}
#: Families that say less than others: reported only where none of those is found in the text.
LESS_EXACT = {"GPL": ["GPL-2.0", "GPL-3.0"], "BSD": ["BSD-2-Clause", "BSD-3-Clause"]}
#: Licence language that names no family; ... stands for any words.
GENERAL = ["Licensed under the ... License", "Released under the terms of the ... licence", "under the ... Public License, version ..."]
NAMES = [*TEMPLATES, "unknown", ""]
STRETCH = 32
CONFIRMED = 0.8
_GAPS = np.array([not (chr(b).isalnum() or b >= 128) for b in range(256)])


def _features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word and of the pair it forms with the word before, and the words per text.

    A word that only repeats the one before has neither (0), so that runs of one word weigh no more than the word.
    """
    words, counts = word_hashes(texts, _GAPS)
    pairs = words * np.uint64(0x9E3779B97F4A7C15)
    pairs[1:] += words[:-1]
    features = np.stack([words, pairs * np.uint64(0xD6E8FEB86659FD93)], 1)
    again = np.append(False, words[1:] == words[:-1])[: len(words)]
    again[(np.cumsum(counts) - counts)[counts > 0]] = False
    features[again] = 0
    return features, counts


class LicenceModel:
    """Weights of the words and pairs that occur in notices; all others weigh nothing."""

    def __init__(self) -> None:
        notices = [t for family in [*TEMPLATES.values(), GENERAL] for t in family]
        keys = np.unique(np.concatenate([_features([t])[0].ravel() for t in notices]))
        self.known = HashTable(12)
        self.known.add(keys, np.arange(len(keys)))
        self.weight = np.zeros((len(keys) + 1, len(NAMES)), np.float32)  # the last row stays 0, for what is not known
        self.bias = np.zeros(len(NAMES), np.float32)
        self.sharpness = 1.0
        self.templates = [[set(_features([t])[0][1:, 1].tolist()) for t in family] for family in TEMPLATES.values()]
        # The word pairs that tell a template from those of other families that share half of it.
        self.telling = [[set().union(*(t - o for k, others in enumerate(self.templates) if k != kind for o in others if 2 * len(t & o) >= len(t) and t - o))
                         for t in family] for kind, family in enumerate(self.templates)]

    def probabilities(self, summed: np.ndarray) -> np.ndarray:
        x = (summed + self.bias) * self.sharpness
        p = np.exp(x - x.max(1, keepdims=True))
        return p / p.sum(1, keepdims=True)

    def find(self, texts: list[str]) -> list[tuple[int, int, float]]:
        """Text number, class and probability of each licence notice, the likeliest of each text and class."""
        features, counts = _features(texts)
        if not len(features):
            return []
        places = self.known.get(features.ravel()).reshape(-1, 2)
        total = np.zeros((len(features) + 1, len(NAMES)))
        np.cumsum(self.weight[places].sum(1), axis=0, out=total[1:])
        step = STRETCH // 2
        pieces = np.maximum(-(-counts // step) - 1, np.minimum(counts, 1))
        owner = np.repeat(np.arange(len(texts)), pieces)
        ends = np.cumsum(counts)
        start = (ends - counts)[owner] + step * (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        end = np.minimum(start + STRETCH, ends[owner])
        p = self.probabilities(total[end] - total[start])
        pairs = np.append(0, np.cumsum(places[:, 1] >= 0))
        accepted = np.flatnonzero((p[:, -1] < 0.5) & (pairs[end] > pairs[start])).tolist()  # no notice is without a known pair
        kinds = {k: self._families(p[k], features[start[k] + 1 : end[k], 1]) for k in accepted}
        best: dict[tuple[int, int], float] = {}
        for k in accepted:
            if not kinds[k] and any(kinds.get(near) and owner[near] == owner[k] for near in (k - 1, k + 1)):
                continue  # the edge of a notice that the overlapping stretch holds
            for kind in kinds[k] or [len(self.templates)]:
                key = int(owner[k]), kind
                best[key] = max(best.get(key, 0.0), float(1 - p[k, -1]))
        exact = {NAMES.index(name): [NAMES.index(o) for o in others] for name, others in LESS_EXACT.items()}
        return [(text, kind, p) for (text, kind), p in sorted(best.items()) if not any((text, o) in best for o in exact.get(kind, ()))]

    def _families(self, probability: np.ndarray, pairs: np.ndarray) -> list[int]:
        """The families that the classifier finds likelier than no licence and that a template confirms.

        A template counts if most of its word pairs are there, with all that tell it from other families' templates,
        unless what is there is part of another family's notice.
        """
        there = set(pairs.tolist())
        held = [
            (kind, t & there)
            for kind in np.flatnonzero(probability[: len(self.templates)] > probability[-1]).tolist()
            for t, telling in zip(self.templates[kind], self.telling[kind])
            if len(t & there) >= CONFIRMED * len(t) and telling <= there
        ]
        return sorted({kind for kind, own in held if not any(own < other for k, other in held if k != kind)})


def train(ordinary: list[str], examples: int = 6000, steps: int = 600, seed: int = 0) -> LicenceModel:
    """Fits the classifier to templates set in ordinary text, and to ordinary text alone."""
    rng, model = np.random.default_rng(seed), LicenceModel()
    corpus = " ".join(ordinary).split() or ["text"]
    kinds = rng.integers(0, len(NAMES), examples)
    kinds[: examples // 2] = len(NAMES) - 1

    def words(n: int) -> list[str]:
        at = int(rng.integers(0, max(1, len(corpus) - n)))
        return corpus[at : at + n]

    texts = []
    for kind in kinds:
        notice: list[str] = []
        if kind < len(NAMES) - 1:
            pool = GENERAL if kind == len(TEMPLATES) else TEMPLATES[NAMES[kind]]
            for word in pool[rng.integers(len(pool))].split():
                notice += words(int(rng.integers(1, 3))) if word == "..." else [word]
        before = int(rng.integers(0, STRETCH - min(len(notice), STRETCH - 1)))
        texts.append(" ".join([*words(before), *notice, *words(STRETCH)][:STRETCH]))
    sets = [model.known.get(_features([t])[0].ravel()) for t in texts]

    def summed(rows: np.ndarray) -> np.ndarray:
        return np.stack([model.weight[sets[i]].sum(0) for i in rows])

    order = rng.permutation(examples)
    kept_apart, rest = order[: examples // 5], order[examples // 5 :]
    adam = Adam([model.weight, model.bias], 0.02)
    for step in range(steps):
        rows = rng.choice(rest, 128)
        error = model.probabilities(summed(rows)).astype(np.float32)
        error[np.arange(len(rows)), kinds[rows]] -= 1
        gradient = np.zeros_like(model.weight)
        np.add.at(gradient, np.concatenate([sets[i] for i in rows]), np.repeat(error, [len(sets[i]) for i in rows], 0) / len(rows))
        gradient[-1] = 0
        adam.step([gradient, error.mean(0)], 1 - step / steps)
    held, losses = summed(kept_apart), {}
    for sharpness in (0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0):
        model.sharpness = sharpness
        losses[sharpness] = -np.log(model.probabilities(held)[np.arange(len(held)), kinds[kept_apart]] + 1e-9).mean()
    model.sharpness = min(losses, key=losses.get)
    return model


def find_licences(docs: DataFrame, train_docs: int = 500) -> DataFrame:
    """Licence notices: doc_id, licence (a family or ``unknown``) and score, the probability of a notice.

    One row for each row of `docs` and family found.  ``unknown`` stands beside families if such a
    notice lies apart from theirs, in a stretch of STRETCH words that overlaps none of theirs.
    Whole texts are read; null and empty texts hold nothing; other columns are ignored.  About
    `train_docs` documents lend the ordinary text to train on.
    """
    ordinary = sample(docs.where("length(text) > 0"), F.col("doc_id"), train_docs).select(F.expr("substring(text, 1 + length(text) div 3, 2000)").alias("text"))
    notice = "(?i)licen[cs]|copyright|permission|redistribut"
    texts = [line for row in ordinary.where(~F.col("text").rlike(notice)).collect() for line in row[0].splitlines()]
    model = docs.sparkSession.sparkContext.broadcast(train(texts))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in chunks(batch.column(1)):
                found = model.value.find(part)
                yield pa.record_batch({
                    "doc_id": batch.column(0).take(pa.array([first + text for text, _, _ in found], pa.int64())),
                    "licence": pa.array([NAMES[kind] for _, kind, _ in found], pa.string()),
                    "score": pa.array([p for _, _, p in found], pa.float64()),
                })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, "doc_id long, licence string, score double")
