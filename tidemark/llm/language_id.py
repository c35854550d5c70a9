"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads windows of a text's bytes in both directions, gives every byte a probability for
each language, and averages them over the document.  It is trained here, in numpy, by
backpropagation through time.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.pretokens import chunks
from tidemark.llm.training import Adam, byte_blocks, texts_of, with_texts
from tidemark.workspace import new_folder

WINDOW = 64
UNITS = 16


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


class ByteGru:
    """Weights of both directions: per byte input gates (update, reset, candidate), recurrent gates, output."""

    def __init__(self, classes: int, seed: int = 0, units: int = UNITS, kind: type = np.float32):
        rng = np.random.default_rng(seed)
        self.units = units
        self.inputs = [rng.normal(0, 0.3, (256, 3 * units)).astype(kind) for _ in range(2)]
        self.recurrent = [rng.normal(0, units**-0.5, (units, 3 * units)).astype(kind) for _ in range(2)]
        self.output = [rng.normal(0, units**-0.5, (units, classes)).astype(kind) for _ in range(2)]
        self.bias = np.zeros(classes, kind)

    @property
    def weights(self) -> list[np.ndarray]:
        return [*self.inputs, *self.recurrent, *self.output, self.bias]

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Unnormalised log-probabilities of every byte: (length, windows, classes)."""
        count, length = windows.shape
        u, kind, columns = self.units, self.bias.dtype, np.ascontiguousarray(windows.T)
        out = np.zeros((length, count, len(self.bias)), kind) + self.bias
        half = np.repeat([0.5, 1], [2 * u, u]).astype(kind)  # a logistic gate is 0.5 + 0.5 * tanh(x / 2)
        x, y, gates, new = (np.empty((count, n * u), kind) for n in (3, 3, 2, 1))
        for inputs, recurrent, output, steps in zip(self.inputs, self.recurrent, self.output, (range(length), reversed(range(length)))):
            inputs, recurrent, h = inputs * half, recurrent * half, np.zeros((count, u), kind)
            for t in steps:
                np.take(inputs, columns[t], 0, out=x, mode="clip")
                np.matmul(h, recurrent, out=y)
                np.tanh(np.add(x[:, : 2 * u], y[:, : 2 * u], out=gates), out=gates)
                gates *= kind.type(0.5)
                gates += kind.type(0.5)
                np.multiply(gates[:, u:], y[:, 2 * u :], out=new)
                new += x[:, 2 * u :]
                np.tanh(new, out=new)
                h -= new
                h *= gates[:, :u]
                h += new
                out[t] += h @ output
        return out

    def gradients(self, windows: np.ndarray, labels: np.ndarray, shares: np.ndarray | float = 1.0) -> tuple[float, list[np.ndarray]]:
        """Mean cross-entropy over all bytes but padding, and its gradient for each of `weights`; shares: how much each window counts."""
        count, length = windows.shape
        u = self.units
        real = (windows != 0).T * shares
        total = self.scores(windows)
        total -= total.max(2, keepdims=True)
        log = total - np.log(np.exp(total).sum(2, keepdims=True))
        rows = np.arange(count)
        loss = -(log[:, rows, labels] * real).sum() / real.sum()
        error = np.exp(log)
        error[:, rows, labels] -= 1
        error *= (real / real.sum()).astype(error.dtype)[:, :, None]
        d_inputs, d_recurrent, d_output = [], [], []
        for inputs, recurrent, output, steps in zip(self.inputs, self.recurrent, self.output, (range(length), range(length - 1, -1, -1))):
            h, past = np.zeros((count, u), error.dtype), []
            for t in steps:
                x, y = inputs[windows[:, t]], h @ recurrent
                gates = _sigmoid(x[:, : 2 * u] + y[:, : 2 * u])
                new = np.tanh(x[:, 2 * u :] + gates[:, u:] * y[:, 2 * u :])
                past.append((t, h, gates, new, y[:, 2 * u :]))
                h = new + gates[:, :u] * (h - new)
            gi, gr, go, dh = np.zeros_like(inputs), np.zeros_like(recurrent), np.zeros_like(output), np.zeros_like(h)
            for t, before, gates, new, y in reversed(past):
                z, r = gates[:, :u], gates[:, u:]
                go += (new + z * (before - new)).T @ error[t]
                dh = dh + error[t] @ output.T
                dn = dh * (1 - z) * (1 - new * new)
                dz, dr = dh * (before - new) * z * (1 - z), dn * y * r * (1 - r)
                np.add.at(gi, windows[:, t], np.concatenate([dz, dr, dn], 1))
                back = np.concatenate([dz, dr, dn * r], 1)
                gr += before.T @ back
                dh = dh * z + back @ recurrent.T
            d_inputs.append(gi), d_recurrent.append(gr), d_output.append(go)
        return float(loss), [*d_inputs, *d_recurrent, *d_output, error.sum((0, 1))]

    def document_probabilities(self, texts: list[str]) -> np.ndarray:
        """Probability of each language per text: the mean over its bytes."""
        windows, rows = byte_blocks(texts, WINDOW)
        summed = np.empty((len(windows), len(self.bias)))
        for low in range(0, len(windows), 2048):
            part = windows[low : low + 2048]
            p = self.scores(part)
            np.exp(p - p.max(2, keepdims=True), out=p)
            p *= ((part != 0).T / p.sum(2))[:, :, None]
            summed[low : low + 2048] = p.sum(0)
        total = np.add.reduceat(summed, np.cumsum(rows) - rows)
        return total / np.maximum(total.sum(1, keepdims=True), 1e-9)


def train(windows: np.ndarray, labels: np.ndarray, classes: int, steps: int = 500, batch: int = 128, seed: int = 0) -> ByteGru:
    """Fits a network to byte windows, drawing every language equally often."""
    model, rng = ByteGru(classes, seed), np.random.default_rng(seed)
    adam = Adam(model.weights, 0.01)
    of = [np.flatnonzero(labels == k) for k in range(classes)]
    for step in range(steps):
        pick = np.concatenate([rng.choice(rows, batch // classes + 1) for rows in of])
        _, gradients = model.gradients(windows[pick], labels[pick])
        adam.step(gradients, 1 - step / steps)
    return model


def strange_texts(texts: Sequence[str], seed: int = 0) -> list[str]:
    """The texts with other letters, as examples of what is in none of their languages.

    Letters are swapped one for one, or drawn anew at each place; from those of all texts or from another script.
    """
    rng, out = np.random.default_rng(seed), []
    own = sorted({c for t in texts for c in t.lower() if c.isalpha()})
    for text in texts:
        pool = own
        if rng.random() < 0.4:
            first = int(rng.integers(0x250, 0xD700))
            pool = [c for c in map(chr, range(first, first + 80)) if c.isalpha()] or own
        letters = sorted({c for c in text.lower() if c.isalpha()})
        if rng.random() < 0.3:
            out.append("".join(pool[rng.integers(len(pool))] if c.isalpha() else c for c in text))
            continue
        swap = dict(zip(letters, rng.choice(pool, len(letters), replace=len(letters) > len(pool)).tolist()))
        swap |= {c.upper(): new.upper() for c, new in swap.items() if c.upper() != c}
        out.append("".join(swap.get(c, c) for c in text))
    return out


def _labelled(docs: DataFrame, learn_from: Column) -> DataFrame:
    return docs.where(learn_from & F.col("text").isNotNull() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))


def sample_languages(labelled: DataFrame, most: int) -> DataFrame:
    """About `most` rows of each `lang` (never over 1.2 times as many), chosen by hash; all rows of one that has fewer."""
    counts = labelled.groupBy("lang").count().where(F.col("count") > most).collect()
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000))
    shares = [F.lit(x) for lang, count in counts for x in (lang, int(1_000_000 * most / count) + 1)]
    chosen = labelled.where(place < F.coalesce(F.create_map(*shares)[F.col("lang")], F.lit(1_000_000))) if shares else labelled
    order = F.row_number().over(Window.partitionBy("lang").orderBy(place))
    return chosen.withColumn("nth", order).where(F.col("nth") <= most * 6 // 5).drop("nth")


def _piece() -> Column:
    """A window of the text, at a place that a hash chooses."""
    place = F.pmod(F.xxhash64("doc_id", "text"), F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    return F.substring("text", place, F.lit(WINDOW))


def _learn(labelled: DataFrame, train_docs: int, strange: bool = False) -> tuple[list[str], ByteGru | None]:
    """The languages and a network for them, none without rows; strange: its last class stands for all other languages."""
    cut = labelled.select("doc_id", "lang", F.substring("text", F.lit(1), F.lit(WINDOW)).alias("first"), _piece().alias("later"))
    found = sample_languages(cut, train_docs).toPandas()
    languages = sorted(found["lang"].unique())
    if not languages:
        return [], None
    pieces = [*found["first"], *found["later"]]
    labels = np.tile(np.searchsorted(languages, found["lang"].to_numpy()), 2)
    if strange:
        labels = np.concatenate([labels, np.full(len(pieces), len(languages))])
        pieces += strange_texts(pieces)
    return languages, train(_windows(pieces), labels, len(languages) + strange)


def _windows(texts: Sequence[str]) -> np.ndarray:
    """The first bytes of each text, without half a character at the end."""
    return byte_blocks([t.encode("utf-8", "surrogatepass")[:WINDOW].decode("utf-8", "ignore") for t in texts], WINDOW)[0]


def learn_from_all(labelled: DataFrame, languages: list[str], network: ByteGru, docs_per_task: int = 10_000, batch: int = 256) -> ByteGru:
    """Trains a network that knows strange texts further, on a window of every row of `labelled`.

    Each task trains its own copy on its rows, and the copies are averaged.  Every language counts
    the same in all, however many rows it has, and so do the strange texts made from the rows.
    """
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    total = sum(counts.values())
    shares = np.array([1 / counts.get(lang, total) for lang in languages] + [1 / total])
    start = labelled.sparkSession.sparkContext.broadcast(network)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = copy.deepcopy(start.value), 0
        adam = Adam(model.weights, 0.001)
        for rows in batches:
            texts, known = rows.column(1).to_pylist(), np.searchsorted(languages, rows.column(0).to_pylist())
            own, strange = _windows(texts), _windows(strange_texts(texts, seen))
            for low in range(0, len(texts), batch):
                part = slice(low, low + batch)
                windows = np.concatenate([own[part], strange[part]])
                labels = np.concatenate([known[part], np.full(len(own[part]), len(languages))])
                if windows.any():
                    adam.step(model.gradients(windows, labels, shares[labels])[1])
            seen += len(texts)
        if seen:
            flat = np.concatenate([w.ravel() for w in model.weights])
            yield pa.record_batch({"seen": pa.array([seen]), "weights": pa.array([flat.astype(np.float64).tobytes()])})

    tasks = max(1, round(total / docs_per_task))
    fitted = labelled.select("lang", _piece()).repartition(tasks).mapInArrow(fit, "seen long, weights binary")
    summed = fitted.rdd.map(lambda r: (r.seen, np.frombuffer(r.weights) * r.seen)).treeReduce(lambda a, b: (a[0] + b[0], a[1] + b[1]))
    model, mean = copy.deepcopy(network), summed[1] / summed[0]
    for weights, new in zip(model.weights, np.split(mean, np.cumsum([w.size for w in model.weights])[:-1])):
        weights[...] = new.reshape(weights.shape)
    return model


def _predict(docs: DataFrame, languages: list[str], network: ByteGru, keep: Sequence[str]) -> DataFrame:
    """row, lang_pred, score, and familiar: the probability that the text is in any of the languages."""
    model = docs.sparkSession.sparkContext.broadcast(network)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in chunks(texts_of(batch), 500_000):
                p = model.value.document_probabilities(texts)[:, : len(languages)]
                ids, has = (batch.column(k).slice(start, len(texts)) for k in (0, 1))
                has = has.to_numpy(zero_copy_only=False)
                best = p.argmax(1)
                yield pa.record_batch({
                    "row": ids, "lang_pred": pa.array([languages[k] if ok else "und" for k, ok in zip(best, has)], pa.string()),
                    "score": np.where(has, np.clip(p.max(1), 0, 1), 0.0), "familiar": np.where(has, np.clip(p.sum(1), 0, 1), 0.0),
                })

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = with_texts(docs, keep, letters.alias("letters"))
    made = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("familiar", T.DoubleType())]
    return rows.mapInArrow(predict, T.StructType([rows.schema["row"], *made]))


def identify_languages(docs: DataFrame, learn_from: Column, train_docs: int = 1000, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns `keep` of every row of `docs`, in a struct `row`, with lang_pred and score.

    The network learns the values of `lang` from about `train_docs` rows each where `learn_from` holds
    and text and lang are not null, two windows of each; the prediction reads the whole text and
    nothing else.  A text that is null or has no letter gets ``und`` and the score 0, as does every
    text if there is nothing to learn from.  Repeated rows each give a row; other columns are ignored.
    """
    languages, network = _learn(_labelled(docs, learn_from), train_docs)
    if network is None:
        return docs.select(F.struct(*keep).alias("row"), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return _predict(docs, languages, network, keep).drop("familiar")


def keep_known_languages(docs: DataFrame, start_docs: int = 1000) -> DataFrame:
    """The rows of `docs` whose text is in a language that some row has as `lang`; all rows if none has one.

    The network also learns texts with other letters, which stand for all other languages.  About
    `start_docs` rows of each language give it a start; then it learns from every labelled text but a
    fifth kept apart.  A text goes if it has no letter, or if its probability of a known language is
    under half of what all but 0.5 % of the texts kept apart reach.  Texts shorter than a window say
    less, so their bound is lower in proportion.  Languages spelled much like a known one stay.
    """
    apart = F.pmod(F.xxhash64("text", F.lit("apart")), F.lit(5)) == 0
    labelled = _labelled(docs, F.lit(True))
    rare = [r["lang"] for r in labelled.groupBy("lang").count().where("count < 100").collect()]  # learned from all their rows
    learned = labelled.where(~apart | F.col("lang").isin(rare))
    languages, network = _learn(learned, start_docs, strange=True)
    if network is None:
        return docs
    network = learn_from_all(learned, languages, network)
    # Written, so that each text is judged once for both the bound and the result.
    folder = new_folder(docs.sparkSession, "languages")
    _predict(docs, languages, network, docs.columns).write.parquet(folder)
    judged = docs.sparkSession.read.parquet(folder)
    held = _labelled(judged.select("row.text", "row.lang", "familiar"), apart)
    bound = (held.agg(F.percentile_approx("familiar", 0.005, 100_000)).first()[0] or 0.0) / 2
    needed = F.least(F.lit(1.0), F.octet_length("row.text") / WINDOW) * bound
    return judged.where((F.col("lang_pred") != "und") & (F.col("familiar") >= needed)).select("row.*")
