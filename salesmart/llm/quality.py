"""Text quality learned from trusted good documents and unlabelled ones.

No example of bad text is needed.  Unlabelled text is a mixture of good and
bad in a known proportion, the class prior, so the risk on bad text is the
risk on the mixture less the share that good text explains.  That difference
cannot truly be negative; where a step makes it so, the step is undone instead
of followed, which keeps a flexible model from overfitting.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import documents

# Byte classes: lower case, upper case, digits, line feeds, other blanks, bytes beyond ASCII, then punctuation.
_CLASS = np.full(256, 10, np.uint8)
for _number, _members in enumerate((range(97, 123), range(65, 91), range(48, 58), b"\n", b" \t\r\v\f", range(128, 256),
                                    b".,;:'\"()-", b"!?", b"|", b"#$%&*@^~")):
    _CLASS[list(_members)] = _number
_N_FEATURES = 11 + 9


def features(text: str) -> np.ndarray:
    """What a text looks like: its characters, word lengths and repetition.  An empty text gives zeros."""
    data = np.frombuffer(text.encode(), np.uint8)
    words = text.split()
    if not words:
        return np.zeros(_N_FEATURES, np.float32)
    n = len(words)
    sizes = np.fromiter(map(len, words), np.int64, n)
    shares = np.bincount(_CLASS[data], minlength=11) / len(data)
    distinct = len(set(words))
    return np.concatenate([np.sqrt(shares), [
        1, np.log1p(n), distinct / n, np.log1p(distinct) / np.log1p(n), sum(map(eq, words, words[1:])) / n,
        np.log1p(sizes.mean()), np.log1p(sizes.std()), (sizes <= 3).mean(), (sizes == 1).mean(),
    ]]).astype(np.float32)


class QualityModel:
    """A small neural network over :func:`features`, fitted to positive and unlabelled texts."""

    def __init__(self, hidden: int = 16, seed: int = 7):
        self._random = np.random.default_rng(seed)
        self.hidden = hidden

    def fit(self, good: np.ndarray, unlabelled: np.ndarray, prior: float, epochs: int = 60, batch: int = 512,
            rate: float = 0.01) -> QualityModel:
        """Minimise the non-negative risk; ``prior`` is the share of good texts among unlabelled ones."""
        both = np.concatenate([good, unlabelled])
        self.centre, self.spread = both.mean(axis=0), both.std(axis=0) + 1e-3
        good, unlabelled = self._scaled(good), self._scaled(unlabelled)
        draw = self._random
        self.weights = [draw.normal(0, good.shape[1] ** -0.5, (good.shape[1], self.hidden)), np.zeros(self.hidden),
                        draw.normal(0, self.hidden ** -0.5, self.hidden), np.zeros(1)]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        for step in range(1, 1 + epochs * max(1, len(unlabelled) // batch)):
            p, u = good[draw.integers(0, len(good), batch)], unlabelled[draw.integers(0, len(unlabelled), batch)]
            x = np.concatenate([p, u])
            inner = np.tanh(x @ self.weights[0] + self.weights[1])
            score = _sigmoid(inner @ self.weights[2] + self.weights[3])
            slope = score * (1 - score) / batch
            bad_risk = score[batch:].mean() - prior * score[:batch].mean()
            from_bad = np.concatenate([-prior * slope[:batch], slope[batch:]])
            if bad_risk >= 0:
                grad = from_bad
                grad[:batch] -= prior * slope[:batch]
            else:
                grad = -from_bad
            back = np.outer(grad, self.weights[2]) * (1 - inner ** 2)
            for i, g in enumerate((x.T @ back, back.sum(axis=0), inner.T @ grad, grad.sum(keepdims=True))):
                g = g + 1e-4 * self.weights[i]
                m, v = moments[i]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                self.weights[i] = self.weights[i] - rate * (m / (1 - 0.9 ** step)) / (
                    np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        return self

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.centre) / self.spread, -8, 8)

    def score(self, x: np.ndarray) -> np.ndarray:
        """From 0 to 1; higher: likelier good.  A model that was never fitted gives 0.5."""
        if not hasattr(self, "weights"):
            return np.full(len(x), 0.5)
        inner = np.tanh(self._scaled(x) @ self.weights[0] + self.weights[1])
        return _sigmoid(inner @ self.weights[2] + self.weights[3])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray, seed: int = 7) -> float:
    """The share of good texts among unlabelled ones.

    A first model is fitted to half of either sample.  Of the other halves, the
    part of unlabelled texts above a score, over that of good ones, can only be
    too large, by the bad texts up there.  So the share is taken at the score
    where this quotient, with its margin of error, is smallest.
    """
    draw = np.random.default_rng(seed)

    def halves(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = draw.permutation(rows)
        return rows[::2], rows[min(1, len(rows) - 1)::2]  # a single row serves as both

    (fit_good, good), (fit_mixed, mixed) = halves(good), halves(unlabelled)
    first = QualityModel().fit(fit_good, fit_mixed, 0.5)
    from_good, from_mixed = np.sort(first.score(good)), np.sort(first.score(mixed))
    above_good = 1 - np.arange(len(good)) / len(good)
    above = 1 - np.searchsorted(from_mixed, from_good) / len(mixed)
    margin = (len(good) ** -0.5 + len(mixed) ** -0.5) * np.sqrt(np.log(40) / 2)
    best = np.argmin((above + margin) / above_good)
    return float(np.clip(above[best] / above_good[best], 0.01, 0.99))


def held_out(id_col: str = "doc_id", folds: int = 3) -> F.Column:
    """Whether a row's labels are never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 1, F.lit(False))


def _features_of(docs: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            rows = [features(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float32()))], names=["features"])

    return docs.select("text").mapInArrow(run, "features array<float>")


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, prior: float | None = None) -> QualityModel:
    """Fit a model to ``docs`` (doc_id, text) and ``labels`` (doc_id, quality).

    Labels of held-out rows are not used.  Trusted good documents are the rows
    with quality 1; those with quality 0 serve for nothing.  The class prior,
    unless given, is estimated from the same samples.  The model is fitted to at
    most ``max_rows`` good and as many unlabelled documents, those with the
    smallest hashed ids.  Without any document of usable quality 1 there is
    nothing to learn, and the model gives every text 0.5.
    """
    texts = documents(docs)
    usable = labels.select("doc_id", "quality").where(~held_out()).where("quality = 1 and doc_id is not null")
    order = [F.xxhash64("doc_id"), "doc_id"]
    trusted = usable.select("doc_id").distinct().orderBy(*order).limit(max_rows)
    mixture = texts.select("doc_id").distinct().orderBy(*order).limit(max_rows)

    def sample(ids: DataFrame) -> np.ndarray:
        # The ids are bounded by max_rows, so they fit a broadcast, and their features the driver.
        # Sorted, they give the same model however the rows are partitioned.
        return np.array(sorted(r[0] for r in _features_of(texts.join(F.broadcast(ids), "doc_id")).collect()), np.float64)

    good = sample(trusted)
    if not len(good):
        return QualityModel()
    mixed = sample(mixture)
    return QualityModel().fit(good, mixed, estimate_prior(good, mixed) if prior is None else prior)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` of every row, from the text alone."""

    def run(batches):
        for batch in batches:
            if len(batch):
                scores = model.score(np.array([features(t.as_py()) for t in batch["text"]], np.float64))
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], names=["doc_id", "score"])

    return documents(docs, id_col, text_col).mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose texts score ``least`` or more."""

    def run(batches):
        for batch in batches:
            if len(batch):
                rows = np.array([features(t.as_py() or "") for t in batch[text_col]], np.float64)
                yield batch.filter(pa.array(model.score(rows) >= least))

    return docs.mapInArrow(run, docs.schema)
