"""Text quality by a linear model over byte n-grams (naive Bayes support vectors).

A text is the set of its byte n-grams, hashed to a fixed number of features,
and of the n-grams of its repetition pattern: which of some consecutive words
repeat the word before them.
Each feature is scaled by how much likelier it is in good texts than in bad
ones, and a linear hinge-loss model is fitted on those scaled indicators by
dual coordinate descent. Margins of texts left out of the fit calibrate the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inloom.llm.word_hashes import WordHasher, text_buffers

BYTE_FEATURES = 1 << 16
NGRAMS = (3, 4)
REPEAT_NGRAM = 4
FEATURES = BYTE_FEATURES + (1 << REPEAT_NGRAM)


class NgramSets:
    """Distinct n-gram features of texts, marked in a reused table."""

    def __init__(self) -> None:
        self._seen = np.zeros(FEATURES, bool)
        self._words = WordHasher(lower=True)

    def _repetition(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Codes of each row's runs of ``REPEAT_NGRAM`` flags that say whether a word repeats the last."""
        for words in self._words(column):
            repeats = (words.hashes[1:] == words.hashes[:-1]).astype(np.int64)
            codes = sum(repeats[j : len(repeats) - REPEAT_NGRAM + 1 + j] << j for j in range(REPEAT_NGRAM)) if len(repeats) >= REPEAT_NGRAM else repeats[:0]
            for start, end in zip(words.first[:-1], words.first[1:]):
                yield codes[start : max(start, end - REPEAT_NGRAM)]

    def __call__(self, column: pa.Array) -> Iterator[np.ndarray]:
        data, offsets = text_buffers(column)
        for start, end, repetition in zip(offsets[:-1], offsets[1:], self._repetition(column)):
            self._seen[BYTE_FEATURES + repetition] = True
            text = data[start:end].astype(np.uint32)
            for n in NGRAMS:
                code = np.full(max(0, len(text) - n + 1), n, np.uint32)
                for j in range(n):
                    code = (code << np.uint32(8) | code >> np.uint32(24)) ^ text[j : j + len(code)]
                self._seen[(code * np.uint32(0x9E3779B1)) >> np.uint32(16)] = True
            found = np.flatnonzero(self._seen)
            self._seen[found] = False
            yield found


@dataclass
class QualityModel:
    """``weights`` per feature; ``slope`` and ``shift`` turn a margin into a probability."""

    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, features: np.ndarray) -> float:
        return float(self.weights[features].sum() / np.sqrt(max(1, len(features))))

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features) + self.shift, -30, 30))))


def log_count_ratios(sets: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """For each feature, the log of its share among good texts over its share among bad ones."""
    counts = np.ones((2, FEATURES))
    for features, label in zip(sets, good):
        counts[int(label), features] += 1
    shares = counts / counts.sum(1, keepdims=True)
    return np.log(shares[1] / shares[0])


def hinge_weights(sets: list[np.ndarray], good: np.ndarray, scale: np.ndarray, cost: float, passes: int, seed: int) -> np.ndarray:
    """Minimise half the squared weights plus ``cost`` times the hinge losses, one dual variable at a time.

    Rows are the scaled indicators divided by the root of their number. Texts of
    the rarer class weigh more, so both classes count the same.
    """
    rng, sign = np.random.default_rng(seed), np.where(good, 1.0, -1.0)
    most = cost * len(good) / (2 * np.where(good, max(1, good.sum()), max(1, (~good).sum())))
    rows = [scale[features] / np.sqrt(max(1, len(features))) for features in sets]
    squares = np.array([row @ row for row in rows])
    dual, weights = np.zeros(len(sets)), np.zeros(FEATURES)
    for _ in range(passes):
        for i in rng.permutation(len(sets)):
            if squares[i] > 0:
                slack = sign[i] * (weights[sets[i]] @ rows[i]) - 1
                new = min(max(dual[i] - slack / squares[i], 0.0), most[i])
                weights[sets[i]] += (new - dual[i]) * sign[i] * rows[i]
                dual[i] = new
    return weights * scale


def train(sets: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, passes: int = 12, seed: int = 1) -> QualityModel:
    """Fit on four fifths of the texts, calibrate on the rest. With one class only, all texts score its label."""
    good = np.asarray(labels).astype(bool)
    if good.all() or not good.any():
        return QualityModel(np.zeros(FEATURES), 0.0, 0.0 if not len(good) else 30.0 if good.all() else -30.0)
    aside = np.random.default_rng(seed).permutation(len(good)) % 5 == 0
    if good[~aside].all() or not good[~aside].any():
        aside[:] = False
    fit_sets, fit_good = [s for s, a in zip(sets, aside) if not a], good[~aside]
    model = QualityModel(hinge_weights(fit_sets, fit_good, log_count_ratios(fit_sets, fit_good), cost, passes, seed))
    check = aside if aside.any() else ~aside
    margins = np.array([model.margin(s) for s, c in zip(sets, check) if c])
    model.slope, model.shift = _logistic(margins, good[check])
    return model


def _logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the likeliest logistic curve, both classes counting the same, with targets kept off 0 and 1."""
    weight = np.where(good, 0.5 / max(1, good.sum()), 0.5 / max(1, (~good).sum())) * len(good)
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    slope, shift = 1.0, 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30)))
        curve = weight * p * (1 - p) + 1e-9
        hessian = np.array([[(curve * margins**2).sum() + 1e-3, (curve * margins).sum()], [(curve * margins).sum(), curve.sum() + 1e-3]])
        error = weight * (p - target)
        gradient = np.array([(error * margins).sum() + 1e-3 * slope, error.sum() + 1e-3 * shift])
        step = np.linalg.solve(hessian, gradient)
        step /= max(1.0, np.abs(step).max())
        slope, shift = slope - step[0], shift - step[1]
    return float(slope), float(shift)


def _marked(features: np.ndarray) -> bytes:
    """One bit for each feature, set for those found."""
    marks = np.zeros(FEATURES, bool)
    marks[features] = True
    return np.packbits(marks).tobytes()


def _feature_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sets = NgramSets()
    for batch in batches:
        for k, features in enumerate(sets(batch.column(0))):
            yield pa.record_batch([batch.column(1).slice(k, 1), pa.array([_marked(features)])], names=["label", "features"])


def train_on(docs: DataFrame, labels: DataFrame, usable: Column | None = None, max_rows: int = 4000, id_col: str = "doc_id",
             text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Train on at most ``max_rows`` labelled documents, chosen by the hash of their ids.

    ``labels`` holds ``id_col`` and ``label_col`` (1 good, 0 bad; null is
    ignored). ``usable``, over ``labels``, says which may be used. Only the sample's
    features go to the driver: 8 KB a text, whatever its length.
    """
    rows = labels.filter(usable) if usable is not None else labels
    rows = rows.filter(F.col(label_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
    sample = rows.dropDuplicates(["_id"]).orderBy(F.xxhash64("_id"), "_id").limit(max_rows)
    texts = docs.join(F.broadcast(sample), docs[id_col] == sample["_id"]).select(F.col(text_col).alias("text"), "label", "_id")
    found = texts.select("text", "label").mapInArrow(_feature_sets, "label int, features binary").toPandas()
    features = [np.flatnonzero(np.unpackbits(np.frombuffer(f, np.uint8))).astype(np.int32) for f in found["features"]]
    order = sorted(range(len(features)), key=lambda k: (found["label"][k], features[k].tobytes()))
    return train([features[k] for k in order], found["label"].to_numpy()[order])


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The quality of each whole text, 0 to 1: ``id_col, score``, one row per input row.

    Null and empty texts have no features and get the score of a margin of 0.
    Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = NgramSets()
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array([model.score(f) for f in sets(batch.column(1))], pa.float64())], names=["id", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)
