"""Language identification by a convolutional network over bytes.

Filters of several widths slide over windows of fixed length; each keeps its
largest response, and a softmax layer turns those into language probabilities.
The network is trained in numpy on a bounded sample of labelled texts and then
applied to every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inloom.llm.steps import saved
from inloom.llm.word_hashes import row_slices, text_buffers

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16  # per width
BATCH = 256  # windows scored together
UNKNOWN = "und"


@dataclass
class ByteConvNet:
    """``kernels[w][j, byte]`` is what a byte at place ``j`` adds to each filter of width ``w``."""

    labels: list[str]
    kernels: dict[int, np.ndarray]
    biases: np.ndarray
    dense: np.ndarray
    offsets: np.ndarray

    @classmethod
    def untrained(cls, labels: list[str], seed: int) -> ByteConvNet:
        rng = np.random.default_rng(seed)
        features = FILTERS * len(WIDTHS)
        return cls(labels, {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS},
                   np.zeros(features, np.float32), rng.normal(0, 0.1, (features, len(labels))).astype(np.float32),
                   np.zeros(len(labels), np.float32))

    def parameters(self) -> list[np.ndarray]:
        return [*self.kernels.values(), self.biases, self.dense, self.offsets]

    def gradients(self, windows: np.ndarray, classes: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy. Only the bytes under each filter's maximum take part."""
        n, pooled, places = len(windows), [], {}
        for width, kernel in self.kernels.items():
            length = windows.shape[1] - width + 1
            response = sum(kernel[j][windows[:, j : j + length]] for j in range(width))
            places[width] = response.argmax(1)
            pooled.append(np.take_along_axis(response, places[width][:, None], 1)[:, 0])
        features = np.concatenate(pooled, 1) + self.biases
        active = np.maximum(features, 0)
        error = softmax(active @ self.dense + self.offsets)
        error[np.arange(n), classes] -= 1
        error /= n
        back = (error @ self.dense.T) * (features > 0)
        grads = []
        for k, (width, kernel) in enumerate(self.kernels.items()):
            grad, part = np.zeros_like(kernel), back[:, k * FILTERS : (k + 1) * FILTERS]
            for j in range(width):
                at = windows[np.arange(n)[:, None], places[width] + j]
                np.add.at(grad[j], (at, np.arange(FILTERS)[None, :]), part)
            grads.append(grad)
        return [*grads, back.sum(0), active.T @ error, error.sum(0)]

    def scorer(self):
        """A function from windows to probabilities. Adjacent bytes share one table lookup."""
        pairs = {w: [(k[j][:, None] + k[j + 1][None]).reshape(-1, FILTERS) for j in range(0, w - 1, 2)] for w, k in self.kernels.items()}

        def score(windows: np.ndarray) -> np.ndarray:
            pair = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
            pooled = []
            for width, tables in pairs.items():
                length = windows.shape[1] - width + 1
                response = tables[0].take(pair[:, :length], 0)
                for j, table in enumerate(tables[1:], 1):
                    response += table.take(pair[:, 2 * j : 2 * j + length], 0)
                if width % 2:
                    response += self.kernels[width][-1].take(windows[:, width - 1 :], 0)
                pooled.append(response.max(1))
            return softmax(np.maximum(np.concatenate(pooled, 1) + self.biases, 0) @ self.dense + self.offsets)

        return score


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def text_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut each row in windows, the last one filled with zeros; gives windows and the row of each."""
    counts = -(-np.diff(offsets) // WINDOW)
    row = np.repeat(np.arange(len(counts)), counts)
    start = offsets[row] + (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    padded = np.concatenate([data[: offsets[-1]], np.zeros(WINDOW, np.uint8)])
    windows = padded[start[:, None] + np.arange(WINDOW)]
    windows[np.arange(WINDOW) >= (offsets[row + 1] - start)[:, None]] = 0
    return windows, row


def train(texts: list[str], labels: list[str], epochs: int = 6, seed: int = 1) -> ByteConvNet:
    """Fit a network to texts and their languages by Adam; reruns give the same network."""
    names = sorted(set(labels))
    net, rng = ByteConvNet.untrained(names, seed), np.random.default_rng(seed)
    windows, row = text_windows(*text_buffers(pa.array(texts, pa.string())))
    classes = np.searchsorted(names, labels)[row] if names else row
    first, second = [np.zeros_like(p) for p in net.parameters()], [np.zeros_like(p) for p in net.parameters()]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), 64):
            step += 1
            picked = order[at : at + 64]
            for p, g, m, v in zip(net.parameters(), net.gradients(windows[picked], classes[picked]), first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def train_on(docs: DataFrame, usable: Column | None = None, per_language: int = 500, chars: int = 1024,
             id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> ByteConvNet:
    """Train on at most ``per_language`` labelled documents of each language.

    The sample goes to the driver: of each document ``chars`` characters, from
    a place set by the hash of its id. ``usable`` says which rows may be used;
    rows without label or letters are left out.
    """
    rows = docs.filter(usable) if usable is not None else docs
    rows = rows.filter(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    spare = F.greatest(F.length(text_col) - chars, F.lit(0)) + 1
    rows = rows.select(F.col(lang_col).alias("lang"), F.xxhash64(id_col, text_col).alias("key"), F.col(text_col).alias("text")).select(
        "lang", "key", F.substring("text", (F.pmod("key", spare) + 1).cast("int"), F.lit(chars)).alias("text"))
    sizes = saved(rows.groupBy("lang").agg(F.count("*").alias("size")), "language-sizes")
    ahead = F.col("key") / 2.0**64 + 0.5 <= 4 * per_language / F.col("size")  # holds the first rows by far, so few reach the ranking
    rows = rows.join(sizes, "lang").filter(ahead).drop("size")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("key", "text"))
    sample = rows.withColumn("rank", rank).filter(F.col("rank") <= per_language).orderBy("lang", "key", "text").toPandas()
    return train(sample["text"].tolist(), sample["lang"].tolist())


def language_of(text_col: str, net: ByteConvNet) -> Column:
    """``struct<lang, score>`` of each whole text, as a column.

    The score is the mean probability over the text's windows, weighted by
    their length. Null, empty and letterless texts are ``und`` with score 0, as
    is everything when the network learned no language.
    """

    def identify(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        score = net.scorer()
        for texts, has_letters in columns:
            data, offsets = text_buffers(texts)
            totals = np.zeros((len(texts), max(1, len(net.labels))))
            for rows in row_slices(offsets) if net.labels else ():
                at = offsets[rows.start : rows.stop + 1]
                windows, row = text_windows(data[at[0] : at[-1]], at - at[0])
                for k in range(0, len(windows), BATCH):
                    part = windows[k : k + BATCH]
                    weight = (part > 0).sum(1)[:, None]
                    np.add.at(totals, row[k : k + BATCH] + rows.start, score(part) * weight)
            shares = totals / np.maximum(totals.sum(1, keepdims=True), 1e-12)
            known = has_letters.to_numpy(zero_copy_only=False).astype(bool) & (totals.sum(1) > 0)
            best = np.where(known, shares.argmax(1), len(net.labels))
            labels = pa.array([*net.labels, UNKNOWN], pa.string()).take(pa.array(best))
            yield pa.StructArray.from_arrays([labels, pa.array(np.where(known, shares.max(1), 0.0))], names=["lang", "score"])

    identify.__annotations__ = {"columns": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(identify, "lang string, score double")(F.col(text_col), F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)))


def identify_languages(docs: DataFrame, net: ByteConvNet, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, lang_pred, score`` (see ``language_of``), one row per input row. Other columns are not read."""
    found = docs.select(F.col(id_col), language_of(text_col, net).alias("found"))
    return found.select(id_col, F.col("found.lang").alias("lang_pred"), "found.score")
