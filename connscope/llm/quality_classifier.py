"""Quality probabilities from random-indexing word vectors and a small neural network.

Every word and every word shape (capitals, trailing signs) has a fixed random index
vector, chosen by its hash. A word's vector is its index vector plus those of its
neighbors in all texts, so words used alike get vectors alike. A document is the
mean of its words' vectors and of their shapes, with two figures on how much neighboring
words repeat. A network of two layers, fitted with numpy on a bounded sample, turns this
into a probability, and one temperature, fitted on documents that the network hasn't
seen, calibrates it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from connscope.llm.labelled import fold, labelled_sample
from connscope.llm.text import mixed, staged, text_slices, word_hashes, words

PER_CLASS = 6_000
SIZE = 32
ROWS = 1 << 14
HIDDEN = 24
MOST_ADDED = 1 << 23  # words whose neighbors are added up at once, few enough for 26 bits
SIGNS = "!?#*$%&|<>.,;:-"


def index_vectors() -> np.ndarray:
    """The fixed index vectors: a quarter of each is +1 or -1, the rest 0."""
    draws = np.random.default_rng(7).integers(0, 8, (ROWS, SIZE))
    return (draws == 0).astype(np.float32) - (draws == 1).astype(np.float32)


def word_rows(distinct: pa.StringArray) -> np.ndarray:
    """Table rows of the words."""
    return (mixed(word_hashes(distinct)) % np.uint64(ROWS)).astype(np.int64)


def word_shape_rows(distinct: pa.StringArray) -> np.ndarray:
    """Table rows of the words' shapes."""
    shapes = [f"{w.isupper()}{w[-2:] if w[-1] in SIGNS else w[-1].isdigit()}{len(w) > 24}" for w in distinct.to_pylist()]
    return word_rows(pa.array(shapes, pa.string()))


def neighbor_sums(rows: np.ndarray, starts: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Per table row, the sum of the index vectors beside its words; texts begin at starts and don't touch.

    Two of the small whole numbers are added up in one double, 26 bits apart.
    """
    before, after = np.append(ROWS, rows)[: len(rows)], np.append(rows, ROWS)[1:]  # row ROWS: no neighbor
    before[starts[starts < len(rows)]] = ROWS
    after[starts[starts > 0] - 1] = ROWS
    half, apart = SIZE // 2, 2.0**26
    pairs = np.append(index[:, :half].astype(float) + index[:, half:] * apart, np.zeros((1, half)), 0).T.copy()
    total = np.zeros((ROWS, SIZE))
    for at in range(0, len(rows), MOST_ADDED):
        some = slice(at, at + MOST_ADDED)
        for i, pair in enumerate(pairs):
            both = np.bincount(rows[some], pair[before[some]] + pair[after[some]], ROWS)
            upper = np.rint(both / apart)
            total[:, i] += both - upper * apart
            total[:, half + i] += upper
    return total


def context_vectors(docs: DataFrame) -> np.ndarray:
    """Word vectors: own index vector plus the normalized sum of the neighbors' in all texts of docs.

    Each task adds up its own texts, and Spark adds the tasks' sums, one row for each of the
    ROWS vectors. The sums are whole numbers, so their order doesn't matter.
    """
    index = index_vectors()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((ROWS, SIZE))
        for batch in batches:
            for part in text_slices(batch):
                split = words(part.column("text"))
                total += neighbor_sums(word_rows(split.distinct)[split.codes], split.bounds[1:-1], index)
        used = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[used].T.astype(np.int64))], ["row", *axes])

    axes = [f"x{i}" for i in range(SIZE)]
    parts = docs.select("text").mapInArrow(gather, "row long, " + ", ".join(f"{x} long" for x in axes))
    sums = parts.groupBy("row").agg(*[F.sum(x).alias(x) for x in axes]).toPandas()  # at most ROWS rows
    total = np.zeros((ROWS, SIZE), np.float32)
    total[sums["row"].to_numpy(np.int64)] = sums[axes].to_numpy(np.float32)
    return index + total / (np.linalg.norm(total, axis=1, keepdims=True) + 1)


def pooled(texts: pa.Array, vectors: np.ndarray, index: np.ndarray) -> np.ndarray:
    """One row of features per text; empty texts give zeros."""
    split = words(texts)
    n = np.diff(split.bounds)
    rows, shape_rows = word_rows(split.distinct), word_shape_rows(split.distinct)
    filled, starts = n > 0, split.bounds[:-1][n > 0]
    out = np.zeros((len(n), 2 * SIZE + 3), np.float32)
    if len(starts):
        count = n[filled, None]
        out[filled, :SIZE] = np.add.reduceat(vectors[rows][split.codes], starts) / count
        out[filled, SIZE : 2 * SIZE] = np.add.reduceat(index[shape_rows][split.codes], starts) / count
        same = np.zeros((len(split.codes), 2), np.float32)
        for gap in (1, 2):
            same[gap:, gap - 1] = split.codes[gap:] == split.codes[:-gap]
        out[filled, 2 * SIZE : -1] = np.add.reduceat(same, starts) / count
        out[:, -1] = np.log1p(n) / 10
    return out


class Network(NamedTuple):
    """Weights of both layers, the features' centre and spread, and the temperature."""

    centre: np.ndarray
    spread: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        hidden = np.tanh(_with_one((x - self.centre) / self.spread) @ self.first)
        return _with_one(hidden) @ self.second

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.concatenate([x, np.ones((len(x), 1), x.dtype)], 1)


def fit_network(x: np.ndarray, y: np.ndarray, weight: np.ndarray, epochs: int = 60) -> Network:
    """Adam on the weighted logistic loss; a fifth of the rows only fits the temperature."""
    rng = np.random.default_rng(11)
    centre, spread = (x.mean(0), x.std(0) + 1e-3) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
    if len(y) < 10 or y.min() == y.max():  # nothing to tell apart: the share of good labels
        share = (y @ weight + 1) / (weight.sum() + 2)
        second = np.append(np.zeros(HIDDEN), np.log(share / (1 - share)))
        return Network(centre, spread, np.zeros((x.shape[1] + 1, HIDDEN)), second, 1.0)
    last = rng.permutation(len(y)) % 5 == 0
    z, w = _with_one((x - centre) / spread), weight / weight.mean()
    params = [rng.normal(0, z.shape[1] ** -0.5, (z.shape[1], HIDDEN)), np.zeros(HIDDEN + 1)]
    mean, square, step = [0.0, 0.0], [0.0, 0.0], 0
    train = np.flatnonzero(~last)
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(train), max(1, len(train) // 256)):
            hidden = np.tanh(z[part] @ params[0])
            out = _with_one(hidden)
            error = w[part] * (1 / (1 + np.exp(-np.clip(out @ params[1], -30, 30))) - y[part]) / len(part)
            back = error[:, None] * params[1][:-1] * (1 - hidden**2)
            step += 1
            for i, grad in enumerate((z[part].T @ back, out.T @ error)):
                grad = grad + 1e-4 * params[i]
                mean[i] = 0.9 * mean[i] + 0.1 * grad
                square[i] = 0.999 * square[i] + 0.001 * grad**2
                params[i] = params[i] - 0.005 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    network = Network(centre, spread, params[0], params[1], 1.0)
    logits, sign = network.logits(x[last]), 2 * y[last] - 1

    def loss(t: float) -> float:
        return float(w[last] @ np.logaddexp(0, -sign * logits / t))

    return network._replace(temperature=min(np.geomspace(0.5, 8, 41).tolist(), key=loss))


def score_quality(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """doc_id and score (0 to 1) of every row, from a model fitted to the labelled sample.

    The word vectors come from all of docs, the network and its temperature from the sample.
    Null and empty texts are scored as texts without words. An empty sample gives 0.5.
    """
    vectors, index = context_vectors(docs), index_vectors()

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                x = pooled(part.column("text"), vectors, index)
                yield pa.RecordBatch.from_arrays([pa.array(list(map(bytes, x)), pa.binary()), part.column("label"), part.column("weight")], ["x", "label", "weight"])

    rows = sample.select("text", "label", "weight").mapInArrow(features, "x binary, label int, weight double").collect()
    x = np.frombuffer(b"".join(r["x"] for r in rows), np.float32).reshape(-1, 2 * SIZE + 3).astype(float)
    network = fit_network(x, np.array([r["label"] for r in rows], float), np.array([r["weight"] for r in rows], float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                p = network.probabilities(pooled(part.column("text"), vectors, index))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(p)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out: Column = fold(4) == 2
    sample = staged(labelled_sample(docs, labels, "quality", ~held_out, PER_CLASS), "quality-sample")
    scored = score_quality(docs, sample)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
