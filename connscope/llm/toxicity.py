"""Toxicity scores from a weighted lexicon, matched in one pass by an Aho-Corasick automaton.

Texts are folded first: case, look-alike letters of other scripts and digits written for
letters ("1d10t") all map to plain letters, and punctuation to blanks. The lexicon is
learned from labelled documents: beginnings of words, and whole short words, that toxic
documents use far more often than others, each weighted by its log odds. Hits inside an exception phrase don't
count. The weight of the remaining hits, damped by the text's length, becomes a
probability by a logistic curve fitted to the same documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from connscope.llm.labelled import fold, labelled_sample
from connscope.llm.text import Spans, map_bytes, staged, text_slices

PER_CLASS = 6_000
LEAST_DOCS = 5
LEAST_LOG_ODDS = 3.0
STEMS = range(4, 11)

#: Letters of other scripts that look like Latin ones, and the letters they look like.
LOOK_ALIKES = str.maketrans("авеікмнорсѕтухАВЕІКМНОРСЅТУХαικονρτυχΑΒΕΙΚΜΝΟΡΤΥΧ", "abeikmhopcstyxabeikmhopcstyxaikovptuxabeikmnoptyx")
#: Digits and signs written for letters.
LEET = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
FOLDED = bytes(
    b if b > 127 or chr(b).islower() else ord(chr(b).lower()) if chr(b).isalpha() else ord(LEET.get(chr(b), " ")) for b in range(256)
)
#: Harmless phrases that hold words which are insults elsewhere.
EXCEPTIONS = ("clown fish", "pond scum", "trash can", "trash bin", "trash collection", "pathetic fallacy", "sore loser rule")


def folded(texts: pa.Array) -> list[str]:
    """Texts in plain lowercase letters, one blank before and after; null counts as empty."""
    plain = map_bytes(texts, FOLDED)
    data = plain.buffers()[2]
    other = data is not None and any(lead in data.to_pybytes() for lead in (b"\xce", b"\xcf", b"\xd0", b"\xd1"))
    return [f" {t.translate(LOOK_ALIKES) if other else t} " for t in plain.to_pylist()]


class Lexicon(NamedTuple):
    """Word beginnings with weights, and the logistic curve: score = 1 / (1 + exp(-(slope * x + shift)))."""

    weights: dict[str, float]
    slope: float
    shift: float


def _raw_scores(batches: Iterator[pa.RecordBatch], weights: dict[str, float], exceptions: tuple[str, ...]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for phrase in exceptions:
        automaton.add_word(f" {phrase} ", (len(phrase) + 2, 0.0))
    for stem, weight in weights.items():
        automaton.add_word(f" {stem}", (len(stem) + 1, weight))
    automaton.make_automaton()
    for batch in batches:
        for part in text_slices(batch):
            out = []
            for text in folded(part.column("text")):
                hits = [(end - size + 1, end, w) for end, (size, w) in automaton.iter(text)]
                spared = Spans([(a, b) for a, b, w in hits if w == 0.0])
                total = sum(w for a, b, w in hits if w and not spared.hold(a, b))
                out.append(total / math.log2(4 + text.count(" ")))
            yield part, np.array(out)


def learn_stems(sample: DataFrame) -> dict[str, float]:
    """Weights of the word beginnings that mark toxic documents of the sample.

    Words too short for a beginning count whole, with the blank that follows them.

    Of nested beginnings the shortest that qualifies is kept, so it also covers
    inflected forms that the sample doesn't hold.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(folded(batch.column("text")), batch.column("label").to_pylist(), strict=True):
                once = set(text.split())
                found[label].update({w[:k] for w in once for k in STEMS if len(w) >= k} | {f"{w} " for w in once if len(w) < STEMS[0]} | {""})
        stems = [*(found[0].keys() | found[1].keys())]
        if stems:
            yield pa.RecordBatch.from_pydict({"stem": stems, "clean": [found[0][s] for s in stems], "toxic": [found[1][s] for s in stems]})

    counts = sample.select("text", "label").mapInArrow(count, "stem string, clean long, toxic long")
    counts = staged(counts.groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "stem-counts")
    whole = counts.where("stem = ''").first()
    if whole is None or not whole["toxic"] or not whole["clean"]:
        return {}
    odds = F.log((F.col("toxic") + 0.5) / (whole["toxic"] + 1)) - F.log((F.col("clean") + 0.5) / (whole["clean"] + 1))
    marked = counts.where(F.col("toxic") >= LEAST_DOCS).withColumn("weight", odds).where(F.col("weight") >= LEAST_LOG_ODDS).where("stem != ''")
    kept: dict[str, float] = {}
    for row in sorted(marked.collect(), key=lambda r: (len(r["stem"]), r["stem"])):
        if not any(row["stem"][:k] in kept for k in range(1, len(row["stem"]))):
            kept[row["stem"]] = row["weight"]
    return kept


def fit_lexicon(sample: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Learn the stems, then fit the logistic curve to the sample's raw scores."""
    weights = learn_stems(sample)

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _raw_scores(batches, weights, exceptions):
            yield pa.RecordBatch.from_arrays([pa.array(x), part.column("label"), part.column("weight")], ["x", "label", "weight"])

    rows = np.array(sample.select("text", "label", "weight").mapInArrow(raw, "x double, label int, weight double").collect(), float).reshape(-1, 3)
    x, y, w = rows.T
    if not len(y) or y.min() == y.max():
        return Lexicon(weights, 1.0, -3.0)
    up, down = w[y == 1].sum(), w[y == 0].sum()
    aim = np.where(y == 1, (up + 1) / (up + 2), 1 / (down + 2))  # smoothed targets keep the slope finite
    design, beta = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = (design * (w * p * (1 - p))[:, None]).T @ design + 1e-6 * np.eye(2) * w.sum()
        step = np.linalg.solve(hessian, design.T @ (w * (aim - p)) - 1e-6 * w.sum() * beta)
        beta += np.clip(step, -2, 2)
    return Lexicon(weights, float(beta[0]), float(beta[1]))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, exceptions: tuple[str, ...] = EXCEPTIONS) -> DataFrame:
    """doc_id and score (0 to 1) of every row; null and empty texts score as texts without hits."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _raw_scores(batches, lexicon.weights, exceptions):
            p = 1 / (1 + np.exp(-np.clip(lexicon.slope * x + lexicon.shift, -30, 30)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(p)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, from a lexicon learned on four fifths of the labels."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out: Column = fold(5) == 0
    sample = staged(labelled_sample(docs, labels, "toxic", ~held_out, PER_CLASS), "toxicity-sample")
    scored = score_toxicity(docs, fit_lexicon(sample))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
