"""Sampling documents towards a target distribution by importance of their n-grams.

Runs of one or more consecutive words are hashed into buckets. The share of a bucket in the
target texts against its share in all documents gives the bucket's gain, and a document
weighs the sum of its runs' gains. Random draws without replacement follow from adding
seeded Gumbel noise to the weights and taking the highest sums.

Arrow kernels lower-case, split and encode whole columns of text. Runs are combinations of
shifted word codes, so only runs that differ are hashed. Two passes read the documents, one
for the buckets' counts and one for the weights; between them only the counts of BUCKETS
buckets pass through Spark's driver.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connscope.llm.text import staged, text_slices
from connscope.operators.ordering import attach_index, tag_positions
from connscope.session import default_partitions

BUCKETS = 10_000
LONGEST = 1  # words in a run
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ROWS_PER_RANGE = 2_000_000


def bucketed_runs(texts: pa.StringArray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text number of every run of up to ``longest`` words, and each text's number of words."""
    parts = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), pattern=BETWEEN_WORDS)
    flat = pc.list_flatten(parts)
    full = pc.greater(pc.binary_length(flat), 0)
    owner = pc.list_parent_indices(parts).filter(full).to_numpy()
    coded = flat.filter(full).dictionary_encode()
    word = coded.indices.to_numpy().astype(np.int64)
    spelled = [w.encode() for w in coded.dictionary.to_pylist()]

    crcs = np.array([zlib.crc32(w) for w in spelled], np.int64)
    run, buckets, owners = word, [crcs[word] % BUCKETS], [owner]
    for k in range(1, longest):
        n = max(0, len(word) - k)
        same = owner[len(word) - n :] == owner[:n]
        pairs, where = np.unique(run[:n][same] * len(spelled) + word[len(word) - n :][same], return_inverse=True)
        first, last = np.divmod(pairs, max(1, len(spelled)))
        crcs = np.array([zlib.crc32(b" " + spelled[b], crcs[a]) for a, b in zip(first.tolist(), last.tolist(), strict=True)], np.int64)
        run = np.full(n, -1)
        run[same] = where
        buckets.append(crcs[where] % BUCKETS)
        owners.append(owner[:n][same])
    return np.concatenate(buckets), np.concatenate(owners), np.bincount(owner, minlength=len(texts))


def bucket_counts(texts: DataFrame, longest: int = LONGEST) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in text_slices(batch):
                total += np.bincount(bucketed_runs(part.column("text"), longest)[0], minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    sums = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in sums.collect():  # BUCKETS rows at most
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's share in the target against the source, with one run more in every bucket."""
    s, t = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(source.tolist(), target.tolist(), strict=True)])


def weights(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST) -> DataFrame:
    """doc_id, n_words, n_features and weight of every row."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                bucket, owner, n_words = bucketed_runs(part.column("text"), longest)
                order = np.argsort(owner, kind="stable")
                ends = np.concatenate(([0], np.cumsum(gains[bucket[order]])))
                n = np.bincount(owner, minlength=part.num_rows)
                last = np.cumsum(n)
                columns = [part.column("doc_id"), pa.array(n_words), pa.array(n), pa.array(ends[last] - ends[last - n])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    plain = docs.select(F.col("doc_id").cast("long"), "text")
    return plain.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def drawn(docs: DataFrame, target: DataFrame, percent: int = PERCENT, longest: int = LONGEST, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents of LEAST_WORDS words or more, likelier the more they resemble ``target``.

    Returns every row of docs with doc_id, n_features, weight, score and rank, which is null
    where the document wasn't drawn. Ties go to the smaller id. Null and empty texts have no
    features and weigh nothing; a missing id counts as empty text in the noise and comes
    first among ties. Repeated rows are drawn one by one.
    """
    gains = bucket_gains(bucket_counts(docs, longest), bucket_counts(target, longest))
    draw = F.conv(F.left(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), F.lit(8)), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 4294967296.0)))
    scored = staged(weights(docs, gains, longest).withColumn("score", F.col("weight") + noise), "importance")

    eligible = scored.where(F.col("n_words") >= LEAST_WORDS).count()
    order = scored.withColumns({"_short": F.col("n_words") < LEAST_WORDS, "_lower": -F.col("score")})
    ranges = max(default_partitions(docs.sparkSession), -(-scored.count() // ROWS_PER_RANGE))
    placed = attach_index(staged(tag_positions(order, ["_short", "_lower", "doc_id"], ranges), "importance-order"), "_place")
    rank = F.when(F.col("_place") < percent * eligible // 100, F.col("_place") + 1)
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def sampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A tenth of the documents, drawn towards the texts of the benchmark."""
    return drawn(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
