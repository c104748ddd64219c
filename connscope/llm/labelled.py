"""Bounded, repeatable samples of labelled documents, from which the text models learn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(parts: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo parts."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, train: Column, per_class: int) -> DataFrame:
    """Texts of at most per_class training documents of each class: doc_id, text, label, weight.

    The weight of a row is the number of training labels it stands for, so a model fitted
    to the sample sees the classes as often as they occur. Rows without id or label are
    left out. The ids are few by construction, so joining them moves no text.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & train).select(
        F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label")
    )
    sizes = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).where("label in (0, 1)").collect()}
    picked = None
    for value, n in sizes.items():
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("_id"), "_id").limit(per_class)
        part = part.withColumn("weight", F.lit(n / min(n, per_class)))
        picked = part if picked is None else picked.unionByName(part)
    if picked is None:
        picked = known.limit(0).withColumn("weight", F.lit(1.0))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(picked), F.col("doc_id") == F.col("_id")).select("doc_id", "text", "label", "weight")
