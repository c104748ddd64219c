"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and returns what it keeps, with the columns of
documents; the last returns an index of the token files it wrote. ``run`` writes every
stage's result to the shared work folder and hands it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from connscope.llm import decontamination, near_duplicates, quality_rules, source_mixing, token_files
from connscope.llm.text import staged
from connscope.session import new_work_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality_rules.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by the target weights of their domain, language and source."""
    return source_mixing.mix(docs).drop("_mix")


def write_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and pack all documents; returns the index read back from the files."""
    manifest = token_files.write_token_files(docs, token_files.tokenizer_path(), new_work_path(spark, "tokens"))
    return token_files.read_token_files(manifest)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
    ("token files", write_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
