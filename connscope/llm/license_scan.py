"""License notices: exact phrases, and an exact containment join with notice templates.

A text's words are cut into blocks of BLOCK words that overlap by half, so any template
lies whole in at least one block. A block matches a template if it holds the share
CONTAINED of the template's distinct words. The join finds every such pair: words are
ordered from rare to common by the number of documents they occur in, over the whole
table; of a template with n words that needs k, the rarest n - k + 1 are its prefix, and
a block that holds k words of it holds one of these. Pairs that meet on a prefix word are
dropped if the block is too short or the words left in either order can't reach k; the
others are counted out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connscope.llm.text import map_bytes, staged, text_slices, words

BLOCK = 128
CONTAINED = 0.8

#: Phrases that name a license wherever their words stand together, and its label.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: The notices that common licenses ask authors to put into their files.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
    "compliance with the License. You may obtain a copy of the License at apache.org",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met",
    "cc-by": "This work is licensed under the Creative Commons Attribution International License. To view a copy of "
    "this license, visit creativecommons.org",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files, to deal in the Software without restriction",
}
#: Keeps digits, letters and all beyond ASCII; capitals become small, the rest blanks.
WORD_BYTES = bytes(b if b > 127 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def word_list(text: str) -> list[str]:
    return map_bytes(pa.array([text]), WORD_BYTES).to_pylist()[0].split()


def _measure(docs: DataFrame, phrases: dict[str, str], vocabulary: list[str], least: int) -> DataFrame:
    """Per row: words, phrase places, template words that occur, and blocks with at least `least` of them."""
    place = {w: i for i, w in enumerate(vocabulary)}
    spelled = [(label, word_list(p)) for p, label in phrases.items()]
    in_phrases = {w: i for i, w in enumerate(sorted({w for _, p in spelled for w in p}))}

    def row(codes: np.ndarray, phrase_codes: np.ndarray) -> tuple:
        starts, labels = [], set()
        if len(phrase_codes) and phrase_codes.max() >= 0:
            for label, phrase in spelled:
                n = len(codes) - len(phrase) + 1
                if n > 0:
                    at = np.flatnonzero(np.all([phrase_codes[i : i + n] == in_phrases[w] for i, w in enumerate(phrase)], axis=0))
                    if len(at):
                        starts += at.tolist()
                        labels.add(label)
        where = np.flatnonzero(codes >= 0)
        seen, blocks = np.unique(codes[where]), []
        if len(seen) >= least:
            half = BLOCK // 2
            keys = np.concatenate([where // half, np.maximum(where // half - 1, 0)]) * len(place) + np.tile(codes[where], 2)
            keys = np.unique(keys)
            ids, first, n = np.unique(keys // len(place), return_index=True, return_counts=True)
            blocks = [(keys[f : f + k] % len(place)).tolist() for _, f, k in zip(ids, first, n, strict=True) if k >= least]
        return len(codes), len(starts), min(starts, default=None), max(starts, default=None), sorted(labels), seen.tolist(), blocks

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                split = words(map_bytes(part.column("text"), WORD_BYTES))
                distinct = split.distinct.to_pylist()
                codes = np.array([place.get(w, -1) for w in distinct], np.int64)[split.codes] if distinct else np.empty(0, np.int64)
                marks = np.array([in_phrases.get(w, -1) for w in distinct], np.int64)[split.codes] if distinct else codes
                rows = [row(codes[a:b], marks[a:b]) for a, b in zip(split.bounds, split.bounds[1:], strict=False)]
                columns = [part.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True))]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "seen", "blocks"]
    kinds = [*[pa.int64()] * 4, pa.list_(pa.string()), pa.list_(pa.int32()), pa.list_(pa.list_(pa.int32()))]
    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels array<string>, seen array<int>, blocks array<array<int>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, schema)


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """One row per document: phrase places, labels of phrases and templates, and the best containment.

    Null and empty texts have no words and no labels. Repeated rows each get a row.
    ``contained`` is the largest share of a template found in one block, 0 if none
    reaches CONTAINED.
    """
    sets = {name: sorted(set(word_list(text))) for name, text in templates.items()}
    too_long = [name for name, text in templates.items() if len(word_list(text)) > BLOCK // 2]
    if too_long:
        raise ValueError(f"templates longer than {BLOCK // 2} words: {too_long}")
    vocabulary = sorted({w for s in sets.values() for w in s})
    need = {name: math.ceil(CONTAINED * len(s) - 1e-9) for name, s in sets.items()}
    measured = _measure(docs, phrases, vocabulary, min(need.values())).withColumn("row", F.monotonically_increasing_id())
    measured = staged(measured, "license-words")

    counted = measured.select(F.explode("seen").alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()
    docs_with = {r["word"]: r["n"] for r in counted}  # at most as many rows as the templates have words
    rank = {w: i for i, w in enumerate(sorted(range(len(vocabulary)), key=lambda w: (docs_with.get(w, 0), w)))}
    rows = []
    for name, word_set in sets.items():
        order = sorted(rank[vocabulary.index(w)] for w in word_set)
        rows += [(name, order, need[name], i, order[i]) for i in range(len(order) - need[name] + 1)]
    prefixes = docs.sparkSession.createDataFrame(rows, "label string, wanted array<int>, need int, i int, rank int")

    ranks = F.array(*[F.lit(rank[w]) for w in range(len(vocabulary))])
    blocks = measured.where(F.size("blocks") > 0).select("row", F.posexplode("blocks").alias("block", "held"))
    blocks = blocks.select("row", "block", F.sort_array(F.transform("held", lambda w: F.get(ranks, w))).alias("held"))
    met = blocks.select("*", F.posexplode("held").alias("j", "rank")).join(F.broadcast(prefixes), "rank")
    left = F.least(F.size("wanted") - F.col("i"), F.size("held") - F.col("j"))
    met = met.where((F.size("held") >= F.col("need")) & (left >= F.col("need") - F.col("i")))
    share = F.size(F.array_intersect("held", "wanted")) / F.size("wanted")
    found = met.dropDuplicates(["row", "block", "label"]).withColumn("share", share)
    found = found.where(F.size(F.array_intersect("held", "wanted")) >= F.col("need"))
    labels = found.groupBy("row").agg(F.collect_set("label").alias("template_labels"), F.max("share").alias("contained"))
    joined = measured.drop("seen", "blocks").join(labels, "row", "left").drop("row")
    return joined.withColumns({"template_labels": F.coalesce("template_labels", F.array().cast("array<string>")), "contained": F.coalesce("contained", F.lit(0.0))})


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License labels of every document."""
    found = scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union("base_labels", "template_labels")), ",").alias("labels"),
        F.greatest("contained", F.when(F.col("n_base") > 0, 0.5).otherwise(0.0)).alias("score"),
    )
