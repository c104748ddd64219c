"""Finds benchmark passages in documents, a few changed words notwithstanding.

Every three words that lie within SPAN words are hashed, in documents and in benchmark
items, and meet on equal hashes. Each hit fixes how an item would lie over the document. A
passage is found if around a hit some STRETCH words of the item, or all of a shorter item,
agree by the share SHARE, and LEAST of them at least. This doesn't depend on the item's
length, so a quotation from a long item counts. A word also agrees one place off, so a short
item is found with a word inserted or dropped.

Among changed words no such stretch is missed: if each SPAN words held two that agree at
most, about half of the words would agree.

Hashes of items are broadcast in groups of at most ITEMS_AT_ONCE items of at most ITEM_WORDS
words, one pass each: longer items are cut into pieces that overlap by STRETCH words, so
each stretch lies whole in one of them and none is shorter than a stretch.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from connscope.llm.text import staged

SPAN = 4
#: All ways to pick three of SPAN words; the last three are the first three one word on.
MASKS = [(0, 1, 2), (0, 1, 3), (0, 2, 3)]
SHARE = 0.6
LEAST = 9
STRETCH = 20
ITEM_WORDS = 500
ITEMS_AT_ONCE = 3_000


def _words(text: str) -> Column:
    """Lowercase words: runs of letters, digits and marks."""
    plain = F.btrim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}\p{M}]+", " "))
    return F.split(plain, " ")


def _places() -> Column:
    """Where three words or more are left."""
    return F.when(F.size("_words") >= SPAN - 1, F.sequence(F.lit(0), F.size("_words") - SPAN + 1))


def _seeds(at: Column) -> Column:
    return F.array(*[F.xxhash64(F.lit(m), *[F.get("_words", at + i) for i in mask]) for m, mask in enumerate(MASKS)])


def _agree(first: Column, n: Column) -> Column:
    """For n words of ``_item`` from ``first``: 1 where the document has the word there or one place off, else 0."""

    def same(word: Column, i: Column) -> Column:
        at = i + first + F.col("_under")
        near = F.slice("_under_words", F.greatest(at, F.lit(1)), F.greatest(F.least(at + 2, F.lit(3)), F.lit(0)))
        return F.array_contains(near, word).cast("int")

    return F.transform(F.slice("_item", first + 1, n), same)


def _sum(flags: Column) -> Column:
    return F.aggregate(flags, F.lit(0), lambda total, flag: total + flag)


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, text_key, item_id, start, matched, item_words.

    text_key is the 64-bit hash of the text. start is the document's word on which the item's
    first word would lie, matched the number of item words that agree; for an item of several
    pieces, start, matched and item_words are those of the piece that agrees most. Null and
    empty texts, and items under LEAST words, match nothing. Repeated rows of either table
    give one row. Documents without an id are told apart by text_key.
    """
    items = benchmark.select("item_id", _words("text").alias("_all")).where((F.size("_all") >= LEAST) & F.col("item_id").isNotNull())
    cuts = F.sequence(F.lit(0), F.greatest(F.ceil((F.size("_all") - STRETCH) / (ITEM_WORDS - STRETCH)) - 1, F.lit(0)).cast("int"))
    pieces = items.select("item_id", "_all", F.explode(cuts).alias("piece"))
    pieces = pieces.select("item_id", "piece", F.slice("_all", F.col("piece") * (ITEM_WORDS - STRETCH) + 1, ITEM_WORDS).alias("_words"))
    pieces = staged(pieces.where(F.size("_words") >= LEAST).distinct(), "benchmark-pieces")
    groups = max(1, -(-pieces.count() // ITEMS_AT_ONCE))
    pieces = pieces.withColumn("group", F.pmod(F.xxhash64("item_id", "piece"), F.lit(groups)))

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), _words("text").alias("_words"))
    windows = texts.select("*", F.explode(_places()).alias("at")).select("*", F.explode(_seeds(F.col("at"))).alias("seed"))
    # the words around a hit that share a stretch with it, and the stretches among them
    first = F.greatest(F.col("_at") + SPAN - STRETCH, F.lit(0))
    n = F.least(F.size("_item"), F.col("_at") + STRETCH) - first
    least = F.greatest(F.lit(LEAST), F.ceil(F.least(F.size("_item"), F.lit(STRETCH)) * SHARE))
    starts = F.sequence(F.lit(1), F.greatest(n - STRETCH + 1, F.lit(1)))
    stretches = F.transform(F.array(_agree(first, n)), lambda flags: F.exists(starts, lambda i: _sum(F.slice(flags, i, STRETCH)) >= least))
    enough = F.when(_sum(_agree(first, n)) >= least, stretches[0])

    def in_place(word: Column, i: Column) -> Column:
        return F.when(i + F.col("_under") >= 0, word == F.get("_under_words", i + F.col("_under")))

    # A text can have as many hits as words: each takes along the words under its item, one more on each side, not the whole text.
    begin = F.greatest(F.col("start") - 1, F.lit(0))
    under = F.slice("_words", begin + 1, F.greatest(F.col("start") + F.col("_size") + 1 - begin, F.lit(0)))

    found = []
    for group in range(groups):
        part = pieces.where(F.col("group") == group)
        seeds = part.select("item_id", "piece", "_words", F.explode(_places()).alias("_at"))
        seeds = seeds.select("item_id", "piece", "_at", F.size("_words").alias("_size"), F.explode(_seeds(F.col("_at"))).alias("seed")).distinct()
        hits = windows.join(F.broadcast(seeds), "seed").withColumn("start", F.col("at") - F.col("_at"))
        hits = hits.select("doc_id", "text_key", "item_id", "piece", "_at", "start", (F.col("start") - begin).alias("_under"), under.alias("_under_words"))
        whole = part.select("item_id", "piece", F.col("_words").alias("_item"))
        checked = hits.join(F.broadcast(whole), ["item_id", "piece"]).where(enough)
        matched, straight = _sum(_agree(F.lit(0), F.size("_item"))), F.size(F.filter("_item", in_place))
        found.append(checked.select("doc_id", "text_key", "item_id", "start", matched.alias("matched"), F.size("_item").alias("item_words"), straight.alias("_straight")))
    best = F.max_by(F.struct("start", "matched", "item_words"), F.struct("matched", "_straight", -F.col("start"))).alias("best")
    return reduce(DataFrame.unionByName, found).groupBy("doc_id", "text_key", "item_id").agg(best).select("doc_id", "text_key", "item_id", "best.*")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of docs without any benchmark passage, with their columns."""
    leaked = staged(find_passages(docs, benchmark).select(F.col("text_key").alias("_leaked")).distinct(), "leaked-texts")
    return docs.join(leaked, F.xxhash64(docs["text"]) == F.col("_leaked"), "left_anti")


def leaked_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage."""
    docs, benchmark = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_passages(docs, benchmark).drop("text_key")
