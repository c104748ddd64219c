"""Mixes documents to target weights along a tree of domains, languages and sources.

The budget of tokens is handed down the tree: each node shares its budget among its
children by their weights. A child can't use more than its documents hold, repeated
MOST_EPOCHS times; what it can't use goes to its siblings, by weight, and only what none
of them can use is returned to the parent, which offers it to its own siblings. Each leaf
then takes documents in a seeded order, a new order for every epoch, until its budget is
reached, so a leaf takes some whole epochs and the beginning of one more.

The beginning is found without ordering a leaf in one place: documents fall into ranges of
their random key, ranges are summed first, and only the range in which the budget ends is
ordered. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from connscope.llm.text import WHITE_SPACE, staged

MOST_EPOCHS = 2
SEED = 17
RANGES = 1 << 12
LONG_CHARS = 2_000
LEVELS = ["domain", "lang", "source"]
#: Target weights by level of the tree; nodes that aren't named have weight 1.
WEIGHTS = {
    "domain": {"long": 3.0, "short": 2.0},
    "lang": {"en": 6.0, "de": 2.0, "fr": 2.0, "es": 2.0},
    "source": {"src0": 3.0, "src1": 2.0, "src2": 2.0, "src3": 0.5},
}


def _weight(column: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    out = F.lit(1.0)
    for value, weight in weights.get(column, {}).items():
        out = F.when(F.col(column) == value, weight).otherwise(out)
    return out


def share_out(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Split each parent's budget among its children; adds column ``budget``.

    nodes has the columns parents, parent_budget, weight and room. The children are filled
    in the order of room per weight: one that can't use its fair share of what is left
    takes all its room, and its rest stays for those that follow. After the first that can,
    all can, and they share by weight.
    """
    order = Window.partitionBy(*parents).orderBy(F.col("room") / F.col("weight"), *[c for c in nodes.columns if c in LEVELS])
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("parent_budget") - F.coalesce(F.sum("room").over(before), F.lit(0.0))
    nodes = nodes.withColumns({"_left": left, "_weights": F.sum("weight").over(after)})
    nodes = nodes.withColumn("_level", F.col("_left") / F.col("_weights"))
    full = F.col("room") <= F.col("_level") * F.col("weight")
    nodes = nodes.withColumn("_open", F.when(~full, F.col("_level")))
    level = F.first("_open", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    budget = F.when(level.isNull(), F.col("room")).otherwise(F.least("room", level * F.col("weight")))
    return nodes.withColumn("budget", budget).drop("_left", "_weights", "_level", "_open", "parent_budget")


def leaf_budgets(leaves: DataFrame, share: float, most_epochs: int, weights: Mapping[str, Mapping[str, float]] = WEIGHTS) -> DataFrame:
    """Budget of each leaf (domain, lang, source, tokens). The total is this share of all tokens."""
    tree = leaves.withColumns({"room": F.col("tokens") * float(most_epochs), "weight": _weight("source", weights)})
    top = tree.groupBy("domain").agg(F.sum("room").alias("room"), (F.sum("tokens") * share).alias("tokens"))
    total = Window.partitionBy(F.lit(0))  # as many rows as there are domains
    top = top.withColumns({"parent_budget": F.sum("tokens").over(total), "weight": _weight("domain", weights), "_all": F.lit(0)})
    domains = share_out(top.drop("tokens"), ["_all"]).select("domain", F.col("budget").alias("parent_budget"))
    langs = tree.groupBy("domain", "lang").agg(F.sum("room").alias("room")).withColumn("weight", _weight("lang", weights))
    langs = share_out(langs.join(domains, "domain"), ["domain"]).select("domain", "lang", F.col("budget").alias("parent_budget"))
    return share_out(tree.join(langs, ["domain", "lang"]), ["domain", "lang"]).select(*LEVELS, "tokens", "budget")


def mix(
    docs: DataFrame, share: float = 1.0, most_epochs: int = MOST_EPOCHS, seed: int = SEED, weights: Mapping[str, Mapping[str, float]] = WEIGHTS
) -> DataFrame:
    """The chosen rows of docs with their columns, and a struct ``_mix`` (tree nodes, tokens, epoch).

    weights holds positive target weights by level (domain, lang, source) and node.

    A row chosen in several epochs occurs as often. Tokens are counted as words. Null
    nodes count as the node "". Null and empty texts have no tokens and are taken along
    in every epoch that a leaf completes, and in the last as their place in its order
    says. Repeated rows are taken together.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
        F.when(F.length(text) >= LONG_CHARS, "long").otherwise("short").alias("domain"),
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")],
        F.regexp_count(text, F.lit(f"[^{WHITE_SPACE}]+")).cast("long").alias("n_tokens"),
        F.xxhash64("doc_id", "text").alias("_id"),
    )
    light = staged(rows.drop("_row"), "mixing-sizes")
    budgets = staged(leaf_budgets(light.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens")), share, most_epochs, weights), "mixing-budgets")
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(1).cast("int")
    budgets = budgets.withColumn("whole", whole).withColumn("rest", F.col("budget") - F.col("whole") * F.col("tokens"))

    # the seeded key of the epoch that is only begun, and the range it falls into
    key = F.xxhash64(F.lit(seed), F.col("whole") + 1, F.col("_id"))
    keyed = light.join(budgets.where("rest >= 1"), LEVELS).withColumn("key", key).withColumn("range", F.shiftright("key", 52))
    sums = keyed.groupBy(*LEVELS, "range", "rest").agg(F.sum("n_tokens").alias("n"))
    running = Window.partitionBy(*LEVELS).orderBy("range")  # at most RANGES rows for each leaf
    sums = sums.withColumn("before", F.sum("n").over(running) - F.col("n")).where("before < rest and before + n >= rest")
    last = keyed.join(sums.select(*LEVELS, "range", "before"), [*LEVELS, "range"])
    inside = Window.partitionBy(*LEVELS, "range").orderBy("key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = last.withColumn("so_far", F.col("before") + F.sum("n_tokens").over(inside)).where("so_far >= rest")
    cuts = last.groupBy(*LEVELS).agg(F.min("key").alias("cut"))
    plan = staged(budgets.join(cuts, LEVELS, "left").select(*LEVELS, "whole", "cut"), "mixing-plan")

    taken = rows.join(plan, LEVELS).withColumn("n", F.col("whole") + F.when(key <= F.col("cut"), 1).otherwise(0))
    epochs = F.when(F.col("n") > 0, F.sequence(F.lit(1), F.col("n")))
    return taken.select("_row", *LEVELS, "n_tokens", F.explode(epochs).alias("epoch")).select(
        "_row.*", F.struct(*LEVELS, "n_tokens", "epoch").alias("_mix")
    )


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix of all documents: a row for each time a document is taken."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix(docs).select("doc_id", "_mix.*")
