"""Quality rules whose cutoffs come with a guarantee on good documents.

Fixed rules reject documents that are very short or repeat themselves. Further rules
reject documents with too much of something; how much is too much is chosen per language
from labelled documents. Good ones that a cutoff would reject are counted, and the cutoff
is accepted only if their count is so low that, were the true share of falsely rejected
documents above the allowed one, the exact binomial probability of so few would be under
``1 - CONFIDENCE``, divided by the number of rules and languages tested. Cutoffs of one
rule are tested from lax to strict up to the first failure, which needs no further
correction. So with probability CONFIDENCE no language loses more than FALSE_REJECTION of
its good documents to these rules. A language with too few labels gets no cutoffs.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from connscope.llm.text import WHITE_SPACE, staged

MIN_WORDS = 50
MAX_REPEATED = 50
FALSE_REJECTION = 0.04
CONFIDENCE = 0.95
#: Measures of the learned rules, with cutoffs from lax to strict; a document above one is rejected.
CUTOFFS = {
    "symbol_share": [0.5, 0.3, 0.2, 0.15, 0.1],
    "shout_share": [0.9, 0.7, 0.5, 0.3],
    "repeat_share": [0.45, 0.4, 0.35, 0.3],
    "dup_line_share": [0.9, 0.7, 0.5, 0.3],
}


def measured(docs: DataFrame) -> DataFrame:
    """docs with a column ``measures``: counts and shares of each whole text (null counts as empty).

    Three-word windows are compared by 64-bit hashes within one text. Windows found twice
    or more are taken in order of position, and each adds the words that the previous one
    doesn't cover.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.regexp_replace(text, rf"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+\z", "")
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{WHITE_SPACE}]+"))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    df = docs.withColumns({"_words": words, "_lines": lines})
    n_words = F.size("_words")
    windows = F.transform("_words", lambda w, i: F.when(i < n_words - 2, F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))))
    df = df.withColumns(
        {
            "_windows": F.slice(windows, 1, F.greatest(n_words - 2, F.lit(0))),
            "_n": F.struct(
                n_words.cast("long").alias("n_words"),
                F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
                F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                (F.length(text) - F.length(F.replace(text, F.lit("!!"), F.lit("!")))).cast("long").alias("n_shouts"),
                F.size("_lines").cast("long").alias("n_lines"),
                (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            ),
        }
    ).drop("_words", "_lines")
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("_placed", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed)).drop("_windows")
    twice = F.filter(
        F.transform(
            "_placed",
            lambda x, k: F.when((x["h"] == F.get("_placed", k - 1)["h"]) | (x["h"] == F.get("_placed", k + 1)["h"]), x["i"]),
        ),
        lambda i: i.isNotNull(),
    )
    df = df.withColumn("_twice", F.sort_array(twice)).drop("_placed")
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last"))
    covered = F.aggregate("_twice", start, lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")))
    repeated = F.coalesce(covered["n"], F.lit(0).cast("long"))
    n, share = F.col("_n"), lambda a, b: F.coalesce(F.try_divide(a.cast("double"), b), F.lit(0.0))
    measures = F.struct(
        "_n.*",
        repeated.alias("n_repeat_words"),
        share(n["n_symbols"], n["word_chars"]).alias("symbol_share"),
        share(n["n_shouts"], n["n_words"]).alias("shout_share"),
        share(repeated, n["n_words"]).alias("repeat_share"),
        share(n["n_dup_lines"], n["n_lines"]).alias("dup_line_share"),
    )
    return df.withColumn("measures", measures).drop("_n", "_twice")


def base_failed() -> Column:
    """The fixed rules: fewer than MIN_WORDS words, or over MAX_REPEATED percent of them repeated."""
    m = F.col("measures")
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED * m["n_words"])


def rarely_so_few(k: Column, n: Column, share: float, level: Column) -> Column:
    """Whether P(X <= k) <= level for X binomial with n draws and this share, summed exactly.

    The sum runs over k + 1 terms, each from the last; a k of the expected count or more
    is never rare.
    """
    first = F.struct((n * F.log(F.lit(1 - share))).alias("log"), F.exp(n * F.log(F.lit(1 - share))).alias("sum"))

    def add(a: Column, j: Column) -> Column:
        log = a["log"] + F.log((n - j + 1) / j * (share / (1 - share)))
        return F.struct(log.alias("log"), (a["sum"] + F.exp(log)).alias("sum"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.when(k >= n * share, F.lit(False)).otherwise(F.aggregate(steps, first, add)["sum"] <= level)


def fit_cutoffs(measures: DataFrame, labels: DataFrame) -> DataFrame:
    """The strictest certified cutoff of each rule in each language: lang, rule, cutoff.

    measures has doc_id, lang and measures. Good documents (quality 1) that pass the
    fixed rules are the holdout; no cutoff depends on them but through its test.
    """
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    held = measures.where(~base_failed()).join(good, "doc_id").select(F.coalesce("lang", F.lit("")).alias("lang"), "measures")
    over = [
        F.array(*[F.count_if(F.col(f"measures.{rule}") > c) for c in cutoffs]).alias(rule) for rule, cutoffs in CUTOFFS.items()
    ]
    counts = held.groupBy("lang").agg(F.count("*").alias("n"), *over)
    cells = F.array(
        *[
            F.struct(F.lit(rule).alias("rule"), F.lit(place).alias("place"), F.lit(c).alias("cutoff"), F.col(rule)[place].alias("k"))
            for rule, cutoffs in CUTOFFS.items()
            for place, c in enumerate(cutoffs)
        ]
    )
    languages = counts.agg(F.count("*").alias("languages"))
    tests = counts.select("lang", "n", F.inline(cells)).crossJoin(F.broadcast(languages))
    level = F.lit(1 - CONFIDENCE) / (F.col("languages") * len(CUTOFFS))
    passed = tests.withColumn("ok", rarely_so_few(F.col("k"), F.col("n"), FALSE_REJECTION / len(CUTOFFS), level))
    first_failure = F.coalesce(F.min(F.when(~F.col("ok"), F.col("place"))), F.lit(1000))
    ends = passed.groupBy("lang", "rule").agg(first_failure.alias("end"), F.collect_list(F.struct("place", "cutoff")).alias("cutoffs"))
    best = F.array_max(F.filter("cutoffs", lambda c: c["place"] < F.col("end")))["cutoff"]
    return ends.select("lang", "rule", best.alias("cutoff")).where("cutoff is not null")


def judged(measures: DataFrame, labels: DataFrame) -> DataFrame:
    """measures (a stored table) with columns base_failed and kept.

    The certified cutoffs, at most one row per rule and language that has labels, are
    read as parameters of the final expression.
    """
    chosen = fit_cutoffs(measures, labels).collect()
    bad = F.lit(False)
    for r in chosen:
        bad = bad | ((F.coalesce("lang", F.lit("")) == r["lang"]) & (F.col(f"measures.{r['rule']}") > r["cutoff"]))
    return measures.withColumn("base_failed", base_failed()).withColumn("kept", ~(F.col("base_failed") | bad))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of docs that no rule rejects, with their columns. Measures are taken once, beside the texts."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), "doc_id", "lang", "text")
    stored = staged(measured(rows).drop("text"), "measured-documents")
    return judged(stored, labels).where("kept").select("_row.*")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    stored = staged(measured(docs.select("doc_id", "lang", "text")).drop("text"), "document-measures")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged(stored, labels).select("doc_id", *[F.col(f"measures.{n}") for n in names], "base_failed", "kept")
