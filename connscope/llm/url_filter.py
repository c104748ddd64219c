"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions.

A rule names a host and a path; it fits the host with all its subdomains, and every path
that begins with the rule's. A URL is expanded into all expressions a fitting rule could
have: each suffix of its host, up to as many labels as a rule has, with each prefix of its
path of a length that rules use. Expressions and rules meet on four bytes of their SHA-256; the full digests confirm.
Of all rules that fit, the longest wins, of equally long ones the one with the longer
host, then a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (host, path, verdict)
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
#: A host suffix such as "com" fits a large share of all pages, so its rule is held once per salt.
SALTS = 16
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after the first ://, capitals made small) and path; both empty without ://."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(_url, instr(_url, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), CAPITALS, SMALL)
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of every row of pages.

    rules has columns host, path and verdict; repeated rules count once, rules with a
    null field never fit. URLs that no rule fits, null and empty ones among them, get the
    default verdict and a null rule. Repeated pages each get a row.
    """
    known = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.translate("host", CAPITALS, SMALL).alias("_host"), F.col("path").alias("_path"), "verdict"
    )
    known = known.withColumn("digest", F.sha2(F.concat_ws("\n", "_host", "_path"), 256)).distinct()
    lengths = known.agg(  # one row, with at most as many lengths as the longest path has characters
        F.sort_array(F.collect_set(F.length("_path"))).alias("lengths"), F.coalesce(F.max(F.size(F.split("_host", r"\.", -1))), F.lit(1)).alias("most_labels")
    )

    urls = pages.select("page_id", F.coalesce("url", F.lit("")).alias("_url")).withColumn("row", F.monotonically_increasing_id())
    host, path = host_and_path(F.col("_url"))
    urls = urls.select("row", "page_id", host.alias("host"), path.alias("path")).join(F.broadcast(lengths))
    suffixes = F.transform(F.sequence(F.lit(1), F.col("most_labels")), lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))
    prefixes = F.transform(F.filter("lengths", lambda n: n <= F.length("path")), lambda n: F.col("path").substr(F.lit(1), n))
    tried = urls.withColumn("suffix", F.explode(F.array_distinct(suffixes))).withColumn("prefix", F.explode_outer(prefixes)).drop("lengths", "most_labels")
    tried = tried.withColumn("sought", F.sha2(F.concat("suffix", F.lit("\n"), "prefix"), 256))
    tried = tried.withColumns({"short": F.substring("sought", 1, 8), "salt": F.pmod("row", F.lit(SALTS))})

    salted = known.withColumns({"short": F.substring("digest", 1, 8), "salt": F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)).cast("array<long>"))})
    met = tried.join(salted, ["short", "salt"], "left")
    text = F.concat("_host", "_path")
    fits = F.when(
        F.col("digest") == F.col("sought"),
        F.struct(F.length(text).alias("size"), F.length("_host").alias("host_size"), (F.col("verdict") == "block").alias("blocks"), text.alias("rule"), "verdict"),
    )
    best = met.groupBy("row", "page_id", "host", "path").agg(F.max(fits).alias("best"))
    return best.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on every page's URL."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string"))
