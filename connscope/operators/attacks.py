"""Where and when attacks concentrate, and which measurements give them away."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from connscope.operators.features import RISK_RULES, THREAT_RULES
from connscope.operators.quantiles import running_totals
from connscope.schema import ANOMALY, BATCH_ID, LABELED_RANK, NORMAL, NUMERIC_COLUMNS, REC_ID, SOURCE_RANK

SURGE_SCORE = 3.0
SURGE_DAYS = 7

PATTERN_COLUMNS = ("protocol_type", "service", "flag", "traffic_category", "connection_category")
#: A pattern is reported if it covers at least one in this many labeled records.
PATTERN_SUPPORT = 1_000


def attack_surges(cleaned: DataFrame, manifests: DataFrame, labeled: DataFrame) -> DataFrame:
    """One row per service and capture day (UTC), compared with the service's previous seven days.

    The score is the two-proportion z statistic of the day's attack share against that of the
    days before; above SURGE_SCORE it is a surge. Without earlier records it is null and no
    surge. Records whose file has no manifest have no day and are left out.

    Records are counted per file and service before the manifests join, and per day before
    the days are compared, so a busy service costs a window one row a day.
    """
    lines = labeled.groupBy(REC_ID).agg(F.min(BATCH_ID).alias(BATCH_ID))
    per_file = (
        cleaned.where(F.col(SOURCE_RANK) == LABELED_RANK)
        .select(REC_ID, "service", "class")
        .join(lines, REC_ID)
        .groupBy(BATCH_ID, "service")
        .agg(F.count("*").alias("records"), F.count_if(F.col("class") == ANOMALY).alias("attacks"))
    )
    day = F.floor(F.unix_micros("opened_at") / F.lit(86_400_000_000)).cast("int")
    files = manifests.groupBy(BATCH_ID).agg(F.max(day).alias("_day"))
    days = per_file.join(files, BATCH_ID).groupBy("service", "_day").agg(F.sum("records").alias("records"), F.sum("attacks").alias("attacks"))

    before = Window.partitionBy("service").orderBy("_day").rangeBetween(-SURGE_DAYS, -1)
    days = days.withColumns({f"prior_{c}": F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("records", "attacks")})
    n, a, prior_n, prior_a = (F.col(c).cast("double") for c in ("records", "attacks", "prior_records", "prior_attacks"))
    share = (a + prior_a) / (n + prior_n)
    spread = F.sqrt(share * (1 - share) * (1 / n + F.try_divide(F.lit(1.0), prior_n)))
    score = F.when(F.col("prior_records") == 0, None).when((share == 0) | (share == 1), 0.0)
    days = days.withColumn("surge_score", score.otherwise(F.try_divide(a / n - F.try_divide(prior_a, prior_n), spread)))
    return days.select(
        "service",
        F.date_from_unix_date("_day").alias("capture_day"),
        "records",
        "attacks",
        "prior_records",
        "prior_attacks",
        "surge_score",
        F.coalesce(F.col("surge_score") > SURGE_SCORE, F.lit(False)).alias("surge"),
    )


def attack_patterns(cleaned: DataFrame, columns: Sequence[str] = PATTERN_COLUMNS) -> DataFrame:
    """Combinations of values in which attacks are more frequent than in every simpler combination.

    A pattern fixes some of the columns; the others are open and null in the result. It is
    simpler than another if it fixes a part of the same values; all labeled records together
    are the simplest. Null is no value to fix. Shares are compared as fractions, exactly.

    The records collapse to one row per combination of all columns before they are cubed. Each
    set of columns has at most PATTERN_SUPPORT patterns of enough records, and whatever is
    simpler than one of these covers at least as many, so the comparison works on few rows.
    """
    combined = (
        cleaned.where(F.col(SOURCE_RANK) == LABELED_RANK)
        .groupBy(*columns)
        .agg(F.count("*").alias("n"), F.count_if(F.col("class") == ANOMALY).alias("a"))
    )
    everything = combined.agg(F.sum("n").alias("all_n"), F.sum("a").alias("all_a"))  # one row
    fixed = [F.grouping(c).alias(f"_open_{c}") for c in columns]
    cubed = combined.cube(*columns).agg(F.sum("n").alias("records"), F.sum("a").alias("attacks"), *fixed)
    for c in columns:
        cubed = cubed.where((F.col(f"_open_{c}") == 1) | F.col(c).isNotNull())
    frequent = cubed.join(F.broadcast(everything)).where(F.col("records") * PATTERN_SUPPORT >= F.col("all_n"))
    frequent = frequent.select(F.array(*columns).alias("pattern"), "records", "attacks", "all_n", "all_a")

    parts = [F.array(*[F.col("pattern")[i] if keep >> i & 1 else F.lit(None).cast("string") for i in range(len(columns))]) for keep in range(1 << len(columns))]
    simpler = F.explode(F.array_except(F.array(*parts), F.array("pattern")))
    known = frequent.select(F.col("pattern").alias("_simpler"), F.col("records").alias("_n"), F.col("attacks").alias("_a"))
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    higher = wide("attacks") * wide("_n") > wide("_a") * wide("records")
    compared = frequent.withColumn("_simpler", simpler).join(known, "_simpler")
    kept = compared.groupBy("pattern", "records", "attacks", "all_n", "all_a").agg(F.bool_and(higher).alias("higher")).where("higher")
    share = F.col("attacks").cast("double") / F.col("records")
    return kept.select(
        *[F.col("pattern")[i].alias(c) for i, c in enumerate(columns)],
        "records",
        "attacks",
        share.alias("attack_share"),
        (share / (F.col("all_a").cast("double") / F.col("all_n"))).alias("lift"),
    )


def rank_attack_indicators(parsed: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Numeric columns by how well each alone tells anomalies from normal records.

    auc is the share of all pairs of an anomaly and a normal record in which the anomaly has
    the higher value, ties counting half. It follows exactly from the counts of distinct
    values added up in order, so no pair is formed. Without pairs it is null, and the columns
    stand by name. in_rules marks the columns that the threat and risk rules read.
    """
    attack = F.col("class") == ANOMALY
    known = parsed.where((F.col(SOURCE_RANK) == LABELED_RANK) & F.col("class").isin(ANOMALY, NORMAL))
    named = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    values = known.selectExpr("class", f"stack({len(columns)}, {named}) AS (column, v)")
    counts = values.groupBy("column", "v").agg(F.count_if(attack).alias("pos"), F.count_if(~attack).alias("neg"))
    wide = lambda c: c.cast("decimal(19,0)")
    won = wide(F.col("pos")) * wide(2 * F.col("through_neg") - F.col("neg"))  # wins count two, ties one
    sums = running_totals(counts, ["pos", "neg"]).groupBy("column").agg(
        F.sum(won).alias("won"), (wide(F.sum("pos")) * wide(F.sum("neg"))).alias("pairs")
    )
    every = parsed.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    sums = every.join(sums, "column", "left").withColumn("gap", F.when(F.col("pairs") > 0, F.col("won") - F.col("pairs")))
    auc = F.when(F.col("pairs") > 0, F.col("won").cast("double") / (2 * F.col("pairs").cast("double")))
    used = sorted({r.column for r in THREAT_RULES + RISK_RULES})
    place = Window.orderBy(F.coalesce(F.abs("gap"), F.lit(0)).desc(), "column")  # one row per column
    return sums.select(
        "column",
        auc.alias("auc"),
        F.when(F.col("gap") > 0, "higher").when(F.col("gap") < 0, "lower").otherwise("none").alias("direction"),
        F.row_number().over(place).alias("position"),
        F.col("column").isin(used).alias("in_rules"),
    )
