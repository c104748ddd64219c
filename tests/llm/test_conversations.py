"""Repair of conversations against a plain search; all chat turns here are made up for the tests."""

import random

import plain
from pyspark.sql import functions as F

from connscope.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def test_every_short_conversation_takes_the_cheapest_edits():
    letters = {"s": ("s", ""), "u": ("u", ""), "a": ("a", ""), "x": ("x", ""), "U": ("u", "truncated"), "A": ("a", "truncated"), "-": ("u", "blank")}
    some = random.Random(3)
    for length in [0, 1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 9, 12, 17] * 40:
        word = "".join(some.choice(list(letters)) for _ in range(length))
        assert repair.parse(word) == plain.cheapest_repair([letters[x] for x in word]), word


def test_very_long_conversation():
    cost, audit = repair.parse("ua" * 50_000 + "u")
    assert (cost, audit) == (2, "K" * 100_001 + "I")


def test_reports(spark):
    some, rows = random.Random(4), []
    texts = ["Made up.", "Is it?", "no end", "", " \t\n", None, "Two\nlines! ", "ends in  ", "a" * 100_000 + "."]
    for conv in range(120):
        for turn in range(some.randrange(1, 12)):
            rows.append((conv, some.choice([turn, turn, turn, turn + 1, None]), some.choice(["system", "user", "assistant", "user", "assistant", "tool", None]), some.choice(texts)))
    rows += [(200, None, None, None), (200, 2, "user", "Same."), (200, 2, "user", "Same."), (None, 1, "user", "Hm?")]
    df = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    ids = df.select("conv_id").union(spark.createDataFrame([(999,)], "conv_id long"))
    got = {r[0]: tuple(r)[1:] for r in repair.repair_reports(df.repartition(7), ids).collect()}
    assert got == {c: plain.repair_report([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows} | {999}}


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair.repair_reports(none, none).collect() == []
    assert repair.repaired_turns(none, repair.repair_plans(none)).where(F.col("text").isNotNull()).collect() == []
