"""Importance sampling against counting word by word, on texts made up for the tests."""

import random

import plain
import pytest

from connscope.llm import target_sampling

SCHEMA = "doc_id long, text string, weight string"


@pytest.mark.parametrize("longest", [1, 3])
def test_drawn_documents(spark, longest):
    some = random.Random(longest)
    words = ["Tree", "tree", "LEAF9", "Ärger", "ärger", "x", "río", " ", "42", "stone"]
    docs = [(i, "".join(some.choice(words) + some.choice([" ", "-", "\n", "\x00", "."]) for _ in range(some.randrange(60)))) for i in range(300)]
    docs += [(7, docs[7][1]), (7, docs[7][1]), (301, None), (302, ""), (303, "tree " * 40_000), (None, "leaf9 " * 30)]
    target = ["Leaf9 tree stone, stone", None, "", "a river"]
    df = spark.createDataFrame([(*d, "clash") for d in docs], SCHEMA).repartition(5)
    got = target_sampling.drawn(df, spark.createDataFrame([(t,) for t in target], "text string"), 10, longest).collect()
    expected = plain.importance(docs, target, longest)
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))
    assert max(r["rank"] or 0 for r in got) > 10


def test_nothing_to_draw(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert target_sampling.drawn(none, none).collect() == []
