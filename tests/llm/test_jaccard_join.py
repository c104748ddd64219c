"""Linked documents against comparing all pairs, on texts made up for the tests."""

import random

import numpy as np
import plain

from connscope.llm import jaccard_join, row_filter

SCHEMA = "doc_id long, text string, component_id string"


def test_similar_sets_share_a_key():
    draws = np.random.default_rng(1)
    for size in [*range(4, 60), 75, 100, 133, 400, 3_000] * 4:
        base = draws.integers(0, 1 << 63, size + size // 4, np.uint64)
        for more in {size, size + size // 8, size + size // 4}:
            # a copy with words put in, and one with words exchanged
            gone = jaccard_join.most_different(2 * size) // 2
            for other in (base[:more], np.concatenate((base[gone:size], draws.integers(0, 1 << 63, gone, np.uint64)))):
                one, two = np.unique(base[:size]), np.unique(other)
                if jaccard_join.similar(one, two):
                    assert len(np.intersect1d(jaccard_join.join_keys(one), jaccard_join.join_keys(two))), (size, more)


def _documents():
    some = random.Random(8)
    vocabulary = [f"w{i}" for i in range(3_000)]
    passage = some.choices(vocabulary, k=60)
    texts = []
    for _ in range(60):
        words = some.choices(vocabulary, k=some.choice([3, 5, 8, 12, 20, 40, 90, 300]))
        if some.random() < 0.5:
            words[len(words) // 2 : len(words) // 2] = passage
        texts.append(" ".join(words))
        for _ in range(some.randrange(6)):
            changed = list(words)
            for _ in range(some.randrange(1 + len(words) // 30)):
                changed[some.randrange(len(changed))] = some.choice(vocabulary)
            texts.append(" ".join(changed + some.choices(vocabulary, k=some.randrange(1 + len(words) // 8))))
    some.shuffle(texts)
    return list(enumerate([*texts, None, "", " \n", "One", "one", texts[0].upper(), texts[1] + "\t"]))


def test_links(spark, monkeypatch):
    docs = _documents()
    df = spark.createDataFrame([(*d, "clash") for d in [*docs, docs[3], docs[3]]], SCHEMA).repartition(6)
    expected = plain.duplicate_groups(docs, 80)
    for block in (jaccard_join.BLOCK, 4):
        monkeypatch.setattr(jaccard_join, "BLOCK", block)
        rows = jaccard_join.linked_documents(df).collect()
        assert len(rows) == len(docs) + 2
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected


def test_changed_copies_among_texts_of_common_passages(spark):
    """Each copy shares its passages with many texts that aren't similar to it, the smallest set among them."""
    some = random.Random(1)
    passages = [[f"w{some.randrange(10**6)}" for _ in range(40)] for _ in range(10)]
    docs = []
    for i in range(150):
        words = [w for p in some.sample(passages, 4) for w in p]
        docs.append((2 * i, " ".join(words) + f" x{i}"))
        for _ in range(3):
            words[some.randrange(len(words))] = f"w{some.randrange(10**6)}"
        docs.append((2 * i + 1, " ".join(words)))
    rows = jaccard_join.linked_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain.duplicate_groups(docs, 80)


def test_few_pairs_connect_a_group():
    draws = np.random.default_rng(4)
    base = draws.integers(0, 1 << 63, 300, np.uint64) * np.uint64(2)
    sets = [np.unique(np.concatenate((base[i % 7 :], draws.integers(0, 1 << 63, 9, np.uint64)))) for i in range(80)]
    size, sketch = np.array([len(s) for s in sets]), np.stack([jaccard_join.parity_sketch(s) for s in sets])
    places = np.arange(80)
    for block in (places * 0, places % 2):
        group = places.copy()
        found = list(jaccard_join.connecting(size, sketch, block, places, group, lambda i, j: jaccard_join.similar(sets[i], sets[j])))
        assert len(found) == 79 and len(set(group.tolist())) == 1


def test_missing_ids_and_no_documents(spark):
    text = " ".join(map(str, range(30)))
    df = spark.createDataFrame([(None, text, ""), (None, text + " x", ""), (None, "other words", ""), (5, "other words", "")], SCHEMA)
    assert sorted(str(r.component_id) for r in jaccard_join.linked_documents(df).collect()) == ["5", "5", "None", "None"]
    assert jaccard_join.linked_documents(df.where("false")).collect() == []


def test_filtered_joins(spark):
    rows = spark.createDataFrame([(i if i % 7 else None, f"t{i}") for i in range(200)], "k long, text string")
    some = spark.createDataFrame([(3, "a"), (None, "b"), (500, "c")], "k long, more string")
    assert {tuple(r) for r in row_filter.matching(rows, ["k"], some).collect()} == {(3, "t3", "a")} | {(None, f"t{i}", "b") for i in range(0, 200, 7)}
    narrow = rows.select(rows.k.cast("int"), "text")
    assert row_filter.matching(narrow, ["k"], some).count() == 30
    left = row_filter.without(rows, ["k"], some)
    assert left.columns == rows.columns
    assert {r.text for r in left.collect()} == {f"t{i}" for i in range(200) if i % 7 and i != 3}
