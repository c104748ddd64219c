"""URL rules, benchmark passages and mixing, on rows made up for the tests."""

import random

import numpy as np
import plain
import pyarrow as pa
from pyspark.sql import functions as F

from connscope.llm import components, decontamination, near_duplicates, source_mixing, url_filter

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_url_rules(spark):
    urls = [
        "https://WWW.Example.com/en/1?q",
        "http://m.example.com/en/2#x",
        "http://example.com",
        "http://a.net/es/",
        "http://net/fr/?",
        "ftp://example.com/?/en/",
        "nothing",
        "",
        None,
        "http://xcom/",
    ]
    pages = spark.createDataFrame([*enumerate(urls), (0, urls[0])], "page_id long, url string").withColumn("verdict", F.lit("clash"))
    rules = spark.createDataFrame([*url_filter.RULES, url_filter.RULES[0], (None, "/", "block")], "host string, path string, verdict string")
    rows = url_filter.judge_urls(pages, rules).collect()
    assert len(rows) == len(urls) + 1
    for r in rows:
        host, path, rule, verdict = plain.url_verdict(urls[r.page_id], url_filter.RULES)
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict or "allow")
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_passages_with_changed_words(spark):
    item = [f"i{k}" for k in range(30)]
    other = [f"o{k}" for k in range(60)]
    changed = ["X" if k in (7, 19) else w for k, w in enumerate(item)]
    texts = [other + item, other[:5] + changed + other[5:], other, item[:8] + other, None, []]
    rows = [(i, t if t is None else " ".join(t), "en", "s", 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0], (None, " ".join(item), "en", "s", 0)], SCHEMA)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None), (None, " ".join(item))], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.start, r.matched) for r in decontamination.find_passages(docs, benchmark).collect()}
    assert found == {(0, 1, 60, 30), (1, 1, 5, 28), (None, 1, 0, 30)}
    clean = decontamination.drop_leaks(docs, benchmark)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [2, 3, 4, 5]
    assert decontamination.find_passages(docs, benchmark.limit(0)).count() == 0


def test_no_passage_over_the_share_is_missed(spark):
    item, draws = [f"i{k}" for k in range(15)], random.Random(3)
    texts = [["o"] * (n % 2) + [w if k in same else "X" for k, w in enumerate(item)] for n in range(300) for same in [draws.sample(range(15), 9)]]
    texts += [["o"] * n + [f"n{k}" for k in range(9)] for n in range(4)]
    docs = spark.createDataFrame([(i, " ".join(t), "en", "s", 0) for i, t in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(f"n{k}" for k in range(9)))], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_passages(docs, benchmark).collect()}
    assert found == {(i, 1 if i < 300 else 2) for i in range(304)}


def test_passages_do_not_depend_on_the_length_of_the_item(spark):
    short, middle, long, tail = ([f"{c}{k}" for k in range(n)] for c, n in (("s", 15), ("m", 38), ("l", 450), ("t", 509)))
    other = [f"o{k}" for k in range(30)]
    texts = {
        "inserted": (middle[:19] + ["X"] + middle[19:], 2),
        "dropped": (middle[:19] + middle[20:], 2),
        "inserted in a short item": (short[:7] + ["X"] + short[7:], 1),
        "dropped from a short item": (other + short[:7] + short[8:], 1),
        "quoted": (other + long[100:300] + other, 3),
        "quoted across a cut": (other + tail[490:506] + other, 4),
        "end": (tail[-9:] + other, None),
        "nine words": (other + tail[100:109] + other, None),
        "other": (other, None),
    }
    docs = spark.createDataFrame([(i, " ".join(t), "en", "s", 0) for i, (t, _) in enumerate(texts.values())], SCHEMA)
    benchmark = spark.createDataFrame([(i + 1, " ".join(t)) for i, t in enumerate((short, middle, long, tail))], "item_id long, text string")
    found = {r.doc_id: r.item_id for r in decontamination.find_passages(docs, benchmark).collect()}
    assert {name: found.get(i) for i, name in enumerate(texts)} == {name: item for name, (_, item) in texts.items()}


def test_a_long_text_full_of_a_passage_fits_into_memory(spark):
    """60,000 hits in a text of 20,000 words: copies of the whole text for each would take about 19 GB."""
    item = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, "intro " + " ".join([item] * 667))], "doc_id long, text string")
    found = decontamination.find_passages(docs, spark.createDataFrame([("b", item)], "item_id string, text string")).collect()
    assert [(r.doc_id, r.item_id, r.start, r.matched) for r in found] == [(1, "b", 1, 30)]


def test_mixing_reaches_the_weights(spark):
    text = "w " * 50
    rows = [(i, text, "en" if i % 4 else "de", f"s{i % 3}", 0) for i in range(1200)]
    docs = spark.createDataFrame([*rows, (None, None, None, None, None)], SCHEMA)
    mixed = source_mixing.mix(docs, share=0.5)
    tokens = {r["lang"]: r["n"] for r in mixed.groupBy("lang").agg(F.sum("_mix.n_tokens").alias("n")).collect()}
    # half of 60,000 words at weights 6 to 2; the node without language has no words to give
    assert abs(tokens["en"] - 22_500) <= 150 and abs(tokens["de"] - 7_500) <= 150
    assert mixed.drop("_mix").columns == docs.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, source_mixing.mix(docs, share=0.5).collect()))
    assert source_mixing.mix(docs.limit(0)).count() == 0


def test_source_weights(spark):
    rows = [(i, "w " * 50, "en", f"s{i % 2}", 0) for i in range(1200)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = source_mixing.mix(docs, share=0.5, weights={"source": {"s0": 4.0}})
    tokens = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum("_mix.n_tokens").alias("n")).collect()}
    assert abs(tokens["s0"] - 24_000) <= 50 and abs(tokens["s1"] - 6_000) <= 50


def test_hosts_of_many_labels(spark):
    hosts = ["a." * 20_000 + "bad.test", "x.bad.test", "bad.test", "test", "notbad.test", "bad.test.", ""]
    pages = spark.createDataFrame([(i, f"https://{h}/p") for i, h in enumerate(hosts)], "page_id long, url string")
    rules = spark.createDataFrame([("bad.test", "/", "block")], "host string, path string, verdict string")
    rows = url_filter.judge_urls(pages, rules).collect()
    assert {r.page_id for r in rows if r.verdict == "block"} == {0, 1, 2} and len(rows) == len(hosts)
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_shortage_goes_to_siblings_first(spark):
    leaves = [("long", "en", "a", 100), ("long", "en", "b", 900), ("long", "de", "a", 1000), ("short", "en", "a", 2000)]
    df = spark.createDataFrame(leaves, "domain string, lang string, source string, tokens long")
    got = {tuple(r)[:3]: r.budget for r in source_mixing.leaf_budgets(df, 0.25, 1).collect()}
    assert got[("long", "en", "a")] == 100  # its fair share is 225
    assert round(got[("long", "en", "b")]) == 350
    assert round(got[("long", "de", "a")]) == 150 and round(got[("short", "en", "a")]) == 400


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (100, 102), (7, 7), (None, 3)]
    rows = components.connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r.node: r.root for r in rows} == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}


def test_components_of_edges_that_turn_each_time(spark):
    def turned(batches):
        for batch in batches:
            pairs = [random.SystemRandom().sample((2 * i, 2 * i + 1), 2) for i in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*pairs, strict=True)], ["a", "b"])

    edges = spark.range(0, 100, numPartitions=1).mapInArrow(turned, "a long, b long")
    rows = components.connected_components(edges).collect()
    assert {r.node: r.root for r in rows} == {i: i - i % 2 for i in range(200)}


def test_links_do_not_depend_on_the_order_of_rows():
    common = np.arange(1, 400, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    sets = [np.sort(np.append(common, np.uint64(i))) for i in range(12)]
    keys, block = np.arange(12) * 7 - 30, np.zeros(12, int)
    links = near_duplicates.group_links(keys, sets, block)
    assert len(links) == 11
    for seed in range(5):
        order = np.random.default_rng(seed).permutation(12)
        assert near_duplicates.group_links(keys[order], [sets[i] for i in order], block[order]) == links


def test_rows_with_repeated_or_missing_ids(spark):
    a, b, c, d, e = (" ".join(f"{x}{k}" for k in range(60)) for x in "abcde")
    rows = [(0, a), (1, a), (1, b), (2, c), (2, c), (2, c.upper()), (2, c + " more"), (2, d), (None, d + " " + e), (None, e)]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], SCHEMA)
    left = near_duplicates.drop_duplicates(docs)
    assert left.columns == docs.columns
    found = sorted((str(r.doc_id), r.text.lower()[0], len(r.text.split()) // 60) for r in left.collect())
    assert found == [("0", "a", 1), ("1", "b", 1), ("2", "c", 1), ("2", "d", 1), ("None", "d", 2), ("None", "e", 1)]
