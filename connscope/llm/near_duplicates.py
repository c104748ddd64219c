"""Near-duplicate documents by SetSketch registers, confirmed on full shingle sets.

A document is the set of its five-word shingles. Each of REGISTERS registers keeps the
smallest exponential value that any shingle draws, rounded to a power of BASE and
truncated: registers of two sets merge by taking the larger, and agree about as often as
the sets are similar.

1. Documents with equal sets form a class and go on as one.
2. Registers are hashed in BANDS bands. Two sets with similarity LEAST share no band with a
   chance under one in five million. Classes that share a band are joined to the band's
   smallest class; connected, these give families, which hold every link whole.
3. Families are worked on in blocks of about BLOCK classes, and each pair of blocks of a
   family is one group, so no task holds more than two blocks. In a group, the likelihood
   of the joint registers and the set sizes rules out most pairs; the others are
   confirmed on the full sets, likeliest first, and only if nothing connects them yet. A
   group thus returns fewer links than it has classes, yet connects all that is linked.
4. The links' connected components are the duplicate groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connscope.llm.components import connected_components
from connscope.llm.row_filter import matching, without
from connscope.llm.text import LOWER, map_bytes, mixed, staged, text_slices, word_hashes, words

SHINGLE = 5
LEAST = 85  # percent of the union
BANDS, BAND_SIZE = 40, 7
REGISTERS = BANDS * BAND_SIZE
BASE, RATE, LIMIT = 1.001, 20.0, 65_534
BLOCK = 1_000

_draws = np.random.default_rng(5)
_MASKS = _draws.integers(0, 1 << 32, REGISTERS, np.uint32)
_FACTORS = _draws.integers(0, 1 << 31, REGISTERS, np.uint32) * np.uint32(2) + np.uint32(1)
_BAND_FACTORS = _draws.integers(0, 1 << 63, (BANDS, BAND_SIZE), np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _draws.integers(0, 1 << 63, SHINGLE, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles; of all its words if it has fewer."""
    split = words(map_bytes(texts, LOWER))
    each = word_hashes(split.distinct)[split.codes]
    n = max(0, len(each) - SHINGLE + 1)
    rolling = mixed(sum((each[i : i + n] * f for i, f in enumerate(_PLACES)), np.zeros(n, np.uint64)))
    out = []
    for a, b in zip(split.bounds, split.bounds[1:], strict=False):
        if b - a >= SHINGLE:
            out.append(np.unique(rolling[a : b - SHINGLE + 1]))
        else:
            whole = (each[a:b] * _PLACES[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            out.append(mixed(np.array([whole], np.uint64)) if b > a else np.empty(0, np.uint64))
    return out


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit key of the whole set."""
    return int(mixed(mixed(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set that isn't empty."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 256):
        np.minimum(least, ((low[i : i + 256] ^ _MASKS) * _FACTORS).min(axis=0), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, LIMIT + 1).astype(np.uint16)


def band_keys(sketch: np.ndarray) -> np.ndarray:
    keys = (sketch.reshape(BANDS, BAND_SIZE).astype(np.uint64) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64)
    return mixed(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def joint_similarity(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Likeliest Jaccard similarity of a set with others, from registers and exact sizes.

    With shares u and v of the sizes, registers are larger on one side with probability
    u - vJ and v - uJ, and equal with J. The likelihood's maximum solves a quadratic.
    """
    u, v = size / (size + sizes), sizes / (size + sizes)
    equal, above = (others == one).sum(1), (others < one).sum(1)
    below = REGISTERS - equal - above
    b = (u**2 + v**2) * equal + v**2 * above + u**2 * below
    root = np.sqrt(np.maximum(b**2 - 4 * (u * v) ** 2 * REGISTERS * equal, 0))
    return (b - root) / (2 * u * v * REGISTERS)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets overlap in LEAST percent of their union."""
    if len(a) > len(b):
        a, b = b, a
    both = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return 100 * both >= LEAST * (len(a) + len(b) - both)


#: An estimate so far under the limit has a chance under one in a million.
LEAST_ESTIMATE = LEAST / 100 - 5 * (LEAST / 100 * (1 - LEAST / 100) / REGISTERS) ** 0.5


def group_links(keys: np.ndarray, sets: list[np.ndarray], block: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a group; within a block only if there is just one.

    The same links in any order of the sets, so a task that runs again repeats its links.
    """
    order = np.argsort(keys)
    keys, sets, block = keys[order], [sets[i] for i in order], block[order]
    sizes, sketches = np.array([len(s) for s in sets], float), np.stack([registers(s) for s in sets])
    two, parent, links = block.min() != block.max(), list(range(len(keys))), []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    pairs = []
    for i in range(len(keys) - 1):
        ratio = np.minimum(sizes[i], sizes[i + 1 :]) / np.maximum(sizes[i], sizes[i + 1 :])
        near = i + 1 + np.flatnonzero((ratio >= LEAST / 100 - 1e-9) & ((block[i + 1 :] != block[i]) | (not two)))
        if len(near):
            estimate = joint_similarity(sketches[i], sketches[near], sizes[i], sizes[near])
            likely = estimate >= LEAST_ESTIMATE
            pairs.append(np.stack([estimate[likely], np.full(likely.sum(), i), near[likely]]))
    if pairs:
        found = np.concatenate(pairs, axis=1)
        for i, j in found[1:, np.argsort(-found[0], kind="stable")].T.astype(int).tolist():
            a, b = root(i), root(j)
            if a != b and similar(sets[i], sets[j]):
                parent[a] = b
                links.append((int(keys[i]), int(keys[j])))
    return links


def _sketched(docs: DataFrame) -> DataFrame:
    """doc_id, hash of the text, n_shingles, key of the set and band keys of every row; no words: null key, no bands."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sets = shingle_sets(part.column("text"))
                columns = [
                    part.column("doc_id"),
                    part.column("text_key"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([band_keys(registers(s)) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_shingles", "set_key", "bands"])

    plain = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    return plain.mapInArrow(sketch, "doc_id long, text_key long, n_shingles long, set_key long, bands array<long>")


def _family_sets(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Full shingle sets of the classes in members (doc_id, text_key, set_key, family): one row per class at least."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = shingle_sets(part.column("text"))
                right = [len(s) > 0 and set_key(s) == k for s, k in zip(found, part.column("set_key").to_pylist(), strict=True)]
                held = pa.array([s.tobytes() for s, r in zip(found, right, strict=True) if r], pa.binary())
                rows = part.select(["set_key", "family", "n_blocks"]).filter(pa.array(right, pa.bool_()))
                yield pa.RecordBatch.from_arrays([*rows.columns, held], ["set_key", "family", "n_blocks", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    joined = matching(texts, ["doc_id", "text_key"], members).select("text", "set_key", "family", "n_blocks")
    return joined.mapInArrow(sets, "set_key long, family long, n_blocks int, shingles binary")


def _links(sets: DataFrame) -> DataFrame:
    """Confirmed links (a, b) within families."""

    def link(table: pa.Table) -> pa.Table:
        rows = {k: (s, b) for k, s, b in zip(*(table.column(c).to_pylist() for c in ("set_key", "shingles", "block")), strict=True)}
        keys, block = np.array(list(rows), np.int64), np.array([b for _, b in rows.values()])
        links = group_links(keys, [np.frombuffer(s, np.uint64) for s, _ in rows.values()], block)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    block = F.pmod(F.xxhash64("set_key"), F.col("n_blocks")).cast("int")
    # a block meets itself (pair i, i) and every other one (pair i, j)
    blocks = sets.withColumn("block", block).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    paired = blocks.withColumns({"low": F.least("block", "_other"), "high": F.greatest("block", "_other")})
    return paired.groupBy("family", "low", "high").applyInArrow(link, "a long, b long")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents without words or text are linked with nothing and kept. Copies and repeated
    rows share a component. Documents without an id are grouped like others but give no
    component its id; where no document of a group has one, component_id is null and all
    are kept.
    """
    return _grouped(docs).select("doc_id", "n_shingles", "component_id", "kept")


def _grouped(docs: DataFrame) -> DataFrame:
    """The duplicate groups with text_key, the hash of the text, and root, which tells groups apart without ids."""
    rows = staged(_sketched(docs), "sketches")
    classes = rows.where("set_key is not null").groupBy("set_key")
    first = F.min_by("text_key", F.struct(F.col("doc_id").isNull(), "doc_id"))
    classes = classes.agg(F.min("doc_id").alias("doc_id"), first.alias("text_key"), F.first("bands").alias("bands"))
    classes = staged(classes, "classes")
    banded = classes.select("set_key", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("set_key").alias("hub"), F.count("*").alias("n")).where("n > 1")
    # members of a group share most hubs: linking these to each member's smallest keeps the edges few
    met = banded.join(hubs, "band").groupBy("set_key").agg(F.array_sort(F.collect_set("hub")).alias("hubs"))
    ends = F.array_union("hubs", F.array("set_key"))
    edges = met.select(F.explode(ends).alias("a"), F.element_at("hubs", 1).alias("b")).where("a <> b").distinct()
    families = connected_components(edges)
    sizes = families.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_blocks"))
    members = families.join(sizes, "root").join(classes.select("set_key", "doc_id", "text_key"), F.col("node") == F.col("set_key"))
    members = staged(members.select("doc_id", "text_key", "set_key", F.col("root").alias("family"), "n_blocks"), "family-members")
    groups = connected_components(_links(staged(_family_sets(docs, members), "family-sets")))

    named = classes.select("set_key", "doc_id").join(groups, F.col("set_key") == F.col("node"), "left")
    named = staged(named.select("set_key", "doc_id", F.coalesce("root", "set_key").alias("root")), "class-groups")
    first = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = named.join(first, "root").select("set_key", "root", "component_id")
    joined = rows.drop("bands").join(named, "set_key", "left")
    component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    joined = joined.withColumn("component_id", component)
    return joined.select("doc_id", "text_key", "n_shingles", "root", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of docs that represent their group, with their columns.

    Of the rows with one id, one stays for each group that the id represents, so different
    texts under one id all stay. Rows without an id stay.
    """
    groups = staged(_grouped(docs).where("doc_id is not null"), "duplicate-groups")
    dropped = groups.where("not kept").select("doc_id", "text_key")
    repeated = not groups.groupBy("doc_id").count().where("count > 1").isEmpty()
    if repeated:
        texts = groups.where("kept").groupBy("doc_id", "root").agg(F.array_sort(F.collect_set("text_key")).alias("texts"))
        dropped = dropped.union(texts.select("doc_id", F.explode(F.slice("texts", 2, F.size("texts")))))
    dropped = staged(dropped.select("doc_id", F.col("text_key").alias("_text_key")).distinct(), "dropped-rows")
    left = without(docs.withColumn("_text_key", F.xxhash64("text")), ["doc_id", "_text_key"], dropped).drop("_text_key")
    if not repeated:
        return left
    once = left.where("doc_id is not null").withColumn("_key", F.xxhash64("text")).dropDuplicates(["doc_id", "_key"]).drop("_key")
    return once.union(left.where("doc_id is null"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Duplicate group of every document."""
    return duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
