"""Similarity join of documents on their shingle sets, by parity sketches.

Documents link where their five-word shingles overlap by LEAST percent of the union.

1. A sketch has a number of parts. Each shingle flips its own pattern of bits in one part, so
   shingles that two sets share cancel out when their sketches are compared, and the parts
   that differ are never more than the shingles in which the sets differ. For sets of a size
   band that bound is known: with more parts than that, similar sets agree in some part.
2. Sets are joined on equal parts. Of more parts than the bound, a set needs only the bound
   plus one: those with most shingles, which chance and common passages make equal least often.
   If agreeing parts could all be empty ones, single shingles are joined as well.
3. A second sketch of fixed size rules out pairs by its Hamming distance, which bounds the
   difference of the sets in the same way. The others are verified on the full sets.
4. Each set that meets others is first compared with the smallest of them, which connects
   groups of copies by few comparisons. Sets of different groups that still meet, and whose
   sketches are close, form families. A family is compared in blocks, and a pair is verified
   only if nothing connects it yet, so the links are fewer than the sets.

Linked documents form the connected components. No similar pair of different groups is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connscope.llm.components import connected_components
from connscope.llm.near_duplicates import set_key, shingle_sets
from connscope.llm.row_filter import matching, without
from connscope.llm.text import batches_of, mixed, rows_of, staged, text_slices

LEAST = 80  # percent of the union
SKETCH_BITS = 1024
BLOCK = 1_000
BLOCK_SHINGLES = 2_000_000
#: Sets of sizes below LIMITS[j], and not below LIMITS[j - 1], are in band j. Partners are at most one band apart.
LIMITS = np.array([4 * 3**j for j in range(1, 37)])


def most_different(sizes: int) -> int:
    """In how many shingles two similar sets can differ, from the sum of their sizes."""
    return sizes * (100 - LEAST) // (100 + LEAST)


def part_keys(shingles: np.ndarray, band: int) -> np.ndarray:
    """Keys of a set of which it shares at least one with each similar set whose size, like its own or above it, is under the band's limit."""
    size, limit = len(shingles), int(LIMITS[band])
    bound = most_different(size + min(limit - 1, size * 100 // LEAST))
    n_parts = (most_different(2 * (limit - 1)) + 1) * 5 // 4 + 3
    part = ((shingles >> np.uint64(32)) % np.uint64(n_parts)).astype(np.uint16 if n_parts < 1 << 16 else np.uint32)
    order = np.argsort(part, kind="stable")
    part = part[order].astype(np.uint64)
    starts = np.flatnonzero(np.diff(part, prepend=np.uint64(n_parts)))
    sizes = np.diff(starts, append=len(part))
    salt = np.uint64(band * 0x9E3779B97F4A7C15 % (1 << 64))
    keys = mixed(np.bitwise_xor.reduceat(mixed(shingles[order] ^ salt), starts) + part[starts])
    if len(starts) <= bound:
        return np.concatenate((keys, mixed(shingles + salt)))
    return keys[np.lexsort((keys, -sizes))[: bound + 1]]


def join_keys(shingles: np.ndarray) -> np.ndarray:
    """The part keys of a set in its own band, and in the next if a partner may be there."""
    if not len(shingles):
        return np.empty(0, np.int64)
    band = int(np.searchsorted(LIMITS, len(shingles), side="right"))
    reach = int(np.searchsorted(LIMITS, len(shingles) * 100 // LEAST, side="right"))
    return np.unique(np.concatenate([part_keys(shingles, b) for b in range(band, reach + 1)])).view(np.int64)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """SKETCH_BITS bits as 64-bit numbers: whether an odd number of shingles falls on each."""
    odd = np.bincount((shingles % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets overlap in LEAST percent of their union."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= LEAST * (len(a) + len(b) - both)


def connecting(
    size: np.ndarray, sketch: np.ndarray, block: np.ndarray, root: np.ndarray, group: np.ndarray, linked: Callable[[int, int], bool]
) -> Iterator[tuple[int, int]]:
    """Pairs of places that link and bring all links together; fewer than there are sets.

    Pairs with one root, far sketches or, where there are two blocks, one block are left out.
    ``group`` says what is connected from the start and is kept up to date.
    """
    two = len(block) > 0 and block.min() != block.max()
    for i in range(len(size) - 1):
        differ = np.bitwise_count((sketch[i + 1 :] ^ sketch[i]).view(np.uint64)).sum(axis=1, dtype=np.int64)
        close = (differ * (100 + LEAST) <= (size[i + 1 :] + size[i]) * (100 - LEAST)) & (root[i + 1 :] != root[i])
        close &= np.minimum(size[i + 1 :], size[i]) * 100 >= np.maximum(size[i + 1 :], size[i]) * LEAST
        if two:
            close &= block[i + 1 :] != block[i]
        near = np.flatnonzero(close)
        near = i + 1 + near[np.argsort(differ[near], kind="stable")]
        while len(near := near[group[near] != group[i]]):
            j, near = int(near[0]), near[1:]
            if linked(i, j):
                group[group == group[j]] = group[i]
                yield i, j


def _plain(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")


def _sketched(docs: DataFrame) -> DataFrame:
    """doc_id, hash of the text, n_shingles, set_key (null without words), sketch and join keys of every row."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sets = shingle_sets(part.column("text"))
                columns = [
                    part.column("doc_id"),
                    part.column("text_key"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([parity_sketch(s) for s in sets], pa.list_(pa.int64())),
                    pa.array([join_keys(s) for s in sets], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_shingles", "set_key", "sketch", "keys"])

    return _plain(docs).mapInArrow(sketch, "doc_id long, text_key long, n_shingles long, set_key long, sketch array<long>, keys array<long>")


def _meetings(keyed: DataFrame) -> DataFrame:
    """From (key, node): those of keys that several nodes share, with the smallest of them (hub).

    Nodes pass by in the order of their keys, so a key may have any number of them.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, hub = None, 0
        for batch in batches:
            key, node = (c.to_numpy() for c in batch.columns)
            if not len(key):
                continue
            new = np.concatenate(([key[0] != last], key[1:] != key[:-1]))
            start = np.maximum.accumulate(np.where(new, np.arange(len(key)), -1))
            hubs = np.where(start < 0, hub, node[start])
            rest, last, hub = node != hubs, key[-1], hubs[-1]
            yield pa.RecordBatch.from_arrays([pa.array(c[rest]) for c in (key, node, hubs)], ["key", "node", "hub"])

    ordered = keyed.repartition("key").sortWithinPartitions("key", "node")
    return ordered.mapInArrow(meet, "key long, node long, hub long")


def _near(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The distinct pairs (a, b) whose sizes and sketches allow them to be similar."""
    a, b = (sets.select(F.col("set_key").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("sketch").alias(f"s_{x}")) for x in "ab")
    distance = F.expr("aggregate(zip_with(s_a, s_b, (x, y) -> bit_count(x ^ y)), 0, (x, y) -> x + y)")
    close = distance * (100 + LEAST) <= (F.col("n_a") + F.col("n_b")) * (100 - LEAST)
    sized = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * LEAST
    return pairs.distinct().join(a, "a").join(b, "b").where(sized & close).select("a", "b")


def _full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of wanted with the full set of their text in place of doc_id and text_key."""
    kept = [c for c in wanted.columns if c not in ("doc_id", "text_key")]

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                held = pa.array([s.tobytes() for s in shingle_sets(part.column("text"))], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.select(kept).columns, held], [*kept, "shingles"])

    texts = matching(_plain(docs), ["doc_id", "text_key"], wanted).select(*kept, "text")
    return texts.mapInArrow(full, wanted.select(*kept).schema.add("shingles", "binary"))


def _verified(docs: DataFrame, pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar, by their full sets.

    The sets of all a go to their b, which a task holds while they pass by. A b with many
    partners is sent to several tasks.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links() -> Iterator[tuple[int, int]]:
            for (b, _), rows in groupby(rows_of(batches), itemgetter(0, 1)):
                goal = np.frombuffer(next(rows)[3], np.uint64)
                yield from ((a, b) for _, _, a, shingles in rows if a != b and similar(np.frombuffer(shingles, np.uint64), goal))

        yield from batches_of(links(), pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    pairs = staged(pairs, "candidates")
    goals = pairs.groupBy("b").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n"))
    others = pairs.join(goals, "b").select(F.col("a").alias("set_key"), "b", F.pmod(F.xxhash64("a"), F.col("n")).cast("int").alias("share"))
    selves = goals.select(F.col("b").alias("set_key"), "b", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("share"))
    wanted = others.union(selves).groupBy("set_key").agg(F.collect_list(F.struct("b", "share")).alias("goals"))
    wanted = staged(wanted.join(sets, "set_key").select("set_key", "doc_id", "text_key", "goals"), "candidate-sets")
    sent = _full_sets(docs, wanted).select(F.explode("goals").alias("goal"), "set_key", "shingles").select("goal.b", "goal.share", "set_key", "shingles")
    met = sent.repartition("b", "share").sortWithinPartitions("b", "share", F.col("set_key") != F.col("b"))
    return staged(met.mapInArrow(check, "a long, b long"), "links")


def _still_apart(met: DataFrame, roots: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) that hold together all sets which meet in ``met``, have different roots and close sketches."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs() -> Iterator[tuple[int, int]]:
            for _, rows in groupby(rows_of(batches), itemgetter(0, 1, 2)):
                _, _, _, block, node, root, size, sketch = (np.array(c) for c in zip(*rows, strict=True))
                for i, j in connecting(size, sketch, block, root, np.arange(len(node)), lambda i, j: True):
                    yield int(node[i]), int(node[j])

        yield from batches_of(pairs(), pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    nodes = met.select("key", "node").union(met.select("key", F.col("hub").alias("node"))).distinct()
    rooted = nodes.join(roots.withColumnRenamed("node", "_n"), F.col("node") == F.col("_n"), "left")
    rooted = staged(rooted.select("key", "node", F.coalesce("root", "node").alias("root")), "meetings-by-group")
    # two sets that meet alone were compared with each other before
    open_keys = rooted.groupBy("key").agg(F.count("*").alias("n"), F.min("root").alias("_least"), F.max("root").alias("_most"))
    open_keys = open_keys.where("n > 2 and _least <> _most").select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("n_blocks"))
    facts = sets.select(F.col("set_key").alias("node"), "n_shingles", "sketch")
    paired = _block_pairs(rooted.join(open_keys, "key").join(facts, "node"), "node")
    paired = paired.select("key", "low", "high", "block", "node", "root", "n_shingles", "sketch")
    ordered = paired.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "node")
    return ordered.mapInArrow(compare, "a long, b long").distinct()


def _block_pairs(rows: DataFrame, node: str) -> DataFrame:
    """Deal rows to n_blocks blocks: a block meets itself (low = high) and every other one."""
    blocks = rows.withColumn("block", F.pmod(F.xxhash64(node), F.col("n_blocks")).cast("int"))
    paired = blocks.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    return paired.withColumns({"low": F.least("block", "_other"), "high": F.greatest("block", "_other")})


def _family_links(docs: DataFrame, pairs: DataFrame, roots: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b), by full sets, that connect what is similar among the sets which ``pairs`` hold together."""

    def link(table: pa.Table) -> pa.Table:
        rows = {k: r for k, *r in zip(*(table.column(c).to_pylist() for c in ("set_key", "root", "block", "shingles")), strict=True)}
        keys = sorted(rows)
        root, block = (np.array([rows[k][i] for k in keys], np.int64) for i in (0, 1))
        full = [np.frombuffer(rows[k][2], np.uint64) for k in keys]
        size, sketch = np.array([len(s) for s in full], np.int64), np.stack([parity_sketch(s) for s in full])
        links = [(keys[i], keys[j]) for i, j in connecting(size, sketch, block, root, root.copy(), lambda i, j: similar(full[i], full[j]))]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    families = connected_components(pairs).select(F.col("node").alias("set_key"), F.col("root").alias("family"))
    members = families.join(sets.drop("sketch"), "set_key").join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
    members = staged(members.withColumn("root", F.coalesce("root", "set_key")), "family-members")
    n_blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    sizes = members.groupBy("family").agg(n_blocks.alias("n_blocks"))
    wanted = members.join(sizes, "family").select("set_key", "doc_id", "text_key", "root", "family", "n_blocks")
    paired = _block_pairs(staged(_full_sets(docs, wanted), "family-sets"), "set_key")
    return staged(paired.groupBy("family", "low", "high").applyInArrow(link, "a long, b long"), "family-links")


def linked_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest id that links reach.

    Texts with fewer than five words are one shingle; those without words, null texts too,
    link with nothing. Repeated rows are linked like copies. Documents without id link like
    others but name no component: component_id is null where no linked document has an id.
    """
    rows = staged(_sketched(docs), "parity-sketches")
    first = F.struct(F.col("doc_id").isNull(), "doc_id")
    sets = rows.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.min_by("text_key", first).alias("text_key"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")
    )
    sets = staged(sets, "distinct-sets")
    named = sets.select("set_key", F.col("doc_id").alias("_first"))
    copies = staged(rows.select("set_key", "doc_id").join(named, "set_key").where("doc_id <> _first").select("set_key", "doc_id").distinct(), "copies")
    single = without(rows.select("set_key", "doc_id", "keys"), ["set_key", "doc_id"], copies)
    met = staged(_meetings(single.select(F.explode("keys").alias("key"), F.col("set_key").alias("node"))), "meetings")

    links = _verified(docs, _near(met.select(F.col("node").alias("a"), F.col("hub").alias("b")), sets), sets)
    roots = connected_components(links)
    links = links.union(_family_links(docs, _still_apart(met, roots, sets), roots, sets))
    grouped = sets.select("set_key", "doc_id").join(connected_components(links), F.col("set_key") == F.col("node"), "left")
    grouped = staged(grouped.select("set_key", "doc_id", F.coalesce("root", "set_key").alias("root")), "linked-sets")
    least = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    joined = rows.select("doc_id", "n_shingles", "set_key").join(grouped.select("set_key", "root").join(least, "root"), "set_key", "left")
    return joined.select("doc_id", "n_shingles", F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def document_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The linked group of every document."""
    return linked_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
