"""Credentials in texts: plain patterns, and parts that only count when they stand together.

Some strings are secrets on their own (assignments to a secret's name, access key ids,
long hexadecimal runs). Others, such as a user name or a random-looking word, are weak: they
are reported only if a complementary part (an identifier or endpoint for a secret, a
secret for an identifier) lies in the same paragraph, at most REACH characters away. The
parts of all texts meet in an interval join on paragraph and stretch of REACH characters.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connscope.llm.text import LOWER, Spans, map_bytes, staged, text_slices

REACH = 300

#: Secrets on their own: kind, pattern, least length of the pattern's last group.
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: Weak parts by role. A random word counts as a secret if its letters vary enough.
IDENTIFIER = re.compile(r"""(?ai)\b(?:user(?:name)?|login|client_?id|account(?:_?id)?)["']?\x20*[:=]\x20*["']?([\w.@-]{3,})""")
ENDPOINT = re.compile(r"""(?ai)\b(?:https?|ftp|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis)://[^\s"'<>]+|\b(?:host|server|endpoint)["']?\x20*[:=]\x20*["']?[\w.:/-]{4,}""")
RANDOM = re.compile(r"(?a)[A-Za-z0-9+/_-]{16,}")
COMPLEMENTS = ("user", "login", "client", "account", "host", "server", "endpoint", "://", "akia")
RUN = bytes(120 if chr(b) in "0123456789abcdef" else 32 if b < 128 else b for b in range(256))

SPAN = "struct<start:bigint,rank:int,end:bigint,kind:string>"
PART = "struct<role:string,kind:string,weak:boolean,start:bigint,end:bigint,scope:bigint>"


def base_spans(text: str, low: str, runs: str) -> list[tuple[int, int, int, str]]:
    """Secrets on their own: (start, rank of the kind, end, kind). low: text in small letters; runs: x for hexadecimal digits."""
    found = []
    if any(n in low for n in NAMES):
        found += [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    if "x" * 24 in runs:
        found += [(m.start(), 2, m.end(), "hex") for m in HEX.finditer(text) if len(m[0]) >= 24]
    return sorted(found)


def looks_random(word: str) -> bool:
    """Small and capital letters and digits mixed, with over 3.3 bits a character."""
    if not (re.search("[a-z]", word) and re.search("[A-Z]", word) and re.search("[0-9]", word)):
        return False
    return sum(-n / len(word) * math.log2(n / len(word)) for n in Counter(word).values()) > 3.3


def parts(text: str, low: str, base: list[tuple[int, int, int, str]]) -> list[dict]:
    """Identifiers, secrets and endpoints of a text that has at least two of these roles."""
    if not any(c in low for c in COMPLEMENTS):
        return []
    found = [("identifier" if kind == "access" else "secret", kind, False, a, b) for a, _, b, kind in base]
    plain = Spans([(a, b) for a, _, b, _ in base])
    found += [("identifier", "linked_id", True, *m.span(1)) for m in IDENTIFIER.finditer(text) if not plain.touch(*m.span(1))]
    found += [("endpoint", "endpoint", False, *m.span()) for m in ENDPOINT.finditer(text)]
    if not found:
        return []
    taken = Spans([(a, b) for _, _, _, a, b in found])
    found += [
        ("secret", "linked_secret", True, *m.span())
        for m in RANDOM.finditer(text)
        if looks_random(m[0]) and not taken.touch(*m.span())
    ]
    if len({role for role, *_ in found}) < 2 or not any(weak for _, _, weak, *_ in found):
        return []
    breaks = [m.start() for m in re.finditer(r"\n\s*\n", text)]
    names = ("role", "kind", "weak", "start", "end", "scope")
    return [dict(zip(names, (*p, bisect_left(breaks, p[3])), strict=True)) for p in found]


def link_parts(found: DataFrame) -> DataFrame:
    """Weak parts with a complementary part near by: row and the spans to report.

    found has a row key and its parts. Both sides carry the stretches of REACH characters
    that a partner may begin in, so the join needs equal keys only.
    """
    each = found.select("row", F.explode("parts").alias("p")).select("row", "p.*").withColumn("stretch", F.col("start").cast("long") / F.lit(REACH))
    each = each.withColumn("stretch", F.floor("stretch"))
    weak = each.where("weak").withColumn("stretch", F.explode(F.array(*[F.col("stretch") + i for i in (-1, 0, 1)])))
    other = each.select("row", "scope", "stretch", F.col("role").alias("_role"), F.col("start").alias("_start"))
    near = weak.join(other, ["row", "scope", "stretch"]).where(
        (F.abs(F.col("start") - F.col("_start")) <= REACH)
        & (F.col("role") != F.col("_role"))
        & ((F.col("role") == "secret") | (F.col("_role") == "secret"))
    )
    rank = F.when(F.col("kind") == "linked_secret", 4).otherwise(3)
    return near.groupBy("row").agg(F.collect_set(F.struct("start", rank.alias("rank"), "end", "kind")).cast(f"array<{SPAN}>").alias("linked"))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, base (secrets on their own) and spans (with the linked parts).

    Spans are structs in order of start, then kind; offsets count code points, the end is
    exclusive. Null and empty texts have none; repeated rows each get a row.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                texts = part.column("text")
                base, weak = [], []
                for text, low, runs in zip(texts.to_pylist(), map_bytes(texts, LOWER).to_pylist(), map_bytes(texts, RUN).to_pylist(), strict=True):
                    spans = base_spans(text or "", low, runs)
                    base.append([dict(zip(("start", "rank", "end", "kind"), s, strict=True)) for s in spans])
                    weak.append(parts(text or "", low, spans))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(base, span), pa.array(weak, pair)], ["doc_id", "base", "parts"])

    span = pa.list_(pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("end", pa.int64()), ("kind", pa.string())]))
    pair = pa.list_(pa.struct([("role", pa.string()), ("kind", pa.string()), ("weak", pa.bool_()), ("start", pa.int64()), ("end", pa.int64()), ("scope", pa.int64())]))
    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, f"doc_id long, base array<{SPAN}>, parts array<{PART}>")
    found = staged(found.withColumn("row", F.monotonically_increasing_id()), "secret-spans")
    linked = link_parts(found.where(F.size("parts") > 0))
    joined = found.drop("parts").join(linked, "row", "left")
    both = F.sort_array(F.concat("base", F.coalesce("linked", F.array().cast(f"array<{SPAN}>"))))
    return joined.select("doc_id", "base", both.alias("spans"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the plain ones and all spans."""
    found = scan_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [number(kind) for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
