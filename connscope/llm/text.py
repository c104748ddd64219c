"""Shared helpers: staged tables, and words of whole Arrow text columns in numpy form."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from connscope.session import new_work_path

WHITE_SPACE = r"\x20\x09-\x0D"
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SLICE_BYTES = 2_000_000
ROWS_OUT = 5_000


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write df below the shared work folder and read it back.

    The table survives lost executors, is computed once however often it is read, and
    gives Spark its size, on which it decides whether a join may broadcast it.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows of about SLICE_BYTES of text, to bound memory."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of a partition one by one."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def batches_of(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows gathered into batches of ROWS_OUT."""
    while some := list(islice(rows, ROWS_OUT)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some, strict=True), schema.types, strict=True)], schema.names)


def map_bytes(texts: pa.StringArray, table: bytes) -> pa.StringArray:
    """Replace ASCII bytes by a 256-byte table; null becomes empty text."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    raw = b"" if data is None else bytes(data[int(ends[0]) : int(ends[-1])])
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer((ends - ends[0]).tobytes()), pa.py_buffer(raw.translate(table)))


class Words(NamedTuple):
    """Words of several texts in a row: distinct[codes[i]] is word i, text t has bounds[t]:bounds[t + 1]."""

    distinct: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray


def words(texts: pa.StringArray) -> Words:
    """Split each text at ASCII white space (null and empty texts have no words)."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat, bounds = parts.flatten(), parts.offsets.to_numpy().astype(np.int64)
    full = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate(([0], np.cumsum(full.to_numpy(zero_copy_only=False))))
    coded = flat.filter(full).dictionary_encode()
    return Words(coded.dictionary, coded.indices.to_numpy(), before[bounds - bounds[0]])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(distinct: pa.StringArray) -> np.ndarray:
    """A stable 64-bit hash of each distinct word."""
    import pandas as pd

    return pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False) if len(distinct) else np.empty(0, np.uint64)


class Spans:
    """Stretches [start, end) of a text, asked in logarithmic time whether they touch or hold another."""

    def __init__(self, spans: list[tuple[int, int]]):
        spans = sorted(spans)
        self.starts = [a for a, _ in spans]
        self.reach = [0, *accumulate((b for _, b in spans), max)]  # furthest end among the first i

    def touch(self, start: int, end: int) -> bool:
        """Whether one of them overlaps [start, end)."""
        return self.reach[bisect_right(self.starts, end - 1)] > start

    def hold(self, start: int, end: int) -> bool:
        """Whether [start, end) lies inside one of them."""
        return self.reach[bisect_right(self.starts, start)] >= end
