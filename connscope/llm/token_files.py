"""Token ids in Arrow IPC files whose rows are sequences of one fixed length.

Documents are ordered by id, encoded, each closed with an end id, and their ids packed
back to back into rows of ``length`` ids. A file has three columns:

* ``tokens``: fixed-size list, zero-padded in the last row only, of uint16 if the
  vocabulary has no more ids than that, else of uint32;
* ``mask``: fixed-size list of uint8, 1 where ``tokens`` holds an id;
* ``documents``: the documents that begin in the row, with their number of ids.

Fixed-size lists have no offsets, so row i of a memory-mapped file is a slice of the
mapped pages: ``SequenceFile`` returns it without copying anything.

Files are written by the tasks themselves to a folder that all executors share. A task
that is run again writes a file of another name; only files in the manifest, which is
stored once all of them are complete, belong to the output.
"""

from __future__ import annotations

import os
import uuid
import zlib
from array import array
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from connscope.llm.text import staged, text_slices, words
from connscope.session import new_work_path

END_ID = 2
LENGTH = 2048
ROWS_PER_BATCH = 256
CACHED_WORDS = 100_000
DOCUMENT = pa.struct([("doc_id", pa.int64()), ("n_tokens", pa.int64())])


class WordEncoder:
    """Encodes texts word by word with a tokenizer that never joins ids across white space.

    Words repeat, so their ids are kept, as the bytes of 32-bit numbers. Once CACHED_WORDS
    are kept, those that weren't met since the last time are forgotten. A new word of
    Latin letters only goes straight to the tokenizer's model; any other takes the whole
    way through its normalizer.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.as_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def letters(self, word: str) -> bytes:
        spelled = word if word.isascii() else self.as_letters.pre_tokenize_str(word)[0][0]
        return array("I", [t.id for t in self.tokenizer.model.tokenize(spelled)]).tobytes()

    def keep(self, word: str, ids: bytes) -> bytes:
        if len(self.known) >= CACHED_WORDS:
            self.known, self.older = {}, self.known
        self.known[word] = ids
        return ids

    def ids(self, word: str) -> bytes:
        found = self.known.get(word)
        if found is not None:
            return found
        found = self.older.get(word)
        if found is not None:
            return self.keep(word, found)
        stem = word.rstrip(".,")
        if not (stem.isalpha() and max(stem) < "Ā"):
            return self.keep(word, array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes())
        if len(stem) < len(word):
            return self.ids(stem) + self.ids(word[len(stem) :])
        low = stem.lower()
        return self.keep(word, self.letters(low) if low == word else self.ids(low))

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each text closed with END_ID, and the number of ids per text."""
        split = words(texts)
        each = [self.ids(w) for w in split.distinct.to_pylist()]
        sizes = np.fromiter(map(len, each), np.int64, len(each)) // 4
        pool = np.frombuffer(b"".join(each), np.uint32)
        starts = np.cumsum(sizes) - sizes
        n = sizes[split.codes]
        ends = np.concatenate(([0], np.cumsum(n)))
        where = np.repeat(starts[split.codes] - ends[:-1], n) + np.arange(ends[-1])
        last = ends[split.bounds[1:]]
        return np.insert(pool[where], last, np.uint32(END_ID)), np.diff(last, prepend=0) + 1


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> WordEncoder:
    """The encoder that all tasks of a Python worker use in turn."""
    return WordEncoder(path)


def _schema(length: int, id_type: pa.DataType) -> pa.Schema:
    return pa.schema(
        [("tokens", pa.list_(id_type, length)), ("mask", pa.list_(pa.uint8(), length)), ("documents", pa.list_(DOCUMENT))],
        metadata={"sequence_length": str(length)},
    )


class SequenceWriter:
    """Packs documents into rows of equal length and writes them batch by batch."""

    def __init__(self, sink: pa.NativeFile, length: int = LENGTH, n_ids: int = 1 << 32):
        self.dtype = np.uint16 if n_ids <= 1 << 16 else np.uint32
        self.length, self.schema = length, _schema(length, pa.from_numpy_dtype(self.dtype))
        self.file = pa.ipc.new_file(sink, self.schema)
        self.held: list[np.ndarray] = []
        self.begun: list[tuple[int, int | None, int]] = []
        self.n_held = self.n_tokens = self.n_docs = 0

    def add(self, doc_ids: list[int | None], ids: np.ndarray, sizes: np.ndarray) -> None:
        starts = self.n_held + np.cumsum(sizes) - sizes
        self.begun += zip(starts.tolist(), doc_ids, sizes.tolist(), strict=True)
        self.held.append(ids)
        self.n_held += len(ids)
        self.n_tokens += len(ids)
        self.n_docs += len(doc_ids)
        if self.n_held >= self.length * ROWS_PER_BATCH:
            self._write(self.n_held // self.length)

    def _write(self, rows: int) -> None:
        ids, size = np.concatenate(self.held), self.length
        for first in range(0, rows, ROWS_PER_BATCH):
            n = min(ROWS_PER_BATCH, rows - first)
            part = ids[first * size : (first + n) * size]
            tokens = np.zeros(n * size, self.dtype)
            tokens[: len(part)] = part
            mask = (np.arange(n * size) < len(part)).astype(np.uint8)
            ended = next((i for i, d in enumerate(self.begun) if d[0] >= (first + n) * size), len(self.begun))
            now, self.begun = self.begun[:ended], self.begun[ended:]
            row = np.array([d[0] // size - first for d in now], np.int64)
            documents = pa.array([{"doc_id": d, "n_tokens": k} for _, d, k in now], DOCUMENT)
            offsets = pa.array(np.searchsorted(row, np.arange(n + 1)).astype(np.int32))
            columns = [
                pa.FixedSizeListArray.from_arrays(pa.array(tokens), size),
                pa.FixedSizeListArray.from_arrays(pa.array(mask), size),
                pa.ListArray.from_arrays(offsets, documents),
            ]
            self.file.write_batch(pa.record_batch(columns, schema=self.schema))
        rest = ids[rows * size :]
        self.begun = [(at - rows * size, d, k) for at, d, k in self.begun]
        self.held, self.n_held = [rest], len(rest)

    def close(self) -> None:
        if self.n_held:
            self._write(-(-self.n_held // self.length))
        self.file.close()


class SequenceFile:
    """Random access to the rows of one file; local files are memory-mapped."""

    def __init__(self, path: str):
        store, name = pafs.FileSystem.from_uri(path)
        source = pa.memory_map(name) if isinstance(store, pafs.LocalFileSystem) else store.open_input_file(name)
        self.reader = pa.ipc.open_file(source)
        self.length = int(self.reader.schema.metadata[b"sequence_length"])

    def __getitem__(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of a row, as views of the file's pages."""
        batch, at = self.reader.get_batch(row // ROWS_PER_BATCH), row % ROWS_PER_BATCH
        cut = slice(at * self.length, (at + 1) * self.length)
        return tuple(batch.column(c).values.to_numpy()[cut] for c in (0, 1))

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """Every document's id and token ids, in file order; one document at a time in memory."""
        waiting: deque[tuple[int | None, int]] = deque()
        rest = np.empty(0, np.uint16)
        for i in range(self.reader.num_record_batches):
            batch = self.reader.get_batch(i)
            held = batch.column(0).values.to_numpy()[: int(batch.column(1).values.to_numpy().sum())]
            rest, at = np.concatenate((rest, held)), 0
            waiting += [(d["doc_id"], d["n_tokens"]) for d in batch.column(2).values.to_pylist()]
            while waiting and at + waiting[0][1] <= len(rest):
                doc_id, n = waiting.popleft()
                yield doc_id, rest[at : at + n]
                at += n
            rest = rest[at:]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, length: int = LENGTH) -> DataFrame:
    """Encode every whole text, write the files to folder and return their manifest.

    Null texts count as empty and give one end id; documents without id come first;
    repeated rows are written as often as they occur. An empty table gives no file.
    The manifest has a row per file: its path, place in the order, documents and tokens.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        writer = None
        for batch in batches:
            for part in text_slices(batch):
                if writer is None:
                    encoder, at = worker_encoder(tokenizer), TaskContext.get().partitionId()
                    path = f"{folder}/part-{at:06d}-{uuid.uuid4().hex}.arrow"
                    store, name = pafs.FileSystem.from_uri(path)
                    store.create_dir(os.path.dirname(name), recursive=True)
                    sink = store.open_output_stream(name)
                    writer = SequenceWriter(sink, length, encoder.tokenizer.get_vocab_size())
                writer.add(part.column("doc_id").to_pylist(), *encoder.encode(part.column("text")))
        if writer is not None:
            writer.close()
            sink.close()
            row = {"path": [path], "place": [at], "n_docs": [writer.n_docs], "n_tokens": [writer.n_tokens]}
            yield pa.RecordBatch.from_pydict(row)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return staged(ordered.mapInArrow(write, "path string, place long, n_docs long, n_tokens long"), "token-manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Per document, from the files: id, ids of all documents before it, number and CRC-32 of its ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start, out = row["start"], []
                for doc_id, ids in SequenceFile(row["path"]).documents():
                    out.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], names)

    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    spread = files.select("path", "start").repartition("path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenizer_path() -> str:
    """The default vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return read_token_files(write_token_files(docs, tokenizer_path(), new_work_path(spark, "tokens")))
