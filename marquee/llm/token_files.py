"""Token ids of whole corpora in compact files with random access.

Ids are cut into blocks of ``BLOCK`` and each block's 32-bit integers are
transposed into four byte planes: all lowest bytes, then all second ones, and so
on. Bytes of one plane are alike, the upper planes are mostly zeros, so each
compresses well with zstandard by itself. An index at the end tells where each
block's planes lie, so any stretch of ids is read without the rest.

A file holds, one after another: the blocks' planes; the table of documents (id,
whether the id is null, number of ids); the index; the sizes of the last two; and
``MAGIC``.
"""

from __future__ import annotations

import os
import struct
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm.shared import saved, whole_text
from marquee.llm.word_memory import WordMemory
from marquee.session import local_path, new_work_dir, ship_package

MAGIC = b"IDPLANES"
#: Ids in one block.
BLOCK = 1 << 16
#: Ids after which a file is closed; a document is never split between files.
FILE_IDS = 1 << 25
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("null", "u1"), ("n", "<i8")])
_CHUNK = np.dtype([("offset", "<i8"), ("n", "<i4"), ("sizes", "<i4", 4)])


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The four byte planes of some ids, lowest bytes first, each compressed."""
    press = zstandard.ZstdCompressor(level=3).compress
    return [press(plane.tobytes()) for plane in ids.astype("<u4").view(np.uint8).reshape(-1, 4).T]


def from_planes(planes: list[bytes], count: int) -> np.ndarray:
    """The ids whose planes these are."""
    unpack = zstandard.ZstdDecompressor().decompress
    return np.stack([np.frombuffer(unpack(plane), np.uint8) for plane in planes], 1).reshape(4 * count).view("<u4")


class IdWriter:
    """Writes documents' ids to an open file, block by block."""

    def __init__(self, file: BinaryIO) -> None:
        self.file, self.at, self.total = file, 0, 0
        self.waiting: list[np.ndarray] = []
        self.held = 0
        self.documents: list[tuple[int, int, int]] = []
        self.chunks: list[tuple[int, int, list[int]]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents.append((doc_id or 0, doc_id is None, len(ids)))
        self.waiting.append(ids)
        self.held += len(ids)
        self.total += len(ids)
        if self.held >= BLOCK:
            joined = np.concatenate(self.waiting)
            whole = len(joined) - len(joined) % BLOCK
            for i in range(0, whole, BLOCK):
                self._block(joined[i:i + BLOCK])
            self.waiting, self.held = [joined[whole:].copy()], len(joined) - whole

    def _write(self, raw: bytes) -> int:
        self.file.write(raw)
        self.at += len(raw)
        return len(raw)

    def _block(self, ids: np.ndarray) -> None:
        offset = self.at
        self.chunks.append((offset, len(ids), [self._write(plane) for plane in to_planes(ids)]))

    def close(self) -> None:
        if self.held:
            self._block(np.concatenate(self.waiting))
        press = zstandard.ZstdCompressor().compress
        sizes = [self._write(press(np.array(rows, kind).tobytes())) for rows, kind in (
            (self.documents, _DOCUMENT), ([(a, b, tuple(c)) for a, b, c in self.chunks], _CHUNK))]
        self._write(struct.pack("<qq", *sizes) + MAGIC)
        self.file.close()


class IdFile:
    """Reads documents and any stretch of ids from a file that ``IdWriter`` wrote."""

    def __init__(self, file: BinaryIO) -> None:
        self.file = file
        tail = struct.calcsize("<qq") + len(MAGIC)
        end = file.seek(0, os.SEEK_END) - tail
        sizes = self._read(end, tail)
        if sizes[-len(MAGIC):] != MAGIC:
            raise ValueError("not a whole file of token ids")
        documents, index = struct.unpack("<qq", sizes[:-len(MAGIC)])
        unpack = zstandard.ZstdDecompressor().decompress
        self.documents = np.frombuffer(unpack(self._read(end - index - documents, documents)), _DOCUMENT)
        self.chunks = np.frombuffer(unpack(self._read(end - index, index)), _CHUNK)
        self.last: tuple[int, np.ndarray] = -1, np.zeros(0, "<u4")

    def _read(self, offset: int, size: int) -> bytes:
        self.file.seek(offset)
        return self.file.read(size)

    def block(self, number: int) -> np.ndarray:
        if self.last[0] != number:
            offset, count, sizes = self.chunks[number]
            raw, ends = self._read(int(offset), int(sizes.sum())), np.cumsum([0, *sizes]).tolist()
            self.last = number, from_planes([raw[a:b] for a, b in zip(ends, ends[1:], strict=False)], int(count))
        return self.last[1]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids from ``start`` up to ``stop``, counted from the file's beginning."""
        parts = [self.block(i)[max(start - i * BLOCK, 0):stop - i * BLOCK] for i in range(start // BLOCK, -(-stop // BLOCK))]
        return np.concatenate([np.zeros(0, "<u4"), *parts])


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path, and the path within it."""
    local = local_path(path)
    return (fs.LocalFileSystem(), local) if local else fs.FileSystem.from_uri(path)


def id_type(tokenizer: str, end_id: int | None) -> np.dtype:
    """The narrowest type for all ids of a vocabulary."""
    largest = max([end_id or 0, *Tokenizer.from_file(tokenizer).get_vocab(with_added_tokens=True).values()])
    return np.dtype("<u2" if largest < 1 << 16 else "<u4")


@lru_cache(maxsize=1)
def library_memory(spec: str) -> WordMemory:
    """Ids of whole texts by the tokenizer that a JSON text describes.

    A worker keeps the words it has met for its later tasks, within the bounds of :class:`WordMemory`.
    """
    library = Tokenizer.from_str(spec)
    library.no_truncation()
    library.no_padding()
    marks = [token.content for token in library.get_added_tokens_decoder().values()]
    return WordMemory(lambda words: [array("i", word.ids).tobytes() for word in library.encode_batch_fast(
        words, add_special_tokens=False)], marks)


def library_ids(docs: DataFrame, tokenizer: str, kind: np.dtype, end_id: int | None, doc_id: str, text: str) -> DataFrame:
    """``doc_id, text_key, n, ids``: ids of each text as the ``tokenizers`` library gives them, as an array of ``kind`` in bytes."""
    with open(tokenizer, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        memory = library_memory(spec.value)
        end = np.array([] if end_id is None else [end_id], np.int32)
        for batch in batches:
            coded = [part for ids in memory(batch.column("text").to_pylist()) for part in (ids, end)]
            ends = np.cumsum([0, *map(len, coded)])[::2]
            raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(kind.itemsize * ends), pa.py_buffer(
                np.concatenate([end[:0], *coded]).astype(kind))])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(np.diff(ends)), raw.cast(pa.binary())], ["doc_id", "text_key", "n", "ids"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), whole_text(text).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, text_key long, n long, ids binary")


def write_token_files(docs: DataFrame, tokenizer: str, folder: str | None = None, end_id: int | None = None,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and write the ids to files in ascending order of ``doc_id``. Returns the list of files.

    ``tokenizer`` is a ``tokenizers`` JSON file that the driver can read,
    ``folder`` a shared folder, by default a new one among the job's outputs;
    ``end_id`` is appended to each document. The list has ``path, start, n_ids,
    n_documents``, where ``start`` counts the ids in all files before. Only
    listed files count: those of failed or repeated tasks have names of their own.

    A null or empty text has no ids but its end. Null ids come first, and rows
    that repeat an id follow each other. An empty table gives no files.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = folder or new_work_dir(spark, "token_files/files")
    # Saved, since ordering reads its input twice.
    kind = id_type(tokenizer, end_id)
    coded = saved(library_ids(docs, tokenizer, kind, end_id, doc_id, text), "token_files")
    parts = int((coded.agg(F.sum("n")).first()[0] or 0) // FILE_IDS) + 1

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        store.create_dir(base, recursive=True)
        part, writer, name, count = TaskContext.get().partitionId(), None, "", 0

        def finished() -> pa.RecordBatch:
            writer.close()
            return pa.RecordBatch.from_pylist([{"part": part, "number": count, "path": f"{folder}/{name}", "n_ids": writer.total,
                                                "n_documents": len(writer.documents)}])

        for batch in batches:
            for own_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
                if writer is None:
                    name = f"{part:06}-{count:04}-{uuid.uuid4().hex}.ids"
                    writer = IdWriter(store.open_output_stream(f"{base}/{name}"))
                writer.add(own_id, np.frombuffer(ids.as_buffer(), kind))
                if writer.total >= FILE_IDS:
                    yield finished()
                    writer, count = None, count + 1
        if writer is not None:
            yield finished()

    ordered = coded.repartitionByRange(parts, "doc_id", "text_key").sortWithinPartitions("doc_id", "text_key").select("doc_id", "ids")
    files = saved(ordered.mapInArrow(write, "part long, number long, path string, n_ids long, n_documents long"), "token_files")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"), "n_ids", "n_documents")


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids``: every document in the listed files, ``ids`` as little-endian 32-bit integers.

    ``files`` is a list as from :func:`write_token_files`. Each file is read by
    a task of its own.
    """
    ship_package(files.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, at in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                store, inner = _store(path)
                with store.open_input_file(inner) as file:
                    source = IdFile(file)
                    ends = np.cumsum([0, *source.documents["n"]])
                    first = 0
                    while first < len(source.documents):
                        last = max(int(np.searchsorted(ends, ends[first] + 16 * BLOCK, "right")) - 1, first + 1)
                        own = source.documents[first:last]
                        raw = source.ids(int(ends[first]), int(ends[last]))
                        ids = [raw[a:b].tobytes() for a, b in zip(ends[first:last] - ends[first], ends[first + 1:last + 1] - ends[first], strict=True)]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(own["doc_id"], mask=own["null"].astype(bool)), pa.array(at + ends[first:last]), pa.array(own["n"]),
                             pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])
                        first = last

    listed = files.select("path", "start")
    return listed.repartition(max(files.count(), 1)).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
