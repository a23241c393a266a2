"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

A text is split into words, numbers and signs, and each distinct
piece is merged once per worker. Merging keeps a segment tree over the ranks
of adjacent pairs: its root is the leftmost pair of lowest rank, and a merge
changes three leaves and their ancestors, until no pair can merge. Short
pieces are merged in lock step, one tree per row of a matrix.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from marquee.llm.shared import frees_memory
from marquee.llm.word_memory import WordMemory
from marquee.session import ship_package

NO_PAIR = np.int64(1) << 62
#: Pieces of up to this many bytes are merged in lock step, longer ones each by itself.
SHORT = 64
#: Words merged at once; their trees should fit into a core's cache.
LOCKED = 4096
#: Texts of a batch that are turned into ids, and handed on, at once.
PART_ROWS = 128
#: Memory for the ids of words in each task, in bytes.
WORD_BYTES = 16 << 20
#: English endings; letters, numbers or other signs with a blank before them; white space but for the blank that a word takes.
PIECE = regex.compile(r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _byte_signs() -> dict[str, int]:
    """The printable sign that vocabulary files write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass
class Vocabulary:
    """A byte-level BPE vocabulary: symbols of single bytes, ranked merges, bytes per id."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    spelled: list[bytes]
    special: dict[str, int]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a ``tokenizers`` JSON file of a byte-level BPE model."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        signs, vocab = _byte_signs(), spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        spelled = [b""] * (1 + max([*vocab.values(), *special.values()]))
        for token, number in vocab.items():
            spelled[number] = bytes(signs[c] for c in token)
        for token, number in special.items():
            spelled[number] = token.encode()
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        return cls(np.array([vocab[s] for s, _ in sorted(signs.items(), key=lambda x: x[1])], np.int64),
                   pairs[order], order.astype(np.int64), np.array([vocab[a + b] for a, b in merges], np.int64),
                   spelled, special)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids, ``NO_PAIR`` where there is none."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], NO_PAIR)


def merge_short(vocabulary: Vocabulary, words: list[bytes], width: int) -> list[bytes]:
    """Ids (32-bit, as bytes) of many words of at most ``width`` bytes (a power of two), in lock step."""
    count, sizes = len(words), np.fromiter(map(len, words), np.int64, len(words))
    raw = np.frombuffer(b"".join([w.ljust(width, b"\0") for w in words]), np.uint8)
    ids = vocabulary.byte_ids[raw]
    place, none = np.tile(np.arange(width), count), np.int32(1 << 30)
    after = np.where(place + 1 < np.repeat(sizes, width), place + 1, width)
    before = place - 1
    trees = np.full((count, 2 * width), none)
    rank = np.append(vocabulary.pair_ranks(ids[:-1], ids[1:]), NO_PAIR)
    trees[:, width:] = np.where((rank < NO_PAIR) & (after < width), rank * width + place, none).reshape(count, width)
    level = width
    while level > 1:
        trees[:, level // 2:level] = np.minimum(trees[:, level:2 * level:2], trees[:, level + 1:2 * level:2])
        level //= 2
    tree = trees.reshape(-1)

    def update(rows: np.ndarray, at: np.ndarray, value: np.ndarray) -> None:
        top, node = rows * 2 * width, at + width
        tree[top + node] = value
        for _ in range(width.bit_length() - 1):
            value = np.minimum(value, tree[top + (node ^ 1)])
            node >>= 1
            tree[top + node] = value

    def rerank(rows: np.ndarray, at: np.ndarray) -> None:
        own, follows = rows * width, after[rows * width + at]
        there = follows < width
        rank = vocabulary.pair_ranks(ids[own + at], ids[own + np.where(there, follows, 0)])
        update(rows, at, np.where(there & (rank < NO_PAIR), rank * width + at, none).astype(np.int32))

    rows = np.flatnonzero(trees[:, 1] < none)
    while len(rows):
        rank, at = np.divmod(trees[rows, 1].astype(np.int64), width)
        own = rows * width
        gone = after[own + at]
        ids[own + at] = vocabulary.merged[rank]
        follows = after[own + gone]
        after[own + at] = follows
        more = follows < width
        before[own[more] + follows[more]] = at[more]
        ids[own + gone] = -1
        update(rows, gone, np.full(len(rows), none))
        rerank(rows, at)
        back = before[own + at]
        inner = back >= 0
        rerank(rows[inner], back[inner])
        rows = rows[trees[rows, 1] < none]
    kept = (ids >= 0) & (place < np.repeat(sizes, width))
    flat, ends = ids[kept].astype(np.int32).tobytes(), (4 * np.cumsum(kept.reshape(count, width).sum(1))).tolist()
    return [flat[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def merge_long(vocabulary: Vocabulary, word: bytes) -> bytes:
    """Ids (32-bit, as bytes) of one long word, with a segment tree of its own."""
    first = vocabulary.byte_ids[np.frombuffer(word, np.uint8)]
    size, width = len(first), 1 << (len(word) - 1).bit_length()
    leaves = np.full(width, NO_PAIR)
    rank = vocabulary.pair_ranks(first[:-1], first[1:])
    leaves[:size - 1] = np.where(rank < NO_PAIR, rank * width + np.arange(size - 1), NO_PAIR)
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
    tree, ids, none = [0, *chain.from_iterable(x.tolist() for x in reversed(levels))], first.tolist(), int(NO_PAIR)
    after, before = [*range(1, size + 1)], [*range(-1, size - 1)]
    known: dict[tuple[int, int], int] = {}

    def update(at: int) -> None:
        value = none
        if ids[at] >= 0 and after[at] < size:
            pair = ids[at], ids[after[at]]
            if pair not in known:
                known[pair] = int(vocabulary.pair_ranks(np.array(pair[:1]), np.array(pair[1:]))[0])
            value = known[pair] * width + at if known[pair] < none else none
        node = at + width
        tree[node] = value
        while node > 1:
            value = min(value, tree[node ^ 1])
            node >>= 1
            tree[node] = value

    merged = vocabulary.merged.tolist()
    while tree[1] < none:
        rank, at = divmod(tree[1], width)
        gone = after[at]
        ids[at], ids[gone], after[at] = merged[rank], -1, after[gone]
        if after[at] < size:
            before[after[at]] = at
        update(gone)
        update(at)
        if before[at] >= 0:
            update(before[at])
    return np.array([x for x in ids if x >= 0], np.int32).tobytes()


class Encoder:
    """Turns texts into ids and back."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.encode = WordMemory(self.merge, vocabulary.special, WORD_BYTES)

    def merge(self, words: list[str]) -> list[bytes]:
        """Ids of each word, piece by piece."""
        special = self.vocabulary.special
        split = [[word] if word in special else PIECE.findall(word) for word in words]
        widths: dict[int, dict[str, bytes]] = {}
        for piece in dict.fromkeys(chain.from_iterable(split)):
            raw = piece.encode()
            widths.setdefault((len(raw) - 1).bit_length() or 1, {})[piece] = raw
        ids: dict[str, bytes] = {}
        for bits, group in widths.items():
            names, raws, short = list(group), list(group.values()), 1 << bits <= SHORT
            for i in range(0, len(group), LOCKED):
                part = raws[i:i + LOCKED]
                merged = merge_short(self.vocabulary, part, 1 << bits) if short else [merge_long(self.vocabulary, raw) for raw in part]
                ids.update(zip(names[i:i + LOCKED], merged, strict=True))
        ids.update((mark, np.int32(number).tobytes()) for mark, number in special.items())
        return [b"".join(map(ids.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids spell, broken UTF-8 replaced."""
        return b"".join(map(self.vocabulary.spelled.__getitem__, ids.tolist())).decode("utf-8", "replace")


class Coder(NamedTuple):
    """Column functions of one vocabulary."""

    encode: Callable[[Column | str], Column]
    decode: Callable[[Column | str], Column]
    encode_and_decode: Callable[[Column | str], Column]


def coder(spark: SparkSession, path: str) -> Coder:
    """Column functions ``encode(text) -> array<int>``, ``decode(ids) -> text``, and both at once.

    ``encode_and_decode(text) -> struct<ids, decoded>`` spares a second pass
    over the ids through other workers.
    ``path`` is a ``tokenizers`` JSON file of a byte-level BPE model that the
    driver can read; workers get its tables as a broadcast of that fixed size.
    A null or empty text has no ids, and null or no ids decode to the empty
    text. Text that spells a special token becomes that token. Ids decode to
    UTF-8 with broken sequences replaced. Letters that entered Unicode after
    the installed pattern library's tables count as other signs.
    """
    ship_package(spark)
    shared: Broadcast = spark.sparkContext.broadcast(Vocabulary.read(path))

    def parts_of(texts: pa.Array) -> Iterator[list[str]]:
        """A batch in parts of ``PART_ROWS``, so that few texts and ids are held in a second form; one empty part if it has none."""
        for i in range(0, max(len(texts), 1), PART_ROWS):
            yield [text or "" for text in texts[i:i + PART_ROWS].to_pylist()]

    def id_lists(coded: list[np.ndarray]) -> pa.Array:
        ends = np.cumsum([0, *map(len, coded)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *coded])))

    # Each task has an encoder of its own, so that workers reused by later jobs hold nothing.
    @F.arrow_udf("array<int>")
    @frees_memory
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value)
        for texts in batches:
            for part in parts_of(texts):
                yield id_lists(encoder.encode(part))

    @F.arrow_udf("string")
    @frees_memory
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value)
        for ids in batches:
            yield pa.array([encoder.decode(row.values.to_numpy()) if row.is_valid else "" for row in ids], pa.string())

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    @frees_memory
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value)
        for texts in batches:
            for part in parts_of(texts):
                coded = encoder.encode(part)
                decoded = pa.array((encoder.decode(ids) for ids in coded), pa.string())
                yield pa.StructArray.from_arrays([id_lists(coded), decoded], ["ids", "decoded"])

    # Else a plan that reads the ids twice would encode twice.
    return Coder(encode.asNondeterministic(), decode, encode_and_decode.asNondeterministic())


def ids_text(ids: Column) -> Column:
    """Ids in decimal, joined by commas."""
    return F.array_join(ids.cast("array<string>"), ",")
