"""Encoding of texts word by word, each distinct word once while a worker remembers it."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator

import numpy as np
import pyarrow as pa
import regex

#: Memory for the ids of words, in bytes; a worker that has filled it keeps those it meets again.
REMEMBERED_BYTES = 48 << 20
#: What a remembered word takes beside its letters and ids.
WORD_ROOM = 190
#: Letters that are split and looked up at once, about.
STRETCH = 1 << 20
#: A blank before which a text can be cut.
STRETCH_END = regex.compile(r" (?=\S)")

_BYTES = [bytes([i]) for i in range(128)]
#: 1 for ASCII letters, 2 for digits, 3 for signs that always stand apart from both, 0 for what needs a closer look.
_KIND = np.array([1 if b.isalpha() else 2 if b.isdigit() else 3 if 0x20 < b[0] < 0x7F and b != b"'" else 0 for b in _BYTES] + [0] * 128, np.uint8)
#: Bytes that begin no white space.
_SIGN = np.array([0x20 < i < 0x7F or i > 0xC2 and i not in (0xE1, 0xE2, 0xE3) for i in range(256)])


class WordMemory:
    """Ids of whole texts from an encoder of words.

    ``encode`` turns a list of words into their ids, as bytes of 32-bit
    integers. It must treat letters, numbers, other signs and white space
    apart, as byte-level vocabularies do; texts are cut only between those, so
    the ids are those of the whole text. ``marks`` are special tokens, which
    are handed over by themselves. ``room`` is the memory for ids of words, in bytes.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], marks: Collection[str] = (), room: int = REMEMBERED_BYTES) -> None:
        self.encode = encode
        self.room = room
        self.marks = frozenset(marks)
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(marks, key=len, reverse=True))) + ")").split if marks else lambda text: [text]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.held = 0

    def _ids(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words, from memory where it has them."""
        if self.held > self.room:
            self.known, self.older, self.held = {}, self.known, 0
        ids = list(map(self.known.get, words))
        new = [i for i, own in enumerate(ids) if own is None]
        for i in new:
            ids[i] = self.older.get(words[i])
        unseen = [i for i in new if ids[i] is None]
        for i, own in zip(unseen, self.encode([words[i] for i in unseen]), strict=True):
            ids[i] = own
        names, own = [words[i] for i in new], [ids[i] for i in new]
        self.known.update(zip(names, own, strict=True))
        self.held += WORD_ROOM * len(new) + sum(map(len, names)) + sum(map(len, own))
        return ids

    def _stretches(self, text: str) -> Iterator[str]:
        """A text in stretches that end between two words, special tokens by themselves."""
        for i, part in enumerate(self.split(text)):
            at = 0
            while at < len(part):
                cut = STRETCH_END.search(part, at + STRETCH) if at + STRETCH < len(part) and not i % 2 else None
                end = cut.start() if cut else len(part)
                yield part[at:end]
                at = end

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        coded: list[list[np.ndarray]] = [[] for _ in texts]
        waiting: list[tuple[int, str]] = []
        letters = 0
        for number, text in enumerate(texts):
            for stretch in self._stretches(text):
                waiting.append((number, stretch))
                letters += len(stretch)
                if letters >= STRETCH:
                    self._encode(waiting, coded)
                    waiting, letters = [], 0
        if waiting:
            self._encode(waiting, coded)
        return [parts[0] if len(parts) == 1 else np.concatenate([np.zeros(0, np.int32), *parts]) for parts in coded]

    def _encode(self, stretches: list[tuple[int, str]], coded: list[list[np.ndarray]]) -> None:
        """Add the ids of some numbered stretches to ``coded``."""
        parts = [stretch.encode() for _, stretch in stretches]
        raw = np.frombuffer(b"".join(parts), np.uint8)
        begins = np.cumsum([0, *map(len, parts)])
        kind = _KIND[raw]
        # Accented Latin letters: 0xC3 and one more byte, but for two signs of arithmetic.
        accented = np.flatnonzero(raw == 0xC3)
        accented = accented[(raw[accented + 1] != 0x97) & (raw[accented + 1] != 0xB7)]
        kind[accented] = kind[accented + 1] = 1
        cut = np.zeros(len(raw) + 1, bool)
        cut[1:-1] = (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
        # A word takes the blank before it.
        cut[:-2] |= (raw[:-1] == 0x20) & _SIGN[raw[1:]]
        cut[begins[1:] - 1] = False
        for i, (_, stretch) in enumerate(stretches):
            if stretch in self.marks:
                cut[begins[i]:begins[i + 1]] = False
        cut[begins] = True
        offsets = np.flatnonzero(cut)
        words = pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(raw)).dictionary_encode()
        ids = self._ids(words.dictionary.to_pylist())
        which = words.indices.to_numpy()
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        first, sizes = (np.cumsum(sizes) - sizes)[which], sizes[which]
        ends = np.append(0, np.cumsum(sizes))
        flat = np.frombuffer(b"".join(ids), np.int32)[np.repeat(first - ends[:-1], sizes) + np.arange(ends[-1])]
        for (number, _), own in zip(stretches, np.split(flat, ends[np.searchsorted(offsets, begins[1:-1])]), strict=True):
            coded[number].append(own)
