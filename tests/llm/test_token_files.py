"""Token id files against the tokenizers library."""

import io

import numpy as np
import pytest

from marquee.llm import token_files
from marquee.llm.token_files import IdFile, IdWriter, from_planes, library_memory, read_token_files, to_planes, write_token_files


def test_planes_and_stretches_round_trip(monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 7)
    ids = np.random.default_rng(2).integers(0, 2**32, 100, dtype=np.uint32)
    assert from_planes(to_planes(ids), 100).tolist() == ids.tolist()
    raw = io.BytesIO()
    raw.close, end = lambda: None, 0
    writer = IdWriter(raw)
    for size, doc_id in ((0, 5), (3, None), (40, 5), (1, 9), (56, 10)):
        writer.add(doc_id, ids[end:end + size])
        end += size
    writer.close()
    file = IdFile(raw)
    assert [(int(i), bool(null), int(n)) for i, null, n in file.documents] == [(5, False, 0), (0, True, 3), (5, False, 40), (9, False, 1), (10, False, 56)]
    for start, stop in ((0, 100), (0, 0), (6, 8), (14, 21), (99, 100)):
        assert file.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError, match="token ids"):
        IdFile(io.BytesIO(raw.getvalue()[:-1]))


def test_files_hold_the_ids_of_the_library_in_order(spark, odd_documents, tokenizer, monkeypatch):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer)
    texts = odd_documents.union(spark.createDataFrame([(-3, "a<|endoftext|> it's 's''ll \n\n x  y", None, None, 1)], odd_documents.schema))
    expected = [(r.doc_id, [*library.encode(r.text or "", add_special_tokens=False).ids, 2]) for r in texts.collect()]
    files = write_token_files(texts, tokenizer, end_id=2)
    found = read_token_files(files).orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted((i for i, _ in expected), key=lambda i: (i is not None, i or 0))
    assert sorted(((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found), key=repr) == sorted(expected, key=repr)
    ends = np.cumsum([0] + [r.n_tokens for r in found])
    assert [r.start for r in found] == ends[:-1].tolist()
    assert read_token_files(write_token_files(texts.limit(0), tokenizer)).count() == 0


def test_a_worker_encodes_a_word_once_for_all_its_tasks(tokenizer):
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()
    first = library_memory(spec)(["some words"])[0].tolist()
    again = library_memory("".join(list(spec)))
    again.encode = lambda words: [] if not words else pytest.fail(f"encoded again: {words}")
    assert again(["some words"])[0].tolist() == first
    library_memory.cache_clear()
