"""Memory that counting n-grams takes."""

import tracemalloc
from collections import Counter

import pyarrow as pa

from marquee.llm.language import count_grams, gram_codes


def test_counting_holds_little_beside_the_texts():
    # Made-up words.
    texts = [f"{'abcdefghij'[i % 7:]} klmno pqrst " * 3000 for i in range(60)]
    langs = ["en" if i % 3 else "de" for i in range(60)]
    batch = pa.RecordBatch.from_arrays([pa.array(langs), pa.array(texts)], ["lang", "text"])
    next(count_grams([batch.slice(0, 1)]))  # the table of letters is made once
    tracemalloc.start()
    found = [row for part in count_grams([batch, batch]) for row in part.to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50e6
    expected = Counter((lang, int(gram)) for lang, text in zip(langs, texts, strict=True) for gram in gram_codes(text))
    assert {(r["lang"], r["gram"]): r["n"] for r in found} == {key: 2 * n for key, n in expected.items()}
