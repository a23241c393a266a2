import os
import random

import pytest

#: Texts made up for these tests: null, empty, blank, repeated, near copies, one very long.
WORDS = ["alpha", "beta", "Gamma", "delta,", "épée", "the", "of", "and", "10", "x", "naïve", "it's"]


def passage(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + (str(draw.randrange(60)) if draw.random() < 0.5 else "") for _ in range(words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    shared = passage(1, 70)
    line = "This line stands in many of the documents made up here."
    near = passage(2, 120).split(" ")
    rows = [(0, None, "en", "a"), (1, "", None, None), (2, " \n\t ", "en", "a"), (3, passage(3, 40), "en", "b"), (4, passage(3, 40), "en", None),
            (5, passage(5, 6000) + "\n" + "y" * 3000, None, "a"), (6, "one two", "de", "c"), (7, "One  TWO", "de", "c"), (8, "1 2 ...", "de", "c"),
            (9, shared, "en", "a"), (10, passage(10, 30) + " " + shared + " " + passage(11, 20), "en", "b")]
    rows += [(20 + i, " ".join(near[:i * 9] + ["changed"] + near[i * 9 + 1:]), "en", "a") for i in range(8)]
    rows += [(40 + i, f"{line}\n{passage(40 + i, 12)}\n {line.upper()}", "en", "d") for i in range(6)]
    rows += [rows[3], (None, "no id", "en", "a"), (None, passage(3, 40), "en", "a")]
    frame = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, lang string, source string, size int")
    return frame.repartition(3)


@pytest.fixture(scope="session")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")
