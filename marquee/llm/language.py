"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a language, most frequent first.
A document is compared by the same list of its own: each n-gram adds the number
of places by which it is out of place in the profile, and the language with
the smallest total wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.shared import frees_memory
from marquee.llm.words import pieces, text_buffers
from marquee.session import ship_package

PROFILE_SIZE = 300
LONGEST_GRAM = 3
UNKNOWN = "und"
#: Bytes of text whose n-grams are listed at once; the list takes about a hundred times as much.
PIECE_BYTES = 1 << 18
#: Distinct n-grams of a language that a task holds before it hands them on.
MOST_HELD = 1 << 18

_LETTERS: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _LETTERS[0]


def gram_codes(text: str) -> np.ndarray:
    """Every n-gram of one to ``LONGEST_GRAM`` signs, as integers.

    Letters are lower-cased and any run of other signs counts as one space;
    the space by itself is no n-gram.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    letter = _letters()[points]
    if not letter.any():
        return np.zeros(0, np.int64)
    signs = np.where(letter, points, 0)
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    signs = np.concatenate([[0], signs[kept], [0] if letter[-1] else []]).astype(np.int64)
    grams, code = [signs[signs > 0]], signs
    for _ in range(1, LONGEST_GRAM):
        code = code[:-1] << 21 | signs[len(signs) - len(code) + 1:]
        grams.append(code)
    return np.concatenate(grams)


def counted(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, and how often each occurs."""
    ordered = np.sort(codes)
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, np.int64)
    return ordered[first], np.diff(np.append(first, len(ordered)))


def ranked(codes: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent codes, most frequent first, ties by code."""
    values, counts = counted(codes)
    if len(values) > size:
        least = np.partition(counts, -size)[-size]
        values, counts = values[counts >= least], counts[counts >= least]
    return values[np.argsort(-counts, kind="stable")][:size]


def summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes and their totals over several counts."""
    values, counts = (np.concatenate(column) for column in zip(*parts, strict=True))
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
    return values[first], np.add.reduceat(counts, first) if len(first) else counts


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, gram, n`` of all n-grams in batches of languages and texts; an n-gram may come several times."""
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def taken(one: str) -> pa.RecordBatch:
        values, counts = totals.pop(one)
        return pa.RecordBatch.from_arrays([pa.array([one] * len(values), pa.string()), pa.array(values), pa.array(counts, pa.int64())],
                                          ["lang", "gram", "n"])

    for batch in batches:
        _, offsets = text_buffers(batch.column(1))
        for first, last in pieces(offsets, PIECE_BYTES):
            langs, texts = batch.column(0)[first:last].to_pylist(), batch.column(1)[first:last].to_pylist()
            for one in sorted(set(langs)):
                found = counted(np.concatenate([gram_codes(t) for t, own in zip(texts, langs, strict=True) if own == one]))
                totals[one] = summed([totals[one], found]) if one in totals else found
                if len(totals[one][0]) > MOST_HELD:
                    yield taken(one)
    for one in sorted(totals):
        yield taken(one)


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE) -> DataFrame:
    """``lang, gram, place``: each language's ``size`` most frequent n-grams over all given texts.

    Rows with a null text or language teach nothing.
    """
    ship_package(docs.sparkSession)

    taught = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    totals = taught.mapInArrow(frees_memory(count_grams), "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    return totals.withColumn("place", place).filter(F.col("place") < size).select("lang", "gram", "place")


def identify(docs: DataFrame, profiles: DataFrame, text: str = "text", size: int = PROFILE_SIZE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` added (replacing columns of these names).

    The score is 1 minus the distance as a share of the largest possible one.
    A text that is null or has no letter is ``und`` with score 0, as is every
    text when there are no profiles; equal distances go to the language that
    sorts first. The profiles, ``size`` rows for each language, are the only
    data sent to all workers.
    """
    ship_package(docs.sparkSession)
    table = profiles.toPandas()
    names = sorted(table["lang"].unique())
    grams = np.unique(table["gram"].to_numpy(np.int64))
    places = np.full((len(grams) + 1, len(names)), -1)
    places[np.searchsorted(grams, table["gram"]), [names.index(x) for x in table["lang"]]] = table["place"]

    def judge(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for one in texts:
            own = ranked(gram_codes(one.as_py() or ""), size)
            if not len(own) or not names:
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            at = np.searchsorted(grams, own)
            at[(at < len(grams)) & (grams[np.minimum(at, len(grams) - 1)] != own)] = len(grams)
            there = places[at]
            distance = np.where(there < 0, size, np.abs(there - np.arange(len(own))[:, None])).sum(0)
            langs.append(names[int(distance.argmin())])
            scores.append(1 - float(distance.min()) / (size * len(own)))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    @F.arrow_udf("lang_pred string, score double")
    @frees_memory
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(judge, batches)

    # Else Spark judges every text twice where the result is filtered, by two Python workers in each task.
    predict = predict.asNondeterministic()
    found = docs.select(F.struct("*").alias("doc"), predict(F.col(text)).alias("found"))
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return found.select(*kept, "found.lang_pred", "found.score")
