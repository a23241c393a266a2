"""URL filters with allow and block rules, held as Bloom filter cascades.

A rule names a host, which covers its subdomains, and the start of a path. A
URL can only fit rules among its own keys: each of its host's suffixes with
each start of its path. The cascade answers whether a key is listed: its first
level is a Bloom filter of the listed keys, the next one of the keys of the
whole corpus that the first takes for listed though they aren't, the next one
of the listed keys that this second level also takes in, and so on until no
key is mistaken. For every key of the corpus the answer is exact, and no URL is
joined with the list.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.shared import lower_ascii
from marquee.llm.words import mix
from marquee.session import ship_package

BITS_PER_KEY = 8


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; empty without ``://``."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def key_hash(keys: Iterable[str]) -> np.ndarray:
    """128 bits for each key, as two columns."""
    raw = b"".join(hashlib.md5(key.encode("utf-8", "replace")).digest() for key in keys)
    return np.frombuffer(raw, np.uint64).reshape(-1, 2)


@dataclass
class BloomFilter:
    """A Bloom filter over 128-bit hashes."""

    bits: np.ndarray
    level: int
    probes: int

    @classmethod
    def of(cls, hashes: np.ndarray, level: int, bits_per_key: int = BITS_PER_KEY) -> BloomFilter:
        made = cls(np.zeros(max(64, bits_per_key * len(hashes)), bool), level, round(0.69 * bits_per_key))
        made.bits[made._places(hashes)] = True
        return made

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        mixed = mix(hashes + np.uint64(self.level))
        step = mixed[:, 1] | np.uint64(1)
        return (mixed[:, :1] + step[:, None] * np.arange(1, self.probes + 1, dtype=np.uint64)) % np.uint64(len(self.bits))

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        return self.bits[self._places(hashes)].all(1)


@dataclass
class Cascade:
    """Levels of Bloom filters; a key is listed if the first level that rejects it is an odd one."""

    levels: list[BloomFilter] = field(default_factory=list)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        listed, open_ = np.zeros(len(hashes), bool), np.ones(len(hashes), bool)
        for level in self.levels:
            open_ &= level(hashes)
            listed[open_] = level.level % 2 == 0
        return listed


@dataclass
class UrlRules:
    """Rules as text, such as ``example.org/news/``: a host, then the start of a path."""

    allow: Sequence[str] = ()
    block: Sequence[str] = ()

    def path_lengths(self) -> list[int]:
        return sorted({len(r) - r.find("/") for r in [*self.allow, *self.block] if "/" in r})


def url_keys(host: str, path: str, lengths: Sequence[int]) -> list[str]:
    """All keys of a URL that a rule with a path of one of these lengths could equal, longest first."""
    labels = host.split(".")
    keys = {".".join(labels[i:]) + path[:n] for i in range(len(labels)) for n in lengths if n <= len(path)}
    return sorted(keys, key=lambda key: (-len(key), key))


def build_cascade(listed: Sequence[str], universe: DataFrame) -> Cascade:
    """A cascade for the listed keys that is exact for every key in ``universe.key``.

    The first level is so large that it mistakes about as many keys of the
    universe as there are listed ones. Only those leave the workers.
    """
    listed_hashes, cascade = key_hash(sorted(set(listed))), Cascade()
    if not len(listed_hashes):
        return cascade
    own = {row.tobytes() for row in listed_hashes}
    universe = universe.select("key").distinct()
    bits = 1.44 * np.log2(max(universe.count(), 1) / len(own) + 1)
    cascade.levels.append(BloomFilter.of(listed_hashes, 0, max(BITS_PER_KEY, int(bits) + 1)))
    first = cascade.levels[0]

    def mistaken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = key_hash(batch.column(0).to_pylist())
            taken = hashes[first(hashes)]
            rows = [row.tobytes() for row in taken if row.tobytes() not in own]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["hash"])

    found = universe.mapInArrow(mistaken, "hash binary").toPandas()["hash"]
    sides = [listed_hashes, np.frombuffer(b"".join(map(bytes, found)), np.uint64).reshape(-1, 2)]
    while len(sides[1]):
        level = BloomFilter.of(sides[1], len(cascade.levels))
        cascade.levels.append(level)
        sides = [sides[1], sides[0][level(sides[0])]]
    return cascade


def judge_urls(pages: DataFrame, rules: UrlRules, url: str = "url") -> DataFrame:
    """``pages`` with ``host, path, rule, verdict`` added (replacing columns of these names).

    Of the rules that fit, the longest decides; one that is both allowed and
    blocked blocks. A URL that fits none has a null rule and is allowed, since
    it isn't listed. A URL that is null or has no ``://`` has an empty host
    and path.
    """
    ship_package(pages.sparkSession)
    parts = pages.select(F.struct("*").alias("page"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    lengths = rules.path_lengths()

    def list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = {key for row in batch.to_pylist() for key in url_keys(row["host"], row["path"], lengths)}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(keys), pa.string())], ["key"])

    universe = parts.select("host", "path").mapInArrow(list_keys, "key string")
    cascades = [build_cascade(listed, universe) for listed in (rules.block, rules.allow)]
    shared = pages.sparkSession.sparkContext.broadcast(cascades)

    @F.arrow_udf("rule string, verdict string")
    def judge(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        keys = [url_keys(host, path, lengths) for host, path in zip(hosts.to_pylist(), paths.to_pylist(), strict=True)]
        hashes = key_hash(key for own in keys for key in own)
        blocked, allowed = (cascade(hashes) for cascade in shared.value)
        listed, judged, at = blocked | allowed, [], 0
        for own in keys:
            fits = np.flatnonzero(listed[at:at + len(own)])
            judged.append((own[fits[0]], "block" if blocked[at + fits[0]] else "allow") if len(fits) else (None, "allow"))
            at += len(own)
        return pa.StructArray.from_arrays([pa.array([x[i] for x in judged], pa.string()) for i in (0, 1)], ["rule", "verdict"])

    kept = [F.col("page")[c].alias(c) for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    return parts.withColumn("found", judge("host", "path")).select(*kept, "host", "path", "found.rule", "found.verdict")
