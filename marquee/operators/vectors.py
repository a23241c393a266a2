"""Item vectors: the searchable table, field snippets, encoding and fusion."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.session import ship_package
from marquee.sources.tables import MissingColumnsError
from marquee.functions.vectors import (is_dense, normalize_column, parse_vector_text, sum_columns,
                                       weighted_mean_from_sums, weighted_sum_aggs)

ITEM_WIDTH = 32


def clean_item_vectors(raw: DataFrame, width: int = ITEM_WIDTH, id_col: str = "movieId",
                       vector_col: str = "embedding") -> DataFrame:
    """One unit-length vector per movie.

    Unusable rows (null, wrong width, a null or NaN element) drop; among a
    movie's usable rows the element-wise smallest wins, so the result does
    not depend on row order or copies. Then ``v / max(|v|, 1e-12)``.
    """
    usable = raw.where(is_dense(vector_col, width))
    picked = usable.groupBy(F.col(id_col).alias("movie_id")).agg(F.min(vector_col).alias("embedding"))
    return normalize_column(picked, "embedding")


MOVIE_DUMP = (("movie_id", "movieId", "movieID"), ("movie_embedding", "embedding", "vector"))
USER_DUMP = (("user_id", "userId", "userID"), ("user_embedding", "embedding", "long_term_embedding"))


def read_vector_dump(dump: DataFrame, names: tuple[tuple[str, ...], tuple[str, ...]] = MOVIE_DUMP) -> DataFrame:
    """``id, embedding`` of a dump that may name its columns in several ways and write vectors as lists or JSON text.

    The first name present counts, in its exact letter case. Unreadable text is no vector.
    """
    found = [next((name for name in options if name in dump.columns), None) for options in names]
    if None in found:
        wanted = " and ".join(" or ".join(options) for options in names)
        raise MissingColumnsError(f"a vector dump needs {wanted}; it has {', '.join(dump.columns)}")
    vector = F.col(found[1])
    if isinstance(dump.schema[found[1]].dataType, T.StringType):
        vector = parse_vector_text(vector)
    return dump.select(F.col(found[0]).cast("long").alias("id"), vector.cast("array<double>").alias("embedding"))


def merge_vector_dumps(dumps: list[DataFrame], width: int = ITEM_WIDTH, names: tuple = MOVIE_DUMP, key: str = "movie_id") -> DataFrame:
    """One unit-length vector per id from all dumps together, however their rows are spread or repeated."""
    rows = reduce(DataFrame.unionByName, [read_vector_dump(dump, names) for dump in dumps])
    return clean_item_vectors(rows, width, "id").withColumnRenamed("movie_id", key)


def hashing_encoder(width: int = 384, seed: int = 17):
    """A dependency-free text encoder: signed feature hashing of word tokens, L2-normalised.

    It stands in for a sentence model where none is installed; empty text
    gives zeros, as the model path does.
    """
    import re

    import xxhash

    token = re.compile(r"\w+", re.UNICODE)

    def encode(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            v = np.zeros(width, dtype=np.float64)
            for tok in token.findall((t or "").lower()):
                h = xxhash.xxh64_intdigest(tok, seed=seed)
                v[h % width] += 1.0 if (h >> 63) & 1 == 0 else -1.0
            n = np.linalg.norm(v)
            out.append((v / n) if n > 0 else v)
        return pd.Series(out)

    return encode


def encode_texts(df: DataFrame, text_col: str = "text", out_col: str = "vector",
                 encoder=None, width: int = 384, batch_size: int = 256) -> DataFrame:
    """Encode each distinct text once, in Arrow batches, and join the vectors back.

    ``encoder`` maps a pandas Series of texts to a Series of vectors; the
    default is ``hashing_encoder``. Encoding distinct texts first means a
    snippet shared by many items (a genre line, a language) is encoded once.
    """
    ship_package(df.sparkSession)
    encode = encoder or hashing_encoder(width)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def run(texts: pd.Series) -> pd.Series:
        parts = [encode(texts.iloc[i:i + batch_size]) for i in range(0, len(texts), batch_size)]
        return pd.concat(parts, ignore_index=True) if parts else pd.Series([], dtype=object)

    distinct = df.select(text_col).distinct()
    encoded = distinct.withColumn(out_col, run(F.col(text_col)))
    return df.join(encoded, text_col, "left")


def fuse_field_vectors(encoded: DataFrame, width: int, vector_col: str = "vector") -> DataFrame:
    """Per item: ``sum(w v) / max(sum(w), 1e-12)`` over its fields, then L2-normalised."""
    sums = encoded.groupBy("movieId", "tmdbId").agg(*weighted_sum_aggs(vector_col, "weight", width, "f"))
    total = F.greatest(F.col("f_w"), F.lit(1e-12))
    fused = sums.select("movieId", "tmdbId",
                        F.array(*[F.col(f"f_d{i}") / total for i in range(width)]).alias("embedding"))
    return normalize_column(fused, "embedding")


__all__ = ["clean_item_vectors", "encode_texts", "fuse_field_vectors", "hashing_encoder",
           "sum_columns", "weighted_mean_from_sums"]
