"""Dense-vector expressions over array columns.

Spark has no vector type in SQL, so vectors are ``array<double>`` columns and
arithmetic is built from higher-order array functions. Array lambdas are
interpreted rather than code-generated, so a norm is computed once into its
own column and then used, never recomputed inside the lambda that divides.

Grouped weighted means use one ``sum`` per dimension: the aggregation is
then an ordinary two-phase hash aggregate (partial sums before the shuffle),
so a user with a huge history costs one row per map task, not one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPS_NORM = 1e-12


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(a: Column | str, b: Column | str) -> Column:
    """Inner product; null when either side is null."""
    return F.aggregate(F.zip_with(_col(a), _col(b), lambda x, y: x * y),
                       F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def squared_norm(a: Column | str) -> Column:
    return F.aggregate(_col(a), F.lit(0.0).cast("double"), lambda acc, x: acc + x * x)


def norm(a: Column | str) -> Column:
    return F.sqrt(squared_norm(a))


def scale(a: Column | str, factor: Column) -> Column:
    """Multiply every element by ``factor`` (a column computed beforehand)."""
    return F.transform(_col(a), lambda x: x * factor)


def normalize_column(df: DataFrame, col: str, out: str | None = None,
                     eps: float = EPS_NORM) -> DataFrame:
    """``v / max(norm(v), eps)`` for every row."""
    out = out or col
    tmp = f"__norm_{col}"
    return (df.withColumn(tmp, F.greatest(norm(col), F.lit(eps)))
              .withColumn(out, F.transform(F.col(col), lambda x: x / F.col(tmp)))
              .drop(tmp))


def cosine(a: Column | str, b: Column | str) -> Column:
    """dot / (|a| |b|); null when a norm is zero or the widths differ."""
    a, b = _col(a), _col(b)
    na, nb = norm(a), norm(b)
    ok = (F.size(a) == F.size(b)) & (na > 0) & (nb > 0)
    return F.when(ok, dot(a, b) / (na * nb))


def is_dense(c: Column | str, width: int) -> Column:
    """Non-null, exactly ``width`` elements, none null or NaN."""
    c = _col(c)
    return (c.isNotNull() & (F.size(c) == width)
            & F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x)))


def parse_vector_text(c: Column | str) -> Column:
    """JSON array text to ``array<double>`` (null when it does not parse)."""
    return F.from_json(_col(c), "array<double>")


def weighted_sum_aggs(vec: Column | str, weight: Column | str, width: int,
                      prefix: str) -> list[Column]:
    """Aggregates ``sum(w * v[i])`` for every dimension, plus ``sum(w)``."""
    v, w = _col(vec), _col(weight)
    aggs = [F.sum(w * v.getItem(i)).alias(f"{prefix}_d{i}") for i in range(width)]
    aggs.append(F.sum(w).alias(f"{prefix}_w"))
    return aggs


def weighted_mean_from_sums(prefix: str, width: int, min_weight: float = 1e-8) -> Column:
    """Rebuild ``sum(w v) / sum(w)`` from ``weighted_sum_aggs``; null below ``min_weight``."""
    total = F.col(f"{prefix}_w")
    mean = F.array(*[F.col(f"{prefix}_d{i}") / total for i in range(width)])
    return F.when(total > min_weight, mean)


def sum_columns(prefix: str, width: int) -> list[str]:
    return [f"{prefix}_d{i}" for i in range(width)] + [f"{prefix}_w"]


def to_float_array(c: Column | str) -> Column:
    return _col(c).cast("array<float>")
