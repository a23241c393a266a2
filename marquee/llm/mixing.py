"""Mixing sources to target weights by repeating and sampling whole documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.shared import saved, whole_text, word_count

#: Hash seeds tried for each source.
SEEDS = 16


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, most_repeats: float) -> DataFrame:
    """``source, source_size, target`` from one row per source.

    The sources, in code-point order with null last, take ``weights`` in turn
    and share ``total_share`` of all sizes. No target exceeds ``most_repeats``
    times its source; what it leaves over is shared again by weight. That ends
    at the level where targets are ``least(cap, level * weight)``, found here
    with running sums over the sources in the order in which they fill up.
    The table has one row per source, however many documents there are.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    fills = Window.orderBy(F.col("cap") / F.col("weight"), "turn")
    ranked = sizes.select("source", "source_size", turn.alias("turn"), weight.alias("weight"),
                          (F.col("source_size") * most_repeats).alias("cap"))
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    onward = fills.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", left / F.sum("weight").over(onward))
    # The first source that stays under its cap fixes the level for itself and all after it.
    open_level = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    level = F.max(open_level).over(everything)
    return levels.withColumn("open", level).select(
        "source", "source_size",
        F.coalesce(F.least("cap", F.col("open") * F.col("weight")), F.col("cap")).alias("target"))


def _copies(rate: Column, seed: Column, doc_id: Column, text: Column) -> Column:
    """floor(rate) copies, and one more if a number drawn from the document's hash is below the fraction."""
    draw = F.pmod(F.xxhash64(doc_id, text, seed), F.lit(1 << 52)) / float(1 << 52)
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")


def source_rates(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5, most_repeats: float = 2.0,
                 doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``mixed_source, source_size, target, rate, seed``: how often to take the documents of each source.

    A source's rate is its target over its size in words, 0 for a source
    without words. Among a few hash seeds, each source gets the one whose draw
    comes nearest to its target.
    """
    rows = saved(docs.select(F.col(source).alias("source"), F.col(doc_id).alias("doc_id"), whole_text(text).alias("text")).select(
        "source", "doc_id", F.xxhash64("text").alias("text_key"), word_count("text").alias("size")), "mixing")
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = saved(source_targets(totals, weights, total_share, most_repeats).select(
        F.col("source").alias("mixed_source"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate")), "mixing")
    drawn = rows.join(rates, F.col("source").eqNullSafe(F.col("mixed_source"))).groupBy("mixed_source").agg(*[
        F.sum(F.col("size") * _copies(F.col("rate"), F.lit(seed), F.col("doc_id"), F.col("text_key"))).alias(f"s{seed}")
        for seed in range(SEEDS)]).withColumnRenamed("mixed_source", "of")
    miss = F.array(*[F.struct(F.abs(F.col(f"s{seed}") - F.col("target")).alias("miss"), F.lit(seed).alias("seed")) for seed in range(SEEDS)])
    return saved(rates.join(drawn, F.col("mixed_source").eqNullSafe(F.col("of"))).select(
        *rates.columns, F.array_min(miss)["seed"].alias("seed")), "mixing")


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for every row of ``docs``.

    ``options`` are the weights and shares of :func:`source_rates`. Each
    document is taken ``copies`` times; reruns agree, and rows that repeat both
    id and text share their draw. A null text has size 0; documents with a
    null source form a source of their own.
    """
    rates = source_rates(docs, doc_id=doc_id, text=text, source=source, **options)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), whole_text(text).alias("text")).select(
        "doc_id", "source", F.xxhash64("text").alias("text_key"), word_count("text").alias("size"))
    return rows.join(rates, F.col("source").eqNullSafe(F.col("mixed_source"))).select(
        "doc_id", "source", "size", "source_size", "target",
        _copies(F.col("rate"), F.col("seed"), F.col("doc_id"), F.col("text_key")).alias("copies"))


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mix itself: every document, with all its columns, as often as :func:`mix_sources` takes it."""
    rates = source_rates(docs, doc_id=doc_id, text=text, source=source, **options)
    packed = docs.select(F.struct("*").alias("doc"), F.col(source).alias("own_source"), F.col(doc_id).alias("own_id"),
                         F.xxhash64(whole_text(text)).alias("text_key"))
    copies = _copies(F.col("rate"), F.col("seed"), F.col("own_id"), F.col("text_key"))
    return (packed.join(rates, F.col("own_source").eqNullSafe(F.col("mixed_source"))).select("doc", copies.alias("copies"))
            .filter("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*"))
