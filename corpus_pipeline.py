"""From raw documents to token ids, in five stages.

Every stage works on all that the one before kept. Its result is written to the
shared folder before the next stage reads it, so a lost executor costs no
earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.bpe import coder
from marquee.llm.jaccard import similar_groups
from marquee.llm.jobs import read_table, tokenizer_file
from marquee.llm.language import UNKNOWN, identify, learn_profiles
from marquee.llm.lines import drop_repeated_lines
from marquee.llm.mixing import mixed_documents
from marquee.llm.shared import saved


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language can be told, and fill in the language where it is missing.

    That drops null and empty texts and those without letters. Repeated rows are judged alike.
    """
    held = docs.select("text", F.struct("*").alias("doc"))
    judged = identify(held, learn_profiles(docs)).filter(F.col("lang_pred") != UNKNOWN)
    return judged.select(*[F.coalesce("doc.lang", "lang_pred").alias(c) if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns])


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that five documents or more share from all but one of them.

    All documents stay, unchanged where they lose no line; rows that repeat an id count as one document.
    """
    kept = drop_repeated_lines(docs)
    changed = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast("long")}
    return kept.select(*[F.when(F.col("n_dropped") > 0, changed[c]).otherwise(F.col("doc")[c]).alias(c) if c in changed
                         else F.col("doc")[c].alias(c) for c in docs.columns])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares most five-word shingles.

    Of rows that repeat an id, one stays. Rows without an id stay unless a
    document with one resembles them; texts without words resemble nothing.
    """
    named = docs.filter("doc_id is not null")
    if named.count() > named.select("doc_id").distinct().count():
        single = named.groupBy("doc_id").agg(F.min_by(F.struct(*docs.columns), F.xxhash64("text")).alias("doc")).select("doc.*")
        docs = saved(single.unionByName(docs.filter("doc_id is null")), "corpus-similar")
    groups = similar_groups(docs, n=5, percent=80)
    # Longer than any column of the documents, so it can't be one of them.
    first_id = "_".join(["first", *docs.columns])
    first = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias(first_id))
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col(first_id)), "left_semi")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources stand in the wanted proportions.

    Documents without a source are a source of their own; rows are taken one by one, repeated or not.
    """
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document taken, repeats included; a null or empty text has none."""
    ids = coder(spark, tokenizer_file()).encode
    return docs.select("doc_id", "source", "lang", ids("text").alias("ids")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_common_lines),
    ("similar", keep_one_of_similar),
    ("mix", mix_to_weights),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
