"""Corpus jobs over a folder of Parquet tables: ``(spark, data_dir) -> DataFrame``.

Each reads its whole table (``documents``, ``embeddings`` or ``pages``) and
returns one row per document, query or page with ids, figures and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.bpe import coder, ids_text
from marquee.llm.chunks import repeated_passages
from marquee.llm.exact_dedup import exact_duplicates
from marquee.llm.hard_negatives import hard_negatives
from marquee.llm.jaccard import similar_groups
from marquee.llm.language import identify, learn_profiles
from marquee.llm.lines import drop_repeated_lines
from marquee.llm.merkle import record_digest, verified_records
from marquee.llm.mixing import mix_sources
from marquee.llm.shared import id_remainder
from marquee.llm.suffix_tree import score_texts
from marquee.llm.token_files import read_token_files, write_token_files
from marquee.llm.topk import quantized, top_k
from marquee.llm.url_filter import UrlRules, judge_urls

URL_RULES = UrlRules(allow=["org/", "com/fr/"], block=["example.org/es/", "example.org/en/1", "com/de/"])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every text and decode it again: token count and digests of the ids and the decoded text."""
    both = coder(spark, tokenizer or tokenizer_file()).encode_and_decode
    coded = read_table(spark, data_dir, "documents").select("doc_id", both("text").alias("coded")).select("doc_id", "coded.*")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids_text(F.col("ids")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best rows by integer inner product for every hundredth vector."""
    vectors = quantized(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10)


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of equal texts; the largest id stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"), keep="largest")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by nine tenths of their three-word shingles."""
    return similar_groups(read_table(spark, data_dir, "documents"), n=3, percent=90)


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from profiles that three quarters of the labelled documents teach."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", (id_remainder(4) == 2).alias("held_out"))
    return identify(docs, learn_profiles(docs.filter("not held_out"))).select("doc_id", "held_out", "lang_pred", "score")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by a suffix tree learnt from nine tenths of them, beside single word counts."""
    docs = read_table(spark, data_dir, "documents")
    return score_texts(docs, learn_from=id_remainder(10) != 0).withColumn("held_out", id_remainder(10) == 0).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its URL."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage that an earlier document holds too, with its byte range and that document."""
    return repeated_passages(read_table(spark, data_dir, "documents")).drop("text_key")


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that many documents share from all but one of them."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_id_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents' token ids to files in order of their ids, and read them back: each one's place, length and checksum."""
    files = write_token_files(read_table(spark, data_dir, "documents"), tokenizer or tokenizer_file(), end_id=2)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def check_document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash all documents into a manifest, and check against it a copy in which half of them have lost their line breaks."""
    docs, fields = read_table(spark, data_dir, "documents"), ["doc_id", "source", "lang", "n_chars"]
    damaged = F.when(id_remainder(2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return verified_records(docs.select(*fields, "text", damaged.alias("copy")).select(
        "doc_id", "source", record_digest(*fields, "text").alias("leaf"), record_digest(*fields, "copy").alias("claimed")))


def mine_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector, with every seventh row under the label that follows its own."""
    vectors = quantized(read_table(spark, data_dir, "embeddings"), 256, others=("label",))
    relabelled = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", relabelled), F.col("vec_id") % 100 == 0)
