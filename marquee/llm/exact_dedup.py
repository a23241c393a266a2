"""Exact deduplication by content hash, with the bytes compared inside each group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.shared import whole_text


def exact_duplicates(docs: DataFrame, keep: str = "smallest", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Rows are grouped by the 128-bit MD5 of the text and, within a hash, by the
    text's bytes, so two texts that share a hash never fall together. The row
    with the smallest (or ``keep="largest"``) id of each group stays. Equal
    texts are combined before they are shuffled, and each row finds its group
    by digests alone, so a group may hold any share of the rows.

    A null text counts as empty. A null id is kept only if its group has no
    other. Rows that repeat both id and text are one document and share its
    verdict.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    rows = docs.select(F.col(doc_id).alias("doc_id"), whole_text(text).alias("text"))
    digests = F.unhex(F.md5("text")).alias("digest"), F.sha2("text", 256).alias("text_sha256")
    groups = (rows.groupBy(F.unhex(F.md5("text")).alias("digest"), "text")
              .agg(F.count("*").alias("group_size"), pick("doc_id").alias("keep_id"))
              .select(*digests, "group_size", "keep_id"))
    return rows.select("doc_id", *digests).join(groups, ["digest", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
