"""Intermediate tables in the cluster's shared folder, and small shared expressions."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from functools import wraps
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Later readers survive the loss of any executor, and the planner sees the
    table's true size.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def whole_text(text: str = "text") -> Column:
    """The text column, null counted as empty."""
    return F.coalesce(F.col(text), F.lit(""))


def id_remainder(divisor: int, doc_id: str = "doc_id") -> Column:
    """crc32 of the id as text, modulo ``divisor``: a fixed split of documents (null id: of '')."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % divisor


def word_count(text: str = "text") -> Column:
    """Number of words in a text without nulls."""
    return F.regexp_count(F.col(text), F.lit(WORD)).cast("long")


def frees_memory(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Let a function over a task's batches hand its free memory back to the system when the task ends.

    Spark keeps Python workers for later tasks. Without this, each of them
    keeps as much memory as its largest task once took.
    """
    @wraps(task)
    def run(batches: Iterator) -> Iterator[Any]:
        yield from task(batches)
        gc.collect()
        pa.default_memory_pool().release_unused()
        # Only glibc has it; other allocators give memory back by themselves.
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)
    return run
