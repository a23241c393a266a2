"""Jobs that check, merge and rebuild stored tables, each as ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.references import Reference, orphan_ids, reference_report, referenced_ids
from marquee.operators.viewings import all_watch_rows, merge_viewings, rebuild_user_vectors
from marquee.plans.offline import clean_movie_vectors
from marquee.session import materialize, new_work_dir
from marquee.sources import versions
from marquee.sources.sinks import write_parquet_parts
from marquee.sources.tables import read_table

WATCH_LOGS = ("watch_exports", "watch_events", "player_watches")
REFERENCES = [
    *(Reference(table, "movieId", "movies", "movieId") for table in ("links", "ratings", "tags", "movie_vectors")),
    *(Reference(table, "movie_id", "movies", "movieId") for table in WATCH_LOGS),
    Reference("links", "tmdbId", "movie_metadata", "id"),
]


def audit_movie_references(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows that a build would lose because their movie or metadata id has no match, counted per reference.

    The unknown ids themselves are written to ``orphan_ids`` in ``out_dir``, a folder for each source table.
    """
    needed: dict[str, set[str]] = {}
    for ref in REFERENCES:
        needed.setdefault(ref.source_table, set()).add(ref.source_column)
        needed.setdefault(ref.target_table, set()).add(ref.target_column)
    tables = {name: read_table(spark, data_dir, name, sorted(columns)) for name, columns in needed.items()}
    counted = materialize(referenced_ids(tables, REFERENCES))
    out = out_dir or new_work_dir(spark, "audit_movie_references")
    write_parquet_parts(orphan_ids(counted), f"{out}/orphan_ids", partition_by=["source_table"])
    return reference_report(counted)


def watch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_watch_rows(*[read_table(spark, data_dir, name) for name in WATCH_LOGS])


def consolidate_watch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports and both live logs as one history in which every viewing counts once."""
    return merge_viewings(watch_rows(spark, data_dir))


def rebuild_snapshot_vectors(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every past user vector from today's movie vectors and what was known at its version's time.

    The result is published as a dataset version of its own under ``root``; the old snapshots stay as they are.
    """
    root = root or new_work_dir(spark, "rebuilt_user_vectors")
    rebuilt = rebuild_user_vectors(read_table(spark, data_dir, "vector_snapshots", ["user_id", "version"]),
                                   watch_rows(spark, data_dir), clean_movie_vectors(spark, data_dir))
    manifest = versions.publish(spark, root, lambda path: write_parquet_parts(rebuilt, path), {
        "kind": "rebuilt_user_vectors", "inputs": {"data_dir": data_dir}, "parameters": {"hours": 720, "newest": 200, "floor": 30.0}})
    return spark.read.schema(rebuilt.schema).parquet(manifest["data_path"])
