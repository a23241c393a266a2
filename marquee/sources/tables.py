"""Declared schemas of the raw tables and readers that check them.

Readers project only the columns a job names, so Parquet scans read just
those columns, and they fail early with the names of any missing column.
Column names match case-insensitively, as the raw CSV headers do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.session import ensure_utc
from marquee.sources.store import Store

L, S, D = T.LongType(), T.StringType(), T.DoubleType()
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw inputs of the recommender, as stored one Parquet table per name.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "movies": _schema(("movieId", L), ("title", S), ("genres", S)),
    "links": _schema(("movieId", L), ("imdbId", S), ("tmdbId", L)),
    "movie_metadata": _schema(
        ("id", L), ("title", S), ("original_title", S), ("overview", S), ("tagline", S),
        ("genres", S), ("keywords", S), ("original_language", S), ("spoken_languages", S),
        ("production_countries", S), ("production_companies", S), ("adult", S),
        ("release_date", S)),
    "ratings": _schema(("userId", L), ("movieId", L), ("rating", S), ("timestamp", L)),
    "tags": _schema(("userId", L), ("movieId", L), ("tag", S), ("timestamp", L)),
    "movie_vectors": _schema(("movieId", L), ("embedding", T.ArrayType(D)),
                             ("title", S), ("release_year", S)),
    "watch_events": _schema(
        ("event_id", L), ("user_id", L), ("movie_id", L), ("session_id", S), ("event_type", S),
        ("event_time", TS), ("watch_duration_seconds", D), ("created_at", TS)),
    "auth_events": _schema(
        ("auth_event_id", L), ("user_id", L), ("session_id", S), ("event_type", S),
        ("event_time", TS), ("created_at", TS), ("metadata_json", S)),
    "player_watches": _schema(
        ("event_id", L), ("user_id", L), ("movie_id", L), ("event_time", TS),
        ("watch_duration_seconds", D), ("created_at", TS)),
    "watch_exports": _schema(
        ("export_version", S), ("file_name", S), ("event_id", L), ("user_id", L),
        ("movie_id", L), ("session_id", S), ("event_type", S), ("event_time", TS),
        ("watch_duration_seconds", D), ("created_at", TS)),
    "vector_snapshots": _schema(
        ("user_id", L), ("version", S), ("previous_version", S), ("embedding", S),
        ("created_at", S)),
    "ingest_requests": _schema(("request_id", L), ("received_at", TS), ("body", S)),
}


class MissingColumnsError(ValueError):
    """An input lacks columns a job needs."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, required: list[str], what: str = "input") -> DataFrame:
    """Select ``required`` by case-insensitive name; raise naming any that are absent."""
    by_lower = {c.lower(): c for c in df.columns}
    missing = [c for c in required if c.lower() not in by_lower]
    if missing:
        raise MissingColumnsError(f"{what} is missing columns: {', '.join(missing)}")
    return df.select(*[F.col(f"`{by_lower[c.lower()]}`").alias(c) for c in required])


def conform(df: DataFrame, schema: T.StructType, columns: list[str] | None = None,
            what: str = "input") -> DataFrame:
    """Project ``columns`` (default: all of ``schema``) and cast them to the declared types."""
    names = columns or schema.fieldNames()
    types = {f.name: f.dataType for f in schema.fields}
    projected = require_columns(df, names, what)
    return projected.select(*[
        F.col(n) if projected.schema[n].dataType == types[n] else F.col(n).cast(types[n]).alias(n)
        for n in names])


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
                       columns: list[str] | None = None) -> DataFrame:
    """Scan a Parquet file or folder of parts, keeping only the named columns."""
    df = spark.read.parquet(path)
    if schema is None:
        return require_columns(df, columns, path) if columns else df
    return conform(df, schema, columns, path)


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema, times in UTC."""
    ensure_utc(spark)
    return read_parquet_table(spark, table_path(data_dir, name), RAW_SCHEMAS[name], columns)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType,
                   columns: list[str] | None = None) -> DataFrame:
    """Typed, projected rows of a CSV file, or of all CSV files in a folder.

    Each file's own header says which column is which, in any order and letter
    case; further columns are left out, and a missing one fails the job with
    its name and file. Double quotes enclose fields, a quote within is doubled,
    and fields may hold line breaks, so one task reads a whole file. Empty
    fields are null. Every field is read as text; an unreadable value becomes
    null instead of failing the job. Whole numbers keep all digits.
    """
    names = columns or schema.fieldNames()
    store = Store(spark, path)
    by_header: dict[str, list[str]] = {}
    for file in store.list_files(path, ".csv"):
        by_header.setdefault(store.read_first_line(file), []).append(file)
    if not by_header:
        raise FileNotFoundError(f"no CSV files at {path}")
    parts = []
    for files in by_header.values():
        raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
               .option("encoding", "UTF-8").csv(files))
        parts.append(require_columns(raw, names, files[0]))
    return reduce(DataFrame.unionByName, parts).select(*[_typed_text(n, schema[n].dataType).alias(n) for n in names])


def _typed_text(name: str, kind: T.DataType) -> Column:
    if isinstance(kind, T.StringType):
        return F.col(name)
    if isinstance(kind, (T.LongType, T.IntegerType)):
        # Some tools write whole numbers as 3.0.
        return F.regexp_replace(F.trim(name), r"\.0*$", "").try_cast(kind)
    return F.col(name).try_cast(kind)


def import_csv_tables(spark: SparkSession, csv_dir: str, data_dir: str, names: list[str]) -> None:
    """Turn ``csv_dir/NAME.csv``, each a file or a folder of files, into the Parquet tables that all jobs read.

    The catalog job needs ``movies``, ``links``, ``tags`` and ``movie_metadata``,
    the user profile job ``ratings`` and ``movie_vectors``.
    """
    for name in names:
        read_csv_table(spark, f"{csv_dir.rstrip('/')}/{name}.csv", RAW_SCHEMAS[name]).write.parquet(table_path(data_dir, name))
