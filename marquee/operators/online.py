"""Online training rows: exported watch files joined as-of to user snapshots.

For an exported file F with stamp time t, snapshot versions no newer than t
are walked newest first; each of F's users takes the vector of the newest
walked version that holds one, and the walk stops once the rows already
matched reach ``coverage`` of F's rows. No loop is needed:

* each (file, user) finds its newest eligible version with an as-of scan
  (union of file keys and snapshot rows per user, ``last`` ignoring nulls
  over time), never pairing a user's files with all of its versions;
* a version V is walked iff the rows matched by strictly newer versions,
  over F's rows, is below ``coverage``: a running sum per file over the
  few versions that matched anything.

The scan moves versions only; the vectors of the versions found are joined to
its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.times import export_version_time
from marquee.operators.events import usable_snapshots
from marquee.session import materialize

FILE_KEY = ["export_version", "file_name"]


def read_new_versions(exports: DataFrame, after: str | None) -> DataFrame:
    """Rows of export versions strictly newer than ``after``, with their stamp time."""
    stamped = exports.withColumn("export_time", export_version_time("export_version"))
    readable = stamped.where(F.col("export_time").isNotNull())
    if after is None:
        return readable
    return readable.where(F.col("export_time") > export_version_time(F.lit(after)))


def _file_users(exports: DataFrame) -> DataFrame:
    stamped = read_new_versions(exports, None)
    return stamped.groupBy(*FILE_KEY, "export_time", "user_id").agg(F.count(F.lit(1)).alias("rows"))


def asof_matches(exports: DataFrame, snapshots: DataFrame, coverage: float = 0.8,
                 width: int = 32) -> tuple[DataFrame, DataFrame]:
    """(matches, files): per (file, user) its newest eligible version and whether it was walked,
    and per file its row count and the oldest walked version time. Both are stored, without vectors."""
    if not 0 < coverage <= 1:
        raise ValueError("coverage must lie in (0, 1]")
    fu = materialize(_file_users(exports))
    snaps = usable_snapshots(snapshots, width)
    keys = fu.select("user_id", F.col("export_time").alias("t"), *FILE_KEY, "rows",
                     F.lit(1).alias("__side"),
                     F.lit(None).cast("string").alias("version"))
    snap_rows = snaps.select("user_id", F.col("version_time").alias("t"),
                             F.lit(None).cast("string").alias("export_version"),
                             F.lit(None).cast("string").alias("file_name"),
                             F.lit(None).cast("long").alias("rows"), F.lit(0).alias("__side"),
                             "version")
    both = keys.unionByName(snap_rows)
    # Snapshots sort before file keys at equal times, so a version stamped
    # exactly at the export time is eligible.
    scan = Window.partitionBy("user_id").orderBy("t", "__side", "version") \
                 .rowsBetween(Window.unboundedPreceding, 0)
    latest = F.last(F.when(F.col("__side") == 0, F.struct(F.col("t").alias("vt"), "version")),
                    ignorenulls=True).over(scan)
    found = materialize(both.withColumn("__snap", latest).where(F.col("__side") == 1)
                            .select(*FILE_KEY, F.col("t").alias("export_time"), "user_id", "rows", "__snap"))
    files = fu.groupBy(*FILE_KEY, "export_time").agg(F.sum("rows").alias("num_rows"))
    matched_by_version = (found.where(F.col("__snap").isNotNull())
                               .groupBy(*FILE_KEY, F.col("__snap.vt").alias("vt"))
                               .agg(F.sum("rows").alias("__m")))
    newer = Window.partitionBy(*FILE_KEY).orderBy(F.col("vt").desc()) \
                  .rowsBetween(Window.unboundedPreceding, -1)
    walked = materialize(matched_by_version.join(files, FILE_KEY, "inner")
                         .withColumn("__before", F.coalesce(F.sum("__m").over(newer), F.lit(0)))
                         .withColumn("__walked", (F.col("__before") / F.col("num_rows")) < F.lit(float(coverage))))
    matches = (found.join(walked.select(*FILE_KEY, F.col("vt").alias("__vt"), "__walked"),
                          (found["export_version"] == walked["export_version"])
                          & (found["file_name"] == walked["file_name"])
                          & (F.col("__snap.vt") == F.col("__vt")), "left")
                    .drop(walked["export_version"]).drop(walked["file_name"]))
    # The walk ends at the first walked version after which the matched rows
    # reach the coverage; versions older than that one are not walked.
    reached = ((F.col("__before") + F.col("__m")) / F.col("num_rows")) >= F.lit(float(coverage))
    stop = (walked.where(F.col("__walked") & reached).groupBy(*FILE_KEY)
                  .agg(F.max("vt").alias("stop_time")))
    return materialize(matches), materialize(files.join(stop, FILE_KEY, "left"))


def asof_user_vectors(exports: DataFrame, snapshots: DataFrame, coverage: float = 0.8,
                      width: int = 32) -> DataFrame:
    """Per file and user, the vector of the newest walked version that holds one."""
    return matched_vectors(asof_matches(exports, snapshots, coverage, width)[0], snapshots, width)


def matched_vectors(matches: DataFrame, snapshots: DataFrame, width: int = 32) -> DataFrame:
    """The vectors of the walked versions in ``matches``, as :func:`asof_matches` gives them."""
    vectors = usable_snapshots(snapshots, width).select(F.col("user_id").alias("__user"), "version", "embedding")
    return (matches.where(F.coalesce(F.col("__walked"), F.lit(False)))
                   .join(vectors, F.col("user_id").eqNullSafe(F.col("__user")) & (F.col("__snap.version") == F.col("version")))
                   .select(*FILE_KEY, "user_id", F.col("version").alias("snapshot_version"),
                           F.col("embedding").alias("user_embedding")))


def coverage_report(exports: DataFrame, snapshots: DataFrame, coverage: float = 0.8,
                    width: int = 32) -> DataFrame:
    """Per file: rows, matched rows, coverage and the walked versions, newest first."""
    return matched_coverage(*asof_matches(exports, snapshots, coverage, width), snapshots, width)


def matched_coverage(matches: DataFrame, files: DataFrame, snapshots: DataFrame, width: int = 32) -> DataFrame:
    """The coverage report of ``matches`` and ``files``, as :func:`asof_matches` gives them.

    Walked versions are the usable ones from the time at which the walk ended up
    to the export time. Version times are numbered, so each file finds its
    versions by their numbers.
    """
    matched = (matches.where(F.coalesce(F.col("__walked"), F.lit(False)))
                      .groupBy(*FILE_KEY).agg(F.sum("rows").alias("matched_rows")))
    versions = materialize(usable_snapshots(snapshots, width).select("version", "version_time").distinct())
    # One row per snapshot run and per export time.
    times = versions.select("version_time").distinct().withColumn("number", F.row_number().over(Window.orderBy("version_time")))
    points = times.toDF("t", "number").unionByName(
        files.select(F.col("export_time").alias("t"), F.lit(None).cast("int").alias("number")).distinct())
    newest = points.select(F.col("t").alias("export_time"), F.max("number").over(Window.orderBy("t")).alias("newest"), "number") \
                   .where("number is null").drop("number")
    oldest = times.select(F.col("version_time").alias("stop_time"), F.col("number").alias("oldest"))
    reach = files.join(newest, "export_time").join(oldest, "stop_time", "left").withColumn("oldest", F.coalesce("oldest", F.lit(1)))
    walked = (reach.where(F.col("oldest") <= F.col("newest"))
                   .select(*FILE_KEY, F.explode(F.sequence("oldest", "newest")).alias("number"))
                   .join(versions.join(times, "version_time"), "number").groupBy(*FILE_KEY)
                   .agg(F.sort_array(F.collect_list(F.struct("version_time", "version")), asc=False).alias("v")))
    report = files.join(matched, FILE_KEY, "left").join(walked, FILE_KEY, "left")
    m = F.coalesce(F.col("matched_rows"), F.lit(0)).cast("long")
    return report.select(*FILE_KEY, F.col("num_rows").cast("long"), m.alias("matched_rows"),
                         (m / F.col("num_rows")).alias("coverage"),
                         F.coalesce(F.col("v.version"), F.array().cast("array<string>")).alias("versions_consulted"))


def online_samples(exports: DataFrame, user_vectors: DataFrame, items: DataFrame) -> DataFrame:
    """Exported watches joined to their as-of user vector and the clean movie vector."""
    rows = read_new_versions(exports, None)
    joined = (rows.join(user_vectors.select(*FILE_KEY, "user_id", "user_embedding"), [*FILE_KEY, "user_id"], "inner")
                  .join(items.select("movie_id", F.col("embedding").alias("movie_embedding")), "movie_id", "inner"))
    return joined.select(*FILE_KEY, "event_id", "user_id", "movie_id", "user_embedding", "movie_embedding",
                         F.col("watch_duration_seconds").alias("label"), "export_time")
