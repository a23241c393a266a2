"""As-of matching of exported rows and snapshot vectors."""

from pyspark.sql import functions as F

from marquee.operators import online as on


def test_versions_are_matched_without_moving_vectors(spark):
    exports = spark.createDataFrame([("20261002000000", "a", 1), ("20261002000000", "a", 2), ("20261004000000", "b", 1)],
                                    "export_version string, file_name string, user_id long")
    vectors = [(1, "2026-10-01-00-00", "[1.0, 0.0]"), (1, "2026-10-03-00-00", "[0.0, 1.0]"), (2, "2026-10-03-00-00", "[0.5, 0.5]")]
    snapshots = spark.createDataFrame(vectors, "user_id long, version string, embedding string")
    matches, files = on.asof_matches(exports, snapshots, 1.0, 2)
    assert "array" not in matches.schema.simpleString() + files.schema.simpleString()
    found = on.matched_vectors(matches, snapshots, 2).orderBy("file_name").select("file_name", "user_id", "snapshot_version", "user_embedding")
    assert [tuple(r) for r in found.collect()] == [("a", 1, "2026-10-01-00-00", [1.0, 0.0]), ("b", 1, "2026-10-03-00-00", [0.0, 1.0])]
    report = on.matched_coverage(matches, files, snapshots, 2).orderBy("file_name").select("num_rows", "matched_rows", F.size("versions_consulted"))
    assert [tuple(r) for r in report.collect()] == [(2, 1, 1), (1, 1, 1)]
