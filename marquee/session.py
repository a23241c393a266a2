"""Session settings and the shared work folder.

Every job runs with a UTC session time zone (all stored times are UTC) and
adaptive query execution, which re-plans joins at runtime: it turns a join
into a broadcast join only when the measured side is small, coalesces small
shuffle partitions and splits skewed join partitions.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "marquee",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_CONFIG)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Jobs interpret naive times as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


_LOCAL_WORK: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, stream checkpoints and lineage cuts.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local-mode session without that setting gets a private temporary folder,
    which is then also registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder for its outputs")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_WORK:
        path = tempfile.mkdtemp(prefix="marquee-")
        spark.sparkContext.setCheckpointDir(path)
        _LOCAL_WORK[app] = path
    return _LOCAL_WORK[app]


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work root for one run of one job."""
    return f"{work_root(spark)}/marquee/{job}/{uuid.uuid4().hex}"


def local_path(path: str) -> str | None:
    """The local file-system path of ``path``, or None for remote stores."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (as ``--py-files`` would).

    Needed only by the few operators that run Python in tasks (pandas UDFs
    and ``mapInPandas``); it zips the installed package once per application.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    import marquee
    pkg_dir = os.path.dirname(os.path.abspath(marquee.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="marquee-pyfiles-"), "marquee.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used for intermediates that several outputs read (the ranked rating
    timeline, a sample table): later stages read the checkpoint instead of
    recomputing the plan, and a lost executor costs a re-read, not a re-run.
    """
    root = work_root(df.sparkSession)
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{root}/marquee/_checkpoints")
    return df.checkpoint(eager=True)
