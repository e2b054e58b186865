"""Spark session and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime join strategy,
# partition coalescing and skew splitting), UTC timestamps and Arrow batches
# for the few pandas-backed operators.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(app_name: str = "poilens", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return the active session, or build one with the defaults above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``. When that is unset and Spark runs
    in local mode, a fresh folder is created and recorded in the session; on a
    cluster an unset setting is an error, since a machine-local folder would
    not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        master = spark.conf.get("spark.master", "local")
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="poilens-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    try:
        sc = spark.sparkContext
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
    except Exception:
        pass
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and cut its lineage.

    Used where a plan reads the same intermediate result twice and both reads
    must see identical rows (for example positions assigned after a sort), and
    to keep iterative plans from growing without bound.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``poilens`` importable in the Python workers of this application.

    Operators that run Python on the executors (``mapInPandas``,
    ``applyInPandas``) call this once per application; it zips the installed
    package and adds it to the job's Python path (as an artifact on a Spark
    Connect session). Clusters that install the package on every node can
    skip it.
    """
    import shutil

    try:
        app = spark.sparkContext.applicationId
    except Exception:
        app = f"connect-{id(spark)}"
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    build_dir = tempfile.mkdtemp(prefix="poilens-pyfiles-")
    archive = shutil.make_archive(os.path.join(build_dir, "poilens"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="poilens")
    try:
        spark.sparkContext.addPyFile(archive)
    except Exception:
        spark.addArtifacts(archive, pyfile=True)
    _SHIPPED.add(app)
