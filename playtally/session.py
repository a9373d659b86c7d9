"""Session and scratch-space helpers.

Jobs that cut lineage (``DataFrame.checkpoint``) or stage intermediate
files use the folder named by ``spark.checkpoint.dir``. On a cluster that
folder must be shared storage; it is read from the session. Only a local
session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(app_name: str = "playtally", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings these jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only for local runs."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS, object store) before running jobs that checkpoint")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="playtally-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the checkpoint folder for staged data."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/scratch-{uuid.uuid4().hex}/{name}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the checkpoint folder and return it reread.

    The result has no lineage to recompute after a lost executor, every later
    use reads the same rows, and the planner sees the real size of the files
    instead of an estimate that grows with each step of an iteration."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    The Arrow-batched helpers and the streaming state functions run in
    Python workers, which import them from this package. When the package is
    not installed on the executors, it is zipped once per Spark context on
    the driver and added with ``addPyFile``, which Spark distributes to
    every executor and puts on the workers' path."""
    sc = spark.sparkContext
    if getattr(sc, "_playtally_shipped", False):
        return
    import os
    import zipfile

    root = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="playtally-pkg-"), "playtally.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("playtally", os.path.relpath(full, root)))
    sc.addPyFile(archive)
    sc._playtally_shipped = True
