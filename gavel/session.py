"""Session settings and the shared work folder.

Jobs that write tables put them under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a real cluster).  A local
session without that setting gets a fresh temporary folder; a cluster session
without it is an error, since a machine-local folder would not survive the
loss of an executor.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings for sessions built here: UTC wall clock, adaptive
# execution (partition coalescing and skew-join splitting at run time).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "gavel") -> SparkSession:
    """A session configured for these jobs (UI off, UTC, AQE on)."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if missing.

    Reads ``spark.checkpoint.dir``; only a local-mode session without it gets
    a new temporary folder (registered as the checkpoint dir).
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    root = tempfile.mkdtemp(prefix="gavel-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    For intermediate results that several branches of a job read (each
    branch would otherwise recompute it with its own column pruning).  The
    checkpoint keeps the result's partitioning, so later steps keyed the same
    way need no new shuffle, and it survives the loss of an executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, empty folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/gavel-runs/{job}/{uuid.uuid4().hex}"
    local = local_path(path)
    if local is not None:
        os.makedirs(local, exist_ok=False)
    return path


def local_path(path: str) -> str | None:
    """The file-system path of a local URI, or None for a remote one."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (like ``--py-files``).

    Jobs that run Python inside tasks (listing, streaming state) call this.
    The package is zipped in memory once per session and written into the
    shared checkpoint folder, from where Spark distributes it.
    """
    sc = spark.sparkContext
    if getattr(sc, "_gavel_shipped", False):
        return
    import gavel

    package_dir = os.path.dirname(os.path.abspath(gavel.__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    archive = f"{new_run_dir(spark, 'package')}/gavel.zip"
    local = local_path(archive)
    if local is not None:
        with open(local, "wb") as f:
            f.write(buffer.getvalue())
    else:
        jpath = spark._jvm.org.apache.hadoop.fs.Path(archive)
        stream = jpath.getFileSystem(spark._jsc.hadoopConfiguration()).create(jpath, False)
        try:
            stream.write(bytearray(buffer.getvalue()))
        finally:
            stream.close()
    sc.addPyFile(archive)
    sc._gavel_shipped = True
