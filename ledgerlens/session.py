"""Session helpers: the settings every job relies on and the shared folder for durable intermediate data."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write durable intermediate tables and streaming progress below this folder, so that they survive the loss
    of executors. The folder is owned by the deployment; this library never sets it.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for durable job state")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run of one job."""
    return f"{shared_folder(spark)}/ledgerlens/{purpose}-{uuid.uuid4().hex[:12]}"


def store_folder(spark: SparkSession, folder: str) -> str:
    """Where the saved versions of the tables in ``folder`` live: the same path for every run and session that has the
    same ``spark.checkpoint.dir``."""
    own = shared_folder(spark)
    # Spark's own checkpoint folder has a random part per application, the setting has none.
    base = spark.conf.get("spark.checkpoint.dir", None) or own
    name = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return f"{base.rstrip('/')}/ledgerlens/store-{name}"


def complete_copies(spark: SparkSession, path: str, since: int = 0) -> list[str]:
    """The complete Parquet folders at ``path`` and at siblings named ``path`` plus a suffix, in order of name; only those
    completed at ``since`` (in milliseconds of Unix time) or later."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}{{,.*}}/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parent = path.rpartition("/")[0]
    return sorted(f"{parent}/{found.getPath().getParent().getName()}" for found in fs.globStatus(pattern) or []
                  if found.getModificationTime() >= since)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the storage behind the session (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
