"""Session helpers: building a session and locating the shared work folder.

Published tables and streaming checkpoints live under the folder the cluster
names in ``spark.checkpoint.dir`` (a shared file system on a real cluster), so
that jobs survive the loss of any executor and reruns overwrite earlier
output instead of piling up copies.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.episcope.workspace"


def build_session(master: str | None = None, app_name: str = "episcope",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or fetch) a session with settings the jobs rely on.

    UTC session time zone, AQE with partition coalescing and skew-join
    handling, Arrow transfer for pandas UDFs and the UI switched off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def workspace(spark: SparkSession) -> str:
    """Shared folder for published tables and stream checkpoints.

    ``spark.episcope.workspace`` wins when set; otherwise a sub-folder of the
    cluster's ``spark.checkpoint.dir``.  Raises when neither is configured,
    because a machine-local fallback would not survive executor loss.
    """
    explicit = spark.conf.get(WORKSPACE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            base = os.path.dirname(current.rstrip("/"))
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (or spark.episcope.workspace) to a shared folder")
        # Single-machine session: a private folder of this process is shared enough.
        base = tempfile.mkdtemp(prefix="episcope-")
        spark.sparkContext.setCheckpointDir(base)
        spark.conf.set(WORKSPACE_CONF, base + "/episcope")
    return base.rstrip("/") + "/episcope"


def table_path(spark: SparkSession, name: str) -> str:
    """Location of a published table inside the workspace."""
    return f"{workspace(spark)}/tables/{name}"


def checkpoint_path(spark: SparkSession, name: str) -> str:
    """Location of a streaming checkpoint inside the workspace."""
    return f"{workspace(spark)}/checkpoints/{name}"


def source_tag(data_dir: str) -> str:
    """Short stable tag of a data folder, used to key outputs published from it."""
    import hashlib
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def source_state(spark: SparkSession, data_dir: str) -> str:
    """Short tag of what a data folder holds now: names, sizes and times of its tables."""
    import hashlib
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tables = []
    for status in fs.listStatus(folder):
        size = fs.getContentSummary(status.getPath())
        tables.append(f"{status.getPath().getName()}:{size.getLength()}:{size.getFileCount()}:"
                      f"{status.getModificationTime()}")
    return hashlib.sha1("|".join(sorted(tables)).encode()).hexdigest()[:12]


def log_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """Workspace location of an append-only table, which goes on when the input changes."""
    return f"{table_path(spark, name)}/src={source_tag(data_dir)}"


def run_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """Workspace location of table ``name`` computed from the tables in ``data_dir``.

    The location depends on the state of these tables, so a result is found
    again only while its input is unchanged.
    """
    return f"{log_path(spark, name, data_dir)}/state={source_state(spark, data_dir)}"
