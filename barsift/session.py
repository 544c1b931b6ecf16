"""Session helpers: a tuned builder and a shared scratch location."""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package is written for. Adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time; skew-join splitting guards hot tickers.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "barsift", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from the running context (``spark.checkpoint.dir`` or ``setCheckpointDir``); jobs that
    cut lineage or stage tables need it, so a missing setting is an error rather than a silent
    fallback to a machine-local folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run's staged output."""
    return f"{checkpoint_root(spark)}/barsift-{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names (local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def complete_versions(spark: SparkSession, path: str, prefix: str = "version=") -> list[str]:
    """The ``prefix*`` sub-folders of ``path`` whose writing was finished (``_SUCCESS``), latest name first."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    names = sorted((st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()), reverse=True)
    done = (n for n in names if n.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/{n}/_SUCCESS")))
    return [f"{path}/{name}" for name in done]


def latest_complete_version(spark: SparkSession, path: str, prefix: str = "version=") -> str | None:
    """The greatest ``prefix*`` sub-folder of ``path`` that holds a ``_SUCCESS`` marker, if any."""
    return next(iter(complete_versions(spark, path, prefix)), None)


def new_version_path(path: str, prefix: str = "version=") -> str:
    """A fresh, later-sorting sub-folder of ``path`` for the next version of a table."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{path.rstrip('/')}/{prefix}{stamp}-{uuid.uuid4().hex[:8]}"
