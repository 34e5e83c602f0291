"""Session settings and the shared folder for checkpoints and stored tables.

On a cluster the session is created by the platform; :func:`tune` only adds
the SQL settings the jobs rely on. :func:`work_dir` gives a fresh folder under
``spark.checkpoint.dir`` (the shared, reliable folder the cluster names) for
checkpoints, stream progress and stored result tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs assume; all are standard Spark SQL options.
SQL_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streams keep every message id; RocksDB holds them on disk, not in the executors' memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def tune(spark: SparkSession) -> SparkSession:
    for key, value in SQL_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "polytally") -> SparkSession:
    """A local session for development and tests (the UI stays off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in SQL_SETTINGS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Where a session without ``spark.checkpoint.dir`` (a local test session)
# records the folder chosen by :func:`default_checkpoint_dir`.
FALLBACK_KEY = "polytally.checkpoint.dir"


def default_checkpoint_dir(spark: SparkSession, path: str) -> str:
    """Use ``path`` for checkpoints and stored tables unless the session names a folder.

    ``spark.checkpoint.dir`` is a static setting; on a cluster it names the
    shared folder and is kept. Only an unset session (tests, local runs) gets
    ``path``.
    """
    if not _configured_root(spark):
        spark.conf.set(FALLBACK_KEY, path)
    return checkpoint_root(spark)


def _configured_root(spark: SparkSession) -> str | None:
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``); it must be set,
    to a shared folder on a cluster. Also makes it the folder of ``checkpoint()``."""
    root = _configured_root(spark) or spark.conf.get(FALLBACK_KEY, None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/polytally/{purpose}-{uuid.uuid4().hex[:12]}"
