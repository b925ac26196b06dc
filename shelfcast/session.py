"""Session and storage-location helpers.

Jobs that cut lineage or write tables need a folder every executor can reach.
The cluster names it in ``spark.checkpoint.dir``; jobs read it from the session
and never invent a machine-local folder on a cluster.  Only a local-mode
session without that setting (a laptop or a test) gets a fresh temporary one.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "shelfcast.output.dir"
#: Where a local session without a checkpoint folder keeps its own.
LOCAL_ROOT_CONF = "shelfcast.local.dir"


def build_session(app_name: str = "shelfcast", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Session with the settings the jobs assume: AQE on, UTC, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job tables.

    Read from ``spark.checkpoint.dir``; a local session without it gets a new
    temporary folder, which is then registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(LOCAL_ROOT_CONF, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="shelfcast-")
        spark.conf.set(LOCAL_ROOT_CONF, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession, source_root: str | None = None) -> str:
    """Folder for the tables a job writes.

    ``shelfcast.output.dir`` if set, else a folder under the checkpoint root.
    Outputs of different input data sets go to different subfolders.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or f"{checkpoint_root(spark)}/shelfcast-tables"
    if source_root is None:
        return base.rstrip("/")
    source = source_root.rstrip("/") if ":" in source_root else os.path.abspath(source_root)
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{tag}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
