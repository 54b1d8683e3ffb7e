"""Session helpers: building a session, and where durable output goes."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Session conf key naming the folder that report and book tables are written to.
OUTPUT_CONF = "quire.output.dir"


def build_session(master: str | None = None, app_name: str = "quire",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as the cluster names it.

    Reads ``spark.checkpoint.dir`` from the session. Only a local-mode
    session without that setting gets a fresh temporary folder; a cluster
    session without it is an error, since a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        configured = tempfile.mkdtemp(prefix="quire-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder under which named tables are written.

    ``quire.output.dir`` when set on the session, else the session's
    warehouse folder.
    """
    out = spark.conf.get(OUTPUT_CONF, None)
    if not out:
        out = spark.conf.get("spark.sql.warehouse.dir")
    return out.rstrip("/") if out != "/" else out


def table_location(spark: SparkSession, name: str) -> str:
    return os.path.join(output_root(spark), name)
