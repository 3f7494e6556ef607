"""Session settings every job relies on, and the shared work folder.

All times in this package are UTC.  Jobs call :func:`use_utc` so that
window boundaries, feed-time parsing and text formatting do not depend on
the host zone.

Jobs that write (stream checkpoints, serving tables, cut lineage) place
their files under the cluster's shared checkpoint folder, read from the
session's ``spark.checkpoint.dir``.  Only a local session without that
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    When neither is set and the session is local, a new folder is made and
    registered as the checkpoint dir; a cluster session without the setting
    is refused, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if conf:
        sc.setCheckpointDir(conf)
        return (sc.getCheckpointDir() or conf).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder (e.g. on HDFS or object storage)")
    local = tempfile.mkdtemp(prefix="geotrend-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under :func:`shared_dir` for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"

