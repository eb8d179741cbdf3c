"""Spark session settings and the shared working folder.

Stored tables, stream checkpoints and lineage cuts all live under the folder
the cluster names in ``spark.checkpoint.dir``. On a cluster that folder is
shared storage every executor can reach. Only when a session names none (a
local run or a test) does :func:`shared_dir` create a private one.
"""

from __future__ import annotations

import os
import re
import tempfile
import threading

from pyspark.sql import DataFrame, SparkSession

# Settings a production session should carry. Adaptive execution re-plans
# joins and partition counts from measured shuffle sizes, splits skewed join
# partitions, and converts a join to a broadcast only when the measured side
# is below its threshold.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}

_lock = threading.Lock()
_local_dirs: dict[str, str] = {}


def build_session(
    master: str | None = None,
    app_name: str = "puckworks",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        value = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        value = None
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The shared working folder of this session (``spark.checkpoint.dir``).

    When a local session names none, a private folder is created once per
    application and registered as its checkpoint folder, so ``checkpoint()``
    and the table store agree on one place. On a cluster, executors could not
    see such a folder, so a missing setting raises ValueError there.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        return configured.rstrip("/")
    app_id = spark.sparkContext.applicationId
    with _lock:
        local = _local_dirs.get(app_id)
        if local is None:
            current = spark.sparkContext.getCheckpointDir()
            if current:
                # setCheckpointDir adds a per-application sub-folder; keep the base.
                local = current.rstrip("/").rsplit("/", 1)[0]
                _local_dirs[app_id] = local
                return local
            if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            local = tempfile.mkdtemp(prefix="puckworks-")
            spark.sparkContext.setCheckpointDir(os.path.join(local, "checkpoints"))
            _local_dirs[app_id] = local
    return local


def warehouse_dir(spark: SparkSession) -> str:
    """Folder holding the stored tables of the warehouse."""
    return f"{shared_dir(spark)}/puckworks/warehouse"


def written(df: DataFrame) -> DataFrame:
    """``df`` as written to the shared folder now, so later steps survive lost executors and don't compute it again."""
    shared_dir(df.sparkSession)  # names a checkpoint folder for local sessions without one
    return df.checkpoint()
