"""Session construction and the shared folders a job writes to.

On a cluster, the checkpoint folder comes from the session setting
``spark.checkpoint.dir`` (a shared file system). It is only set here when the
session has none, which is the case in local runs and tests.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

LAKE_DIR_CONF = "spark.caskflow.lake.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    app_name: str = "caskflow",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC time."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/")


def lake_base(spark: SparkSession) -> str:
    """Folder under which jobs create their lake: ``spark.caskflow.lake.dir`` or the warehouse."""
    base = (spark.conf.get(LAKE_DIR_CONF, None) or f"{_warehouse(spark)}/caskflow").rstrip("/")
    if ":/" not in base and not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"{base} lies on one machine; set {LAKE_DIR_CONF} to a folder that the cluster shares")
    return base


def job_dir(spark: SparkSession, name: str, source_dir: str) -> str:
    """The folder of job ``name`` over ``source_dir``: the same in every run, so reruns replace or resume."""
    source = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{lake_base(spark)}/jobs/{name}-{source}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext.

    Uses ``spark.checkpoint.dir`` from the session. Only when that is unset does
    it fall back to a folder under the lake base, and records it in the session.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        configured = f"{lake_base(spark)}/checkpoints"
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured
