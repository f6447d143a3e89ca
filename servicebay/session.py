"""Spark session and shared-folder settings.

Jobs that cut lineage (``DataFrame.checkpoint``) need a reliable checkpoint
folder.  On a cluster that folder is the shared one named by
``spark.checkpoint.dir``; we only pick one ourselves when the session has
none, placing it under the session's warehouse folder (also shared storage on
a cluster, never a machine-local temp folder).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every session of ours wants: adaptive execution (runtime partition
# coalescing, skew-join splitting, broadcast conversion from real sizes) and a
# fixed session time zone so date logic does not depend on the host.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Starting points for a large cluster reading tens of terabytes: ~256 MB input
# splits and shuffle partitions, many initial shuffle partitions that adaptive
# execution coalesces, skew splitting from 512 MB, and the RocksDB state store
# for the streaming dedupe state.  Tune per cluster.
CLUSTER_CONF = {
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "servicebay",
                  conf: dict[str, str] | None = None, *, cluster: bool = False) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    ``cluster=True`` adds ``CLUSTER_CONF`` (explicit ``conf`` still wins).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    base = {**DEFAULT_CONF, **(CLUSTER_CONF if cluster else {})}
    for key, value in {**base, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, naming one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def lake_root(spark: SparkSession, root: str | None = None) -> str:
    """Folder holding the core layer and published tables.

    Defaults to ``<spark.sql.warehouse.dir>/servicebay`` unless the session
    sets ``servicebay.lake.dir``.
    """
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("servicebay.lake.dir", None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/servicebay"
