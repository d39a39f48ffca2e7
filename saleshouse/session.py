"""Session settings the warehouse jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job expects: adaptive execution (runtime coalescing, skew
# splitting and broadcast conversion), a pinned session zone so wall-clock
# values never shift, and whole-record CSV parsing so a wrong field count is
# never hidden by column pruning; streaming state lives in RocksDB on local
# disk with checkpointed changes, so large de-duplication state does not sit
# on the JVM heap.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.csv.parser.columnPruning.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_SETTINGS` to a running session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def create_session(
    app_name: str = "saleshouse",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.showConsoleProgress", "false")
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    if master:
        builder = builder.master(master)
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored tables, staging copies and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``, or else the folder given to
    ``SparkContext.setCheckpointDir``, so every executor sees it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")
