"""Session settings the jobs rely on, and where jobs keep their written state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs for correct results, whatever the cluster defaults are.
REQUIRED_CONF = {
    # Instants are stored in UTC; New York civil time is always derived explicitly.
    "spark.sql.session.timeZone": "UTC",
    # Vendor bodies may repeat a key; like a JavaScript JSON parser, the last one wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Sensible defaults for large runs; applied only where the cluster has not chosen.
TUNING_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Vendor records are read through a few dozen aliased JSON-member expressions. With constraint
    # propagation on, every join above them makes the optimizer substitute those aliases into each
    # other's constraints, which costs tens of seconds of driver time per plan (and per adaptive
    # re-plan) while inferring nothing the jobs do not already filter on explicitly.
    "spark.sql.constraintPropagation.enabled": "false",
    # Streaming state (latest tick per symbol and bucket) lives in RocksDB on executors' local
    # disks rather than on the JVM heap, and is checkpointed incrementally. A stream restarted
    # from an existing checkpoint keeps the provider recorded there.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs depend on. Safe to call repeatedly."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, value in TUNING_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app: str = "stockweave", shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the required settings and the web UI off."""
    builder = SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false")
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**TUNING_DEFAULTS, **REQUIRED_CONF}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return prepare(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written state.

    It comes from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Jobs that write snapshots, streams' checkpoints or quarantine tables place them under it,
    so that a lost executor or a restarted driver finds them again.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session (tests, notebooks) has no shared file system to name;
        # a private temporary folder is the shared folder there.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stockweave-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a shared folder (for example on the "
            "cluster's distributed file system) before running jobs that write state"
        )
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, kind: str) -> str:
    """A fresh, never-reused folder under the checkpoint root for one written result."""
    return f"{checkpoint_root(spark)}/{kind}/{uuid.uuid4().hex}"
