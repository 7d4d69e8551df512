"""Where jobs keep what they write: tables, rejects, checkpoints and stream state.

Jobs never invent a folder on their own: they work under the shared folder the
cluster names in ``spark.checkpoint.dir``.  Only a local-mode session with no
such setting (tests, a laptop) gets a fresh temporary folder, because there the
machine-local disk is the whole cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a fresh local folder in local mode only."""
    sc = spark.sparkContext
    path = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="taxroll-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/taxroll/{job}/{uuid.uuid4().hex}"


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a full URI of the file system that Hadoop resolves it to."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(found).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath()}"


def path_exists(spark: SparkSession, path: str) -> bool:
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def ship_with_tasks(module) -> None:
    """Pickle ``module``'s functions by value, so Python tasks need no installed copy of it."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)


# Session settings the jobs are designed for; apply them when building the session.
# Shuffle partitions should be sized so one partition holds roughly 128-256 MB at the
# largest scale (for example 4000 for tens of terabytes shuffled).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def with_recommended_conf(builder):
    """A ``SparkSession.Builder`` with :data:`RECOMMENDED_CONF` applied."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder
