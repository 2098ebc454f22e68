"""Spark session settings the jobs are tuned for, and the shared work folder.

The jobs never pin a physical strategy by hand.  They rely on adaptive query
execution to coalesce small shuffle partitions, to turn a sort-merge join into
a broadcast join when a side proves small at run time, and to split a skewed
partition (one seller can hold a large share of all order lines).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings applied by ``build_session``.  On a cluster they belong in the
# cluster's defaults; ``spark.sql.shuffle.partitions`` should then be sized so
# a shuffle partition holds roughly 128-256 MB.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Coalesce small shuffle partitions towards the advisory size rather than
    # keeping the default parallelism, and split file scans at the same size.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Streaming state (seen review keys, per-seller pairs) off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "tradelake",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the recommended settings.

    ``master`` is only needed outside ``spark-submit`` (for example
    ``local[8]`` in tests).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage files put them here, because every
    executor can reach it.  The setting must come from the cluster (or, in a
    local test, from the test itself); it is never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``SparkContext.checkpoint`` use the folder of ``work_root``."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared work folder.

    Each run gets its own folder, so a run never has to remove what an
    earlier one left behind.
    """
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def pickle_by_value(*modules) -> None:
    """Ship the code of ``modules`` with the Python functions that use it.

    Functions that run on executors (``mapInArrow``, grouped pandas
    functions) are normally pickled by reference, which needs this package
    installed on every executor.  Registering their modules pickles the
    code itself, so a cluster without the package still runs them.
    """
    from pyspark import cloudpickle

    for module in modules:
        cloudpickle.register_pickle_by_value(module)


def local_path(uri: str) -> str:
    """Strip a ``file:`` scheme so the path can be used with ``os``."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri



__all__ = [
    "RECOMMENDED_CONF",
    "build_session",
    "work_root",
    "ensure_checkpoint_dir",
    "fresh_folder",
    "pickle_by_value",
    "local_path",
]
