"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC session time (bucket edges and dates are
# UTC), adaptive execution for runtime re-planning and skew splitting.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "fleetlens",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs need.

    On a cluster the master and resources come from ``spark-submit``; this is
    for local runs and tests.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    builder = builder.config("spark.sql.execution.arrow.pyspark.enabled", "true")
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_required_conf(spark)
    return spark


def apply_required_conf(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs depend on for an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)


def ship_library_to_workers() -> None:
    """Pickle this package's functions by value when they are sent to Python workers.

    The per-series model and the streaming state function run in Python worker
    processes; shipping their code with the task means the workers need only
    NumPy and pandas, not this package on their path.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write under this folder.
    When the setting is missing in a local run, a fresh folder under the
    system temp directory is made and recorded in the session so that every
    job of the run shares it; on a cluster a machine-local folder would not
    survive a lost executor, so the setting is required there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        import tempfile

        root = tempfile.mkdtemp(prefix="fleetlens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint root for one job's output."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on whatever file system it names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
