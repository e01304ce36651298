"""Session construction and shared storage locations.

Jobs never pick a machine-local folder on their own: any table or checkpoint
they persist lives under the shared folder the cluster names in
``spark.checkpoint.dir`` (the SparkContext checkpoint directory), unless the
caller passes an explicit location.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in this package assumes: UTC timestamps, adaptive
# execution (runtime join selection, partition coalescing and skew splitting).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def scale_conf(input_bytes: int, cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Shuffle sizing for a job reading ``input_bytes`` on ``cores`` task slots.

    Starts with enough shuffle partitions that each holds about
    ``target_partition_bytes`` of the input (at least three per core), and lets
    adaptive execution coalesce small ones and split skewed ones (a hot
    movie or user) at run time.
    """
    partitions = max(3 * cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(min(target_partition_bytes, 512 << 20)),
    }


def build_session(app_name: str = "reelrank", master: str | None = None,
                  conf: dict[str, str] | None = None, input_bytes: int | None = None,
                  cores: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's defaults applied.

    With ``input_bytes`` and ``cores`` the shuffle sizing of ``scale_conf`` is
    applied too; explicit ``conf`` entries win.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sizing = scale_conf(input_bytes, cores) if input_bytes and cores else {}
    for key, value in {**DEFAULT_CONF, **sizing, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; jobs persist state below it."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir "
            "(SparkContext.setCheckpointDir) to a location every executor can reach")
    return path.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, below the shared folder."""
    return f"{shared_dir(spark)}/reelrank/{name}/{uuid.uuid4().hex}"
