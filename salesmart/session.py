"""Spark session and working-folder helpers.

Jobs write their tables below the shared folder the cluster names in
``spark.checkpoint.dir``; that folder survives the loss of any executor,
which a machine-local temporary folder would not.  Only a local session with
no such setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def get_spark(
    app_name: str = "salesmart",
    master: str | None = None,
    input_bytes: int | None = None,
    **conf: str,
) -> SparkSession:
    """Build (or reuse) a session with settings suited to these jobs.

    With ``input_bytes`` (the size of the landed tables a run reads), shuffle
    partitions are sized to the input via :func:`scale_settings`; explicit
    ``conf`` entries win over both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sized = scale_settings(input_bytes) if input_bytes else {}
    for key, value in {**_DEFAULTS, **sized, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scale_settings(input_bytes: int, target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Shuffle settings sized to the input of a run.

    The initial shuffle partition count is set so that each partition holds
    about ``target_partition_bytes`` of input; adaptive execution then
    coalesces small partitions and splits skewed ones at run time, so the
    count only needs to be large enough, not exact.
    """
    partitions = max(200, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(min(target_partition_bytes, 512 * 1024 * 1024)),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    }


def shared_root(spark: SparkSession) -> str:
    """The shared working folder: the session's checkpoint directory.

    A local session without one gets a temporary folder; a cluster session
    without one is an error, because executor-local folders do not survive.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    folder = tempfile.mkdtemp(prefix="salesmart-")
    sc.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared working folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/salesmart/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
