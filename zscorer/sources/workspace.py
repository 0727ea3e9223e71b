"""Where jobs put the tables they write when the caller names no path.

Jobs write under the session's shared checkpoint folder
(``spark.checkpoint.dir``), which a cluster points at storage every executor
can reach; ``DataFrame.checkpoint`` cuts lineage into the same folder. Each
call takes a fresh sub-folder, so concurrent or repeated runs never touch
each other's outputs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    The setting is read from the session. Only a local-mode session without
    one gets a new local folder (there the driver's disk is every executor's
    disk); on a cluster a missing setting is an error, because a machine-local
    folder would not be seen by the other executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder all executors can reach; "
            "jobs write their tables and checkpoints there"
        )
    path = tempfile.mkdtemp(prefix="zscorer-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a folder (see ``shared_dir``)."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
