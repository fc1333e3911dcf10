"""Where jobs keep their working data.

Jobs that write (loads, rollbacks, exports, streams) keep their tables and
checkpoints under the shared folder the cluster names in
`spark.checkpoint.dir`. Only a local-mode session without that setting gets a
private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared working folder of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="starload-")
        spark.sparkContext.setCheckpointDir(local)
        return local
    raise RuntimeError(
        "spark.checkpoint.dir is not set: give the session a folder that all "
        "executors share (for example on HDFS or object storage)"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() usable: point it at the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(scratch_root(spark))


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared working folder (created on first write)."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
