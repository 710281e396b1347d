"""Where jobs keep durable state: stored tables, stream checkpoints and lineage cuts."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that store tables or stream checkpoints put them under this folder, which every
    executor can reach. ``spark.checkpoint.dir`` is fixed when the application starts; a
    session that began without it may still have named a checkpoint folder through
    ``SparkContext.setCheckpointDir``, which is used instead. With neither, this is an error
    rather than a silent fallback to a machine-local folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        f"{CHECKPOINT_SETTING} is not set; point it at a folder shared by all executors"
    )


def new_run_id() -> str:
    """A sortable, unique id for one run: UTC time to the microsecond, then a random suffix."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"
