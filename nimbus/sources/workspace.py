"""Where jobs keep what they write: a shared folder named by the cluster.

Jobs that store tables, stream checkpoints or cut lineage write below the
folder that ``spark.checkpoint.dir`` names, so every executor sees the same
files and a lost executor loses nothing. Only a local session without that
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of this session, set up for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_SETTING, None)
    if not folder:
        if not _is_local(spark):
            raise RuntimeError(f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach")
        folder = tempfile.mkdtemp(prefix="nimbus-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_workdir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
