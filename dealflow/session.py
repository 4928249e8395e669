"""Where jobs keep intermediate and streaming state.

Jobs that cut lineage or keep streaming progress write under the shared
folder the cluster names in ``spark.checkpoint.dir``.  The setting is read
from the session; only a local session without it gets a scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster the folder must be configured; a local session without one
    gets a fresh scratch folder and uses it for the rest of the session.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dealflow-checkpoints-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def kept_folder(spark: SparkSession, purpose: str) -> str:
    """A folder that later sessions find again, for results worth keeping between runs.

    A local session without ``spark.checkpoint.dir`` keeps it for as long as the session lasts.
    """
    root = checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return f"{(configured or root).rstrip('/')}/{purpose}"
