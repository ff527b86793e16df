"""Where jobs keep checkpoints and outputs.

Streaming jobs need a shared folder that every executor and a restarted driver can
reach. It is taken from the session's ``spark.checkpoint.dir``. Only a local-mode
session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs of this session."""
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="strandline-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the work root for one run of ``job``."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
