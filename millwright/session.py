"""Where jobs keep what they write: the cluster's shared checkpoint folder.

Every job that writes (cleaned tables, KPI tables, serving tables, stream
checkpoints, models) writes under the folder named by ``spark.checkpoint.dir``,
which a cluster points at shared storage. Only a local session without that
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

_PACKAGE_FOLDER = "millwright"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for this session's outputs."""
    conf = spark.sparkContext.getConf()
    folder = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not folder:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            folder = current.rsplit("/", 1)[0]
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at shared storage for this cluster"
            )
        folder = tempfile.mkdtemp(prefix="millwright-")
        spark.sparkContext.setCheckpointDir(folder)
    return f"{folder.rstrip('/')}/{_PACKAGE_FOLDER}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a folder: the shared one."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")


def stable_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder that is the same for every run of ``job`` on the same inputs.

    Used where a restart must find the previous run's state (stream
    checkpoints, saved models, serving tables).
    """
    digest = hashlib.sha1("\n".join(inputs).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/{job}/{digest}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; nothing else writes there."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex}"
