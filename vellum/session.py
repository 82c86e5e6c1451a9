"""Where a job keeps checkpoints and written results.

Checkpoints and job outputs must live in storage every executor can reach.
On a cluster that is the folder named by ``spark.checkpoint.dir``; the jobs
read it from the session and never invent a machine-local folder there.  Only
in local mode, when nothing is configured, a private temporary folder is
used, which is what tests and single-machine runs want.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.vellum.output.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, configuring it from the session.

    Raises when running on a cluster without ``spark.checkpoint.dir``: a
    checkpoint in a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, CHECKPOINT_CONF)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="vellum-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession) -> str:
    """Root folder for files and tables that jobs write.

    ``spark.vellum.output.dir`` wins when set; otherwise results go next to
    the checkpoints, which is shared storage by the rule above.
    """
    configured = _conf(spark, OUTPUT_CONF)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/outputs"


def job_dir(spark: SparkSession, job: str) -> str:
    """A folder for one job's written results, stable within the session."""
    return f"{output_dir(spark)}/{job}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier write has used, for snapshots and staging."""
    return f"{job_dir(spark, job)}/{uuid.uuid4().hex}"
