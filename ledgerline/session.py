"""Where jobs put the folders they write.

Jobs that publish tables or reports write below a shared work root. On a
cluster that root is the shared folder the session names in
``spark.checkpoint.dir``; it is read from the session, never invented.
Only a local-mode session without that setting gets a fresh folder of
its own, so that tests and notebooks run unconfigured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set for local runs only."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="ledgerline-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared root."""
    return f"{checkpoint_root(spark)}/ledgerline/{job}/run-{uuid.uuid4().hex[:12]}"


def run_table_name(job: str) -> str:
    """A catalog table name unique to one run of ``job``."""
    return f"ledgerline_{job}_{uuid.uuid4().hex[:10]}"
