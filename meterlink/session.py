"""Where jobs keep the tables they write between steps.

Jobs write intermediate and result tables under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never a machine-local folder, so
a lost executor or a restarted application can read them back.  Every run
takes a fresh sub-folder; nothing existing is overwritten or removed.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = sc.getConf().get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
    if not found and sc.master.startswith("local"):
        # A single-machine session without a configured folder: its local disk
        # is the only storage there is.
        found = tempfile.mkdtemp(prefix="meterlink-")
        sc.setCheckpointDir(found)
    if not found:
        raise ValueError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for the tables they write"
        )
    return found.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/meterlink/{job}/{uuid.uuid4().hex}"
