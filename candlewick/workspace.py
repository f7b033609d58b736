"""Where jobs write their outputs, checkpoints and quarantine tables.

Outputs go under the shared folder the cluster names in ``spark.checkpoint.dir``, so that every
executor and a restarted driver see them. Only a local-mode session without that setting gets a
fresh private temporary folder (and the setting is then filled in for the session).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_DIR, None) or sc.getConf().get(CHECKPOINT_DIR, None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="candlewick-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder name no earlier run has used, under the shared root."""
    return f"{shared_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once, write it to the shared checkpoint folder and return it read back.

    Used where one intermediate result feeds several branches of a plan: every branch reads the
    written rows instead of recomputing them from the input, the rows keep their partitioning, and
    the lineage is cut, so a lost executor never forces a recomputation from the raw tables.

    With ``spark.cleaner.referenceTracking.cleanCheckpoints=true`` Spark deletes the copy once nothing refers
    to it any more; otherwise it stays in the folder.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
