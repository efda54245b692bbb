"""Session settings and the shared work folder.

Jobs that write (curated zones, warehouse tables, models, stream sinks and
checkpoints) put their files under a work folder derived from the cluster's
``spark.checkpoint.dir``, which on a cluster names shared storage.  Only in
local mode, when no checkpoint folder is configured, a fresh temporary folder
is created and registered as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# The data's TIMESTAMP columns are UTC instants and every report uses UTC days.
SESSION_TIME_ZONE = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone that the banking data is defined in."""
    if spark.conf.get("spark.sql.session.timeZone") != SESSION_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running ledgerspark jobs on a cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerspark-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, empty folder for one run of one job under the checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root, "ledgerspark", f"{purpose}-{uuid.uuid4().hex}")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, for plans that
    read it several times."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
