"""Session settings the jobs rely on, and where they keep intermediate data."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

LAKE_DIR_KEY = "sirenflow.lake.dir"
# The same setting under a name spark-submit passes on (it drops --conf keys not starting with "spark.").
LAKE_DIR_SUBMIT_KEY = "spark.sirenflow.lake.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC: stored times are UTC wall-clock instants.

    JSON objects that repeat a key stay readable; the last value counts.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (`spark.checkpoint.dir`).

    On a local master with no folder configured, a fresh temporary folder is
    taken, as in tests. On a cluster the setting is required: a machine-local
    folder would be lost with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="sirenflow-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def lake_dir(spark: SparkSession) -> str:
    """Root folder for tables the jobs write (silver, gold, bronze copies).

    `sirenflow.lake.dir` (or `spark.sirenflow.lake.dir`) when set; otherwise
    `lake` in the checkpoint folder as it was configured. Spark gives each
    session a folder of its own below that one, which no later session knows.
    """
    configured = spark.conf.get(LAKE_DIR_KEY, None) or spark.conf.get(LAKE_DIR_SUBMIT_KEY, None)
    if configured:
        return configured.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark).rstrip("/").rsplit("/", 1)[0]
    return shared.rstrip("/") + "/lake"


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the lake root for one run of a job."""
    return f"{lake_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
