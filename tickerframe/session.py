"""Session settings the jobs rely on, and where they keep durable intermediate state."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: UTC timestamps, adaptive execution with skew
# splitting, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tickerframe", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs keep streaming checkpoints, restartable progress and lineage cuts under
    it. On a cluster it must be a folder every executor can reach, so it is
    never guessed there. A local-mode session runs on one machine, so when none
    is set it gets a fresh temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        import tempfile

        root = tempfile.mkdtemp(prefix="tickerframe-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise ValueError("set spark.checkpoint.dir to a shared folder before running this job")
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialized(df: DataFrame, purpose: str = "table") -> DataFrame:
    """Compute a result once, write it under the shared checkpoint folder and read it back.

    Used where one small table (such as fitted models) feeds several parts of
    a plan: it is computed in a single pass and its lineage is cut, so a lost
    executor never recomputes it, and the planner knows its true size.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
