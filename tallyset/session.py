"""Session helpers: where jobs keep their stages, results and checkpoints.

Jobs that write (text results, stored stages, streaming progress) put
their files under the shared folder named by ``spark.checkpoint.dir``, so
that every executor and a restarted driver see them.  Each call takes a
fresh sub-folder, which outlives the call because the returned DataFrame
reads from it later.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's job files.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint folder already set
    on the context).  Only a local-mode session, whose executors share the
    driver's disk, may go without one; it then gets a private folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_KEY, None) or spark.conf.get(CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyset-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared root, for one job's output."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def build_session(app: str = "tallyset", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs are written for: UTC times, adaptive execution."""
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
