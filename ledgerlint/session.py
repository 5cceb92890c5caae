"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

# SQL settings the jobs are planned for. Every child table of a submission is
# hash-partitioned on contract_id once; joins on (contract_id, x) may then reuse
# that partitioning instead of reshuffling whole line tables (a single text is
# bounded in size, so co-partitioning on contract_id alone cannot skew a task).
# Size-based broadcasting is off: the per-text tables are joined where they
# lie, and only the fixed catalog tables, whose size does not grow with the
# corpus, are broadcast, by explicit hints.
JOB_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
    # Compiler output may repeat a key; the last value holds.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``JOB_SQL_CONF`` to a running session (idempotent)."""
    for k, v in JOB_SQL_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    return spark


def build(master: str | None = None, app_name: str = "ledgerlint", **extra: str) -> SparkSession:
    """Create (or reuse) a session with the job settings.

    ``master`` defaults to the environment's choice (spark-submit); pass
    ``local[N]`` for a single-machine run.
    """
    b = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if master:
        b = b.master(master)
        if master.startswith("local"):
            # Local mode runs every task inside the driver JVM.
            b = b.config("spark.driver.memory", extra.pop("spark.driver.memory", "12g"))
    for k, v in {**JOB_SQL_CONF, **extra}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only when none is configured.

    On a cluster the folder named by ``spark.checkpoint.dir`` (a shared file
    system) is used. Only a local-mode session without that setting gets a
    fresh folder under the system temp directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlint-ckpt-"))
    return sc.getCheckpointDir()


_STATIC_PLAN_LOCK = threading.Lock()


def checkpoint_keeping_partitioning(df: DataFrame) -> DataFrame:
    """Reliably checkpoint ``df`` so that the result still reports its hash partitioning.

    A checkpoint of an adaptively executed plan is read back with unknown
    partitioning (adaptive execution may have changed the partition count),
    so every later window or join on contract_id would shuffle the table
    again. The checkpointed stage is therefore planned statically: its
    partition count is ``spark.sql.shuffle.partitions`` and the written
    blocks keep ``hashpartitioning(contract_id, n)``. The stages checkpointed
    this way are all keyed on contract_id, whose groups are bounded by the
    size of one text, so they need no adaptive skew splitting. Adaptive
    execution is switched off only while this one stage is planned and run.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    key = "spark.sql.adaptive.enabled"
    with _STATIC_PLAN_LOCK:
        previous = spark.conf.get(key, "true")
        spark.conf.set(key, "false")
        try:
            return df.checkpoint(eager=True)
        finally:
            spark.conf.set(key, previous)


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    path = f"{base}/ledgerlint/{job}/{uuid.uuid4().hex}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    return path
