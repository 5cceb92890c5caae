"""Current audit state per project file, maintained as a keyed upsert.

The state is a table of accepted versions, one row per contract_id:
(project, path, contract_id, received_at, score, critical). Merging a new
batch unions its versions into the state and drops repeated contract_ids, so
a redelivered submission changes nothing and merging two halves equals one
run over all. The current row of a (project, path) key is the version with
the latest received_at (ties: larger contract_id). Both steps are
aggregations with map-side combining, so one project holding a large share
of all rows is pre-reduced in every task before its key is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import line_audit
from .corpus import Corpus
from .release import Releases

VERSION_COLUMNS = ["project", "path", "contract_id", "received_at", "score", "critical"]


def versions(corpus: Corpus) -> DataFrame:
    """Accepted versions of a batch with their line-engine score and critical flag."""
    s = line_audit.scores(corpus).select("contract_id", "score")
    crit = line_audit.audit_findings(corpus).groupBy("contract_id").agg(
        F.max(F.col("severity") == "critical").alias("critical")
    )
    v = corpus.contracts.select("project", "path", "contract_id", "received_at").join(s, "contract_id").join(
        crit, "contract_id", "left"
    )
    return v.select(*VERSION_COLUMNS[:-1], F.coalesce(F.col("critical"), F.lit(False)).alias("critical"))


def merge(state: DataFrame | None, batch_versions: DataFrame) -> DataFrame:
    """Upsert ``batch_versions`` into the version state; repeated contract_ids are ignored."""
    u = batch_versions.select(*VERSION_COLUMNS)
    if state is not None:
        u = state.select(*VERSION_COLUMNS).unionByName(u)
    return u.dropDuplicates(["contract_id"])


def current(state: DataFrame) -> DataFrame:
    """One row per (project, path): the newest version and the number of distinct versions."""
    g = state.groupBy("project", "path").agg(
        F.max(F.struct("received_at", "contract_id", "score", "critical")).alias("cur"),
        F.count("*").alias("versions"),
    )
    return g.select(
        "project", "path", F.col("cur.contract_id").alias("contract_id"), F.col("cur.received_at").alias("received_at"),
        F.col("cur.score").cast("int").alias("score"), F.col("versions").cast("long").alias("versions"),
        F.col("cur.critical").alias("critical"),
    )


def upsert(releases: Releases, corpus: Corpus) -> DataFrame:
    """Merge a batch into the published version table; returns the current row of each project file.

    A run that breaks off leaves the table as it was, and running it again adds nothing twice.
    """
    spark, before = releases.spark, releases.current()
    state = spark.read.parquet(f"{before}/versions") if before else None
    after = releases.publish({"versions": merge(state, versions(corpus))})
    return current(spark.read.parquet(f"{after}/versions")).drop("critical")


def project_scores(corpus: Corpus) -> DataFrame:
    cur = current(merge(None, versions(corpus)))
    return cur.groupBy("project").agg(
        F.count("*").cast("long").alias("files"),
        F.avg("score").cast("double").alias("avg_score"),
        F.min("score").cast("int").alias("min_score"),
        F.count(F.when(F.col("critical"), 1)).cast("long").alias("critical_files"),
    )
