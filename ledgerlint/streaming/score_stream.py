"""Continuous check of new file versions: which ones score lower than the version before them.

Each micro-batch scores its submissions and files them as versions. Then it
works out the drops anew for the files that it touched, from all their
versions so far, and writes them beside the batch. The newest such list of a
file holds. So a version that arrives late takes its place by the time it was
received, and rows that this changes are corrected or withdrawn. A redelivered
copy or a replayed batch changes nothing. Texts are read once; only narrow
version rows are read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import session
from ..plans import line_audit
from ..plans.corpus import Corpus
from ..sources import tables
from .batches import BatchTable, file_stream, run_available

VERSIONS = "contract_id long, project string, path string, received_at timestamp_ntz, score int"
DROP = "contract_id: bigint, previous_id: bigint, previous_score: int, score: int, score_drop: int"
DROPS = f"project string, path string, drops array<struct<{DROP}>>"


def versions(corpus: Corpus) -> DataFrame:
    """Accepted submissions with their line-engine score."""
    scores = line_audit.scores(corpus).select("contract_id", "score")
    return corpus.contracts.select("contract_id", "project", "path", "received_at").join(scores, "contract_id")


def drops_by_file(known: DataFrame) -> DataFrame:
    """One row per file (project, path) with its versions that score lower than the one before; the list may be empty."""
    order = Window.partitionBy("project", "path").orderBy("received_at", "contract_id")
    v = known.dropDuplicates(["contract_id"]).select(
        "project", "path", "contract_id", "score",
        F.lag("contract_id").over(order).alias("previous_id"), F.lag("score").over(order).alias("previous_score"))
    fall = F.col("previous_score") - F.col("score")
    drop = F.when(fall > 0, F.struct("contract_id", "previous_id", "previous_score", "score", fall.alias("score_drop")))
    return v.groupBy("project", "path").agg(F.collect_list(drop).alias("drops"))


class ScoreDropStream:
    def __init__(self, spark: SparkSession, out_dir: str, audit_patterns: DataFrame, severity_weights: DataFrame):
        self.spark, self.patterns, self.weights = spark, audit_patterns, severity_weights
        self.versions = BatchTable(spark, f"{out_dir.rstrip('/')}/versions", StructType.fromDDL(VERSIONS))
        self.drops = BatchTable(spark, f"{out_dir.rstrip('/')}/drops", StructType.fromDDL(DROPS))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.versions.write(versions(Corpus(batch, self.patterns, self.weights)), batch_id)
        known = self.versions.before(batch_id + 1)
        touched = known.where(F.col("batch_id") == batch_id).select("project", "path").distinct()
        self.drops.write(drops_by_file(known.join(touched, ["project", "path"], "left_semi")), batch_id)

    def run(self, folder: str, checkpoint: str, name_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> None:
        run_available(file_stream(self.spark, folder, name_glob, max_files_per_trigger), self.handle, checkpoint)

    def result(self) -> DataFrame:
        newest = self.drops.read().groupBy("project", "path").agg(F.max_by("drops", "batch_id").alias("drops"))
        return newest.select("project", "path", F.inline("drops")).select(
            "contract_id", "project", "path", "previous_id", "previous_score", "score", "score_drop")


def stream_score_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's submissions through the check and return the drops that stand at the end."""
    session.configure(spark)
    work = session.work_dir(spark, "stream_score_drops")
    job = ScoreDropStream(spark, f"{work}/out", tables.audit_patterns(spark, folder), tables.severity_weights(spark, folder))
    job.run(tables.stream_path(folder, "contract_sources"), f"{work}/checkpoint")
    return job.result()
