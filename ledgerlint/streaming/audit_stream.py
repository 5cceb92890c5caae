"""Continuous line-engine audit of arriving submissions.

Submissions stream in from a folder of Parquet files; each micro-batch drops
contract_ids handled in an earlier batch (redelivered copies), audits the rest
with the same batch plans as the line audit, and writes findings, scores,
the quarantine of rejects and the handled ids to batch-partitioned tables.
Late rows are audited like any other: the audit has no event-time window, so
nothing is dropped for lateness. The streaming checkpoint plus
replay-overwrite partitions make a stop and restart lose and double nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, BooleanType

from .. import session
from ..plans import line_audit
from ..plans.corpus import Corpus
from ..sources import tables
from .batches import BatchTable, file_stream, run_available

FINDINGS = StructType([
    StructField("contract_id", LongType()), StructField("pattern_id", StringType()), StructField("severity", StringType()),
    StructField("line", IntegerType()), StructField("snippet", StringType()), StructField("name", StringType()),
    StructField("description", StringType()),
])
SCORES = StructType([
    StructField("contract_id", LongType()), StructField("score", IntegerType()), StructField("guarded", BooleanType()),
    StructField("risk_label", StringType()),
])
QUARANTINE = StructType([StructField("contract_id", LongType()), StructField("reason", StringType())])
HANDLED = StructType([StructField("contract_id", LongType())])


class AuditStream:
    def __init__(self, spark: SparkSession, out_dir: str, audit_patterns: DataFrame, severity_weights: DataFrame):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.patterns = audit_patterns
        self.weights = severity_weights
        self.findings = BatchTable(spark, f"{self.out}/findings", FINDINGS)
        self.scores = BatchTable(spark, f"{self.out}/scores", SCORES)
        self.quarantine = BatchTable(spark, f"{self.out}/quarantine", QUARANTINE)
        self.handled = BatchTable(spark, f"{self.out}/handled", HANDLED)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        earlier = self.handled.before(batch_id).select("contract_id")
        new = batch.join(earlier, "contract_id", "left_anti")
        corpus = Corpus(new, self.patterns, self.weights)
        self.findings.write(line_audit.audit(corpus), batch_id)
        self.scores.write(line_audit.scores(corpus), batch_id)
        self.quarantine.write(corpus.rejects, batch_id)
        self.handled.write(corpus.validated.select("contract_id"), batch_id)

    def run(self, folder: str, checkpoint: str, name_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> None:
        stream = file_stream(self.spark, folder, name_glob, max_files_per_trigger)
        run_available(stream, self.handle, checkpoint)

    def result(self) -> DataFrame:
        return self.findings.read().drop("batch_id")


def stream_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's submissions through the continuous audit and return the final findings."""
    session.configure(spark)
    work = session.work_dir(spark, "stream_audit")
    job = AuditStream(spark, f"{work}/out", tables.audit_patterns(spark, folder), tables.severity_weights(spark, folder))
    job.run(tables.stream_path(folder, "contract_sources"), f"{work}/checkpoint")
    return job.result().select(*[F.col(f.name) for f in FINDINGS.fields])
