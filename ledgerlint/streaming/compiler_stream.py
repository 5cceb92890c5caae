"""Continuous ingest of compiler outputs.

Each micro-batch quarantines unreadable and orphaned runs and writes, per
contract_id, the newest readable run of that batch. The current run of a
contract is the newest over all batch partitions, so a run arriving later
with a newer compiled_at replaces the issues of the earlier one, and a
replayed batch only rewrites its own partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from .. import session
from ..sources import compiler, tables
from .batches import BatchTable, file_stream, run_available

RUNS = StructType([
    StructField("output_id", LongType()), StructField("contract_id", LongType()),
    StructField("compiler_version", StringType()), StructField("compiled_at", TimestampNTZType()),
    StructField("output_json", StringType()),
])
QUARANTINE = StructType([
    StructField("output_id", LongType()), StructField("contract_id", LongType()), StructField("reason", StringType()),
])


class CompilerStream:
    def __init__(self, spark: SparkSession, out_dir: str, contract_sources: DataFrame):
        self.spark = spark
        self.sources = contract_sources
        out = out_dir.rstrip("/")
        self.runs = BatchTable(spark, f"{out}/runs", RUNS)
        self.quarantine = BatchTable(spark, f"{out}/quarantine", QUARANTINE)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.quarantine.write(compiler.quarantine(batch, self.sources), batch_id)
        best = compiler.latest_runs(batch, self.sources).select(
            "output_id", "contract_id", "compiler_version", "compiled_at", F.to_json("out").alias("output_json")
        )
        self.runs.write(best, batch_id)

    def run(self, folder: str, checkpoint: str, name_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> None:
        run_available(file_stream(self.spark, folder, name_glob, max_files_per_trigger), self.handle, checkpoint)

    def current_runs(self) -> DataFrame:
        return compiler.latest_runs(self.runs.read().drop("batch_id"), self.sources)

    def result(self) -> DataFrame:
        return compiler.issues(self.current_runs(), self.sources)


def stream_compiler_ingest(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    work = session.work_dir(spark, "stream_compiler_ingest")
    job = CompilerStream(spark, f"{work}/out", tables.contract_sources(spark, folder))
    job.run(tables.stream_path(folder, "compiler_outputs"), f"{work}/checkpoint")
    return job.result()
