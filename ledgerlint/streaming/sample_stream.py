"""Continuous answers to demo-sample requests.

The demo texts are audited once per run (a fixed, small table that is
broadcast); each micro-batch answers the request ids not answered in an
earlier batch, so a repeated request arriving later adds no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from .. import session
from ..plans import samples
from ..sources import tables
from .batches import BatchTable, file_stream, run_available

ANSWERS = StructType([
    StructField("request_id", LongType()), StructField("sample_name", StringType()), StructField("engine", StringType()),
    StructField("found", BooleanType()), StructField("score", IntegerType()), StructField("findings", LongType()),
])


class SampleStream:
    def __init__(self, spark: SparkSession, out_dir: str, results: DataFrame):
        self.spark = spark
        self.results = results
        self.answers = BatchTable(spark, f"{out_dir.rstrip('/')}/answers", ANSWERS)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        earlier = self.answers.before(batch_id).select("request_id")
        new = batch.join(earlier, "request_id", "left_anti")
        self.answers.write(samples.answer(new, self.results), batch_id)

    def run(self, folder: str, checkpoint: str, name_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> None:
        run_available(file_stream(self.spark, folder, name_glob, max_files_per_trigger), self.handle, checkpoint)

    def result(self) -> DataFrame:
        return self.answers.read().drop("batch_id")


def stream_sample_requests(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    work = session.work_dir(spark, "stream_sample_requests")
    results = samples.sample_results(
        tables.demo_samples(spark, folder), tables.audit_patterns(spark, folder),
        tables.severity_weights(spark, folder), tables.audit_keywords(spark, folder),
    ).checkpoint(eager=True)
    job = SampleStream(spark, f"{work}/out", results)
    job.run(tables.stream_path(folder, "sample_requests"), f"{work}/checkpoint")
    return job.result()
