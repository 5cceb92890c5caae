"""Batch-partitioned output tables for ``foreachBatch`` sinks.

Each micro-batch writes its rows to ``<path>/batch_id=<id>`` with overwrite,
so a batch replayed after a failure (Structured Streaming re-runs a batch
whose commit was not recorded) replaces its own earlier partial output and
never adds a second copy. Rows of earlier batches are read back to skip
submissions that were already handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


class BatchTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(conf).exists(p)

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self) -> DataFrame:
        full = StructType(self.schema.fields + [StructField("batch_id", LongType())])
        if not self._exists():
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(self.path)

    def before(self, batch_id: int) -> DataFrame:
        return self.read().where(F.col("batch_id") < batch_id)


def run_available(stream: DataFrame, handler, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Process everything currently available with ``handler(batch_df, batch_id)``, then stop."""
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def file_stream(spark: SparkSession, folder: str, name_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files in ``folder`` whose names match ``name_glob``, as a stream.

    The schema is taken from the matching files already there; new files that
    arrive in the folder are picked up by later micro-batches.
    """
    schema = spark.read.option("pathGlobFilter", name_glob).parquet(folder).schema
    r = spark.readStream.schema(schema).option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(folder)
