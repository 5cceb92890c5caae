"""Helpers the corpus operators share: scratch tables, hot-key joins, bounded filters."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.session import ensure_checkpoint_dir

#: A set of slots holds at most this many integers (16 MB once broadcast), however large the data.
SLOTS = 1 << 20
#: Texts that a worker holds as Python objects, results included, at a time.
TEXTS_AT_ONCE = 1000
#: A hot key's rows are dealt to this many tasks.
SPREAD = 64


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path under the session's shared checkpoint folder that no other run uses."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


class ScratchTables:
    """Parquet tables in the shared folder, for steps that read a large intermediate more than once.

    ``keep`` writes a table and reads it back, which cuts its lineage: a lost
    executor costs a read, not a recomputation. ``close`` deletes the tables
    that this object has written, and nothing else.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.purpose, self.paths = spark, purpose, []

    def keep(self, df: DataFrame) -> DataFrame:
        path = new_folder(self.spark, self.purpose)
        self.paths.append(path)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def close(self) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for text in self.paths:
            path = jvm.org.apache.hadoop.fs.Path(text)
            path.getFileSystem(conf).delete(path, True)
        self.paths = []


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder; Spark's cleaner removes the files with the last reference."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def slot(*keys: Column) -> Column:
    """The slot that ``keys`` fall into."""
    return F.pmod(F.xxhash64(*keys), F.lit(SLOTS)).cast("int")


def slots_of(df: DataFrame, *keys: str) -> DataFrame:
    """The distinct slots of ``keys`` in ``df``, marked for broadcast: at most ``SLOTS`` integers.

    A semi-join with them keeps every row whose keys are in ``df`` without
    moving it, plus a few others that share a slot; what follows must be right
    with those too.
    """
    return F.broadcast(df.select(slot(*map(F.col, keys)).alias("_slot")).distinct())


def join_hot(rows: DataFrame, table: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``table``, which has one row for each key, when a few keys hold most of ``rows``.

    The rows are dealt out by key and salt, so that a hot key's rows meet
    their table row in up to ``SPREAD`` tasks. ``table`` is copied only to the
    salts that occur with each key. Null keys match nothing. ``rows`` must give
    the same values whenever it is read.
    """
    others = [c for c in rows.columns if c not in keys] or keys
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*others), F.lit(SPREAD)).cast("int"))
    copies = salted.select(*keys, "_salt").distinct().join(table, keys)
    return salted.join(copies, [*keys, "_salt"], how).drop("_salt")


def filesystem(uri: str):
    """The pyarrow file system of a folder named as Spark names it, and the path there."""
    from pyarrow import fs

    if uri.startswith("file:"):
        uri = "file:///" + uri[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def map_texts(docs: DataFrame, text_column: str, results: str, start, carry: list[str] | None = None) -> DataFrame:
    """``docs`` with columns computed from whole texts by vectorised or plain Python, without a shuffle.

    ``results`` declares the new columns. ``start()`` runs once a task and
    returns a function from an Arrow array of texts to one Arrow array for each
    new column. ``carry`` names the columns to return beside them (default:
    all); those with the name of a new column are replaced.
    """
    import pyarrow as pa
    from pyspark.sql.types import StructType

    new = StructType.fromDDL(results)
    names = [c for c in (docs.columns if carry is None else carry) if c not in new.names]
    # Plain names on the way in, whatever the columns are called.
    source = docs.select(*[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(names)], F.col(f"`{text_column}`").alias("text"))
    schema = StructType([docs.schema[c] for c in names] + list(new))

    def run(batches):
        compute = start()
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                lot = batch.slice(first, TEXTS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([*lot.columns[:-1], *compute(lot.columns[-1])], names=schema.names)

    return source.mapInArrow(run, schema)
