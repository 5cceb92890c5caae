"""Document boundaries and token counts of flat token files that have no index."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlint.llm.shared import checkpointed, filesystem

#: Ids that a task reads at a time.
BLOCK_IDS = 1 << 22


def count_tokens(spark: SparkSession, folder: str, end_id: int, dtype: str = "<u2", block_ids: int = BLOCK_IDS) -> DataFrame:
    """A row for each document in the flat token files of ``folder``.

    The files hold ids of type ``dtype`` and nothing else; ``end_id`` ends each
    document. They are read in blocks of ``block_ids`` by many tasks, each of
    which finds the separators of its blocks at once. A running maximum and sum
    over the blocks of a file then tell each block where the document that it
    begins with started and how many came before, so a document may span any
    number of blocks.

    Returns ``file``, ``document`` (from 0 in each file), ``start`` (ids of the
    file before it), ``n_tokens`` (the end id included) and ``ended``, false
    for ids after the last separator of a file. Empty files have no documents.
    Bytes beyond the last whole id are an error.
    """
    width = np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").load(folder).where("length > 0").select(
        F.col("path").alias("file"), F.col("length").alias("bytes"))
    last = F.floor((F.col("bytes") - 1) / F.lit(width * block_ids))
    blocks = files.select("file", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))

    def scan(batches):
        for batch in batches:
            for row in batch.to_pylist():
                if row["bytes"] % width:
                    raise ValueError(f"{row['file']} ends within an id")
                store, path = filesystem(row["file"])
                with store.open_input_file(path) as source:
                    source.seek(row["block"] * block_ids * width)
                    ids = np.frombuffer(source.read(block_ids * width), dtype)
                ends = np.flatnonzero(ids == end_id) + row["block"] * block_ids + 1
                starts = np.append([-1], ends[:-1])[:len(ends)]  # -1: in an earlier block
                if row["bytes"] // width == row["block"] * block_ids + len(ids) and (not len(ends) or ends[-1] < row["bytes"] // width):
                    starts, ends = np.append(starts, ends[-1] if len(ends) else -1), np.append(ends, -(row["bytes"] // width))
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["file"]] * n, pa.string()), pa.array(np.full(n, row["block"])), pa.array(np.arange(n)),
                     pa.array(starts.astype(np.int64)), pa.array(np.abs(ends).astype(np.int64)), pa.array(ends > 0)],
                    names=["file", "block", "k", "start", "end", "ended"])

    found = checkpointed(blocks.repartition("file", "block").mapInArrow(
        scan, "file string, block long, k long, start long, end long, ended boolean"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.groupBy("file", "block").agg(F.max("end").alias("end"), F.count("*").alias("n")).select(
        "file", "block", F.coalesce(F.max("end").over(before), F.lit(0)).alias("open"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    start = F.when(F.col("start") < 0, F.col("open")).otherwise(F.col("start"))
    return found.join(carried, ["file", "block"]).select(
        "file", (F.col("earlier") + F.col("k")).alias("document"), start.alias("start"),
        (F.col("end") - start).alias("n_tokens"), "ended")
