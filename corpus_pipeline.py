"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables
``labels`` and ``benchmark``, and returns a DataFrame. All but the last return
the columns of ``docs``. ``run`` writes each stage's result as Parquet and
reads it back for the next, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm import line_dedup, queries, simhash
from ledgerlint.llm.decontaminate import benchmark_overlap
from ledgerlint.llm.shared import ScratchTables


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not; null and empty texts are judged like others."""
    scored = queries.toxicity_scores(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.where("toxicity < 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out lines that an earlier line repeats; every document stays, if only with what is left of it."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates.

    Rows with the same id and text are one document, which stays or goes as a
    whole; rows that share only their id are judged apart. A null id is the
    least. All texts without words form one group.
    """
    document = F.struct("doc_id", F.xxhash64("text").alias("body")).alias("document")
    groups = simhash.near_groups(docs.select(document, "text"), queries.SHINGLE_WORDS, queries.MAX_BITS, id_column="document")
    others = groups.where("id <> component_id").select("id")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), document)
    return rows.join(others, F.col("document") == F.col("id"), "left_anti").select("row.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that share a passage with a benchmark item; null and empty texts share none."""
    found = benchmark_overlap(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), queries.WINDOW_WORDS)
    return found.where("n_hit = 0").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into token pieces and pack them, tokens included, into training sequences."""
    return queries.packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``; return the packed pieces with their tokens."""
    docs, written = spark.read.parquet(f"{folder}/documents.parquet"), None
    for name, stage in STAGES:
        done = ScratchTables(spark, name.replace(" ", "-"))
        docs = done.keep(stage(spark, docs, folder))
        if written:
            written.close()
        written = done
    return docs
