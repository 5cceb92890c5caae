"""Exact duplicates by progressive refinement: length, then a prefix, then the whole text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.llm.shared import checkpointed, join_hot, slot, slots_of

#: Characters that the second step looks at.
PREFIX_CHARS = 64


def exact_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 every_digest: bool = False) -> DataFrame:
    """Groups of documents with identical texts; the largest id of each stays.

    Texts are grouped by their length in bytes; those that share a length, by a
    hash of their first ``PREFIX_CHARS`` characters as well; only texts that
    still share both are read in full, for their SHA-256. Each step tells the
    next scan by a set of slots of bounded size which texts to look at, so no
    text is ever shuffled. Chance hits in that set cost some reading and change
    no result.

    Returns a row for each input row: ``id``, ``keep_id``, ``group_size``,
    ``kept``, ``digest`` (binary; null where the text never had to be read in
    full, unless ``every_digest`` asks for it).

    A null text counts as empty. Rows that repeat an id count as documents of
    their own; where they also share a text, all rows with the largest id are
    marked kept. A null id never stays while its group has another; a group
    of null ids only has a null ``keep_id`` and keeps its rows. Other columns
    are not read. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    texts = texts.withColumn("length", F.octet_length("text"))
    lengths = texts.groupBy("length").count().where("count > 1")

    same_length = texts.withColumn("_slot", slot(F.col("length"))).join(slots_of(lengths, "length"), "_slot", "left_semi")
    prefix = F.xxhash64(F.substring("text", 1, PREFIX_CHARS)).alias("prefix")
    prefixes = same_length.select("length", prefix).groupBy("length", "prefix").count().where("count > 1")

    shared = slots_of(prefixes, "length", "prefix").withColumn("shared", F.lit(True))
    flagged = (
        texts.select("id", "text", "length", prefix)
        .withColumn("_slot", slot(F.col("length"), F.col("prefix")))
        .join(F.broadcast(shared), "_slot", "left")
    )
    whole = F.unhex(F.sha2("text", 256))
    rows = checkpointed(flagged.select(
        "id", "length", "prefix", (whole if every_digest else F.when(F.col("shared"), whole)).alias("digest")))

    # A text that was not read in full is alone with its length and prefix.
    keyed = rows.withColumn("key", F.coalesce("digest", F.lit(b"")))
    keys = ["length", "prefix", "key"]
    groups = keyed.groupBy(*keys).agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    return join_hot(keyed, groups, keys).select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
