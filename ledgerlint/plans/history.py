"""Findings over the versions of each project file: how long weaknesses lasted, and what to fix first.

A version is an accepted submission of a (project, path), in the order of
received_at, then contract_id. One file may hold a large share of all
versions, so neither job collects a file's or a project's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import session
from .reports import Audits


def numbered(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """``df`` with its place (from 0) in the order of ``order``, whose values are unique.

    Rows are dealt out by ranges of all order columns. Each counts within its
    range, and the sizes of the ranges before it are added.
    """
    session.ensure_checkpoint_dir(df.sparkSession)
    # The id holds the partition above bit 33 and the row's place in the partition below it.
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33)
    # One row for each partition.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.withColumn("_part", part).join(F.broadcast(sizes), "_part").select(*df.columns, place.alias(name))


def _weaknesses(audits: Audits) -> DataFrame:
    """Number of findings per contract, engine and pattern, without patterns that report a protection."""
    negative = audits.corpus.patterns.where(F.col("polarity") == "negative").select("engine", "pattern_id")
    return audits.findings.join(F.broadcast(negative), ["engine", "pattern_id"]).groupBy("contract_id", "engine", "pattern_id").agg(
        F.count("*").alias("findings"))


def finding_lifetimes(audits: Audits) -> DataFrame:
    """A row for each unbroken run of versions of a file that have a weakness: when it appeared, and when it was fixed.

    ``fixed_id`` and ``fixed_at`` are null while the newest version still has
    it. A weakness that returns after a fix starts a new row.
    """
    contracts = audits.corpus.contracts.select("project", "path", "received_at", "contract_id")
    versions = numbered(contracts, contracts.columns, "n")
    after = versions.select((F.col("n") - 1).alias("n"), F.struct("project", "path").alias("next_file"),
                            F.col("contract_id").alias("next_id"), F.col("received_at").alias("next_at"))
    same_file = F.struct("project", "path").eqNullSafe(F.col("next_file"))
    versions = versions.join(after, "n", "left").select(
        "n", "project", "path", "contract_id", "received_at",
        *[F.when(same_file, F.col(c)).alias(c) for c in ("next_id", "next_at")])

    key = ["engine", "pattern_id", "n"]
    found = audits.corpus.keep(_weaknesses(audits).drop("findings").join(versions, "contract_id"))
    continued = found.where("next_id is not null").select("engine", "pattern_id", (F.col("n") + 1).alias("n"))
    first = found.join(continued, key, "left_anti")
    again = found.select("engine", "pattern_id", (F.col("n") - 1).alias("n"), F.lit(True).alias("again"))
    last = found.join(again, key, "left").where("next_id is null or again is null")
    # In the same order, the k-th first version and the k-th last version belong to the same run.
    first = numbered(first.select(*key, "project", "path", "contract_id", "received_at"), key, "run")
    last = numbered(last.select(*key, "next_id", "next_at"), key, "run").select("run", F.col("n").alias("last_n"), "next_id", "next_at")
    return first.join(last, "run").select(
        "engine", "project", "path", "pattern_id", F.col("contract_id").alias("opened_id"), F.col("received_at").alias("opened_at"),
        F.col("next_id").alias("fixed_id"), F.col("next_at").alias("fixed_at"), (F.col("last_n") - F.col("n") + 1).alias("versions"))


def remediation_plan(audits: Audits) -> DataFrame:
    """Weaknesses of each project's current files, ranked by the score points that they cost, with the fix."""
    corpus = audits.corpus
    current = corpus.contracts.groupBy("project", "path").agg(F.max(F.struct("received_at", "contract_id")).alias("newest")).select(
        "project", F.col("newest.contract_id").alias("contract_id"))
    totals = _weaknesses(audits).join(current, "contract_id").groupBy("project", "engine", "pattern_id").agg(
        F.sum("findings").alias("findings"), F.count("*").alias("files"))
    details = corpus.patterns.select("engine", "pattern_id", "severity", "fix")
    costed = totals.join(F.broadcast(details), ["engine", "pattern_id"]).join(corpus.weights, ["engine", "severity"], "left")
    costed = costed.withColumn("points", F.col("findings") * F.coalesce("points", F.lit(0)).cast("long"))
    # At most as many rows as an engine has patterns.
    rank = Window.partitionBy("project", "engine").orderBy(F.desc("points"), F.desc("files"), "pattern_id")
    return costed.select("project", "engine", F.row_number().over(rank).alias("priority"), "pattern_id", "severity",
                         "findings", "files", "points", "fix")
